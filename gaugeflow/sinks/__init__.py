"""Sinks: rolling text files, JDBC tables, message-queue topics, custom per-task writers, key folders, console."""
