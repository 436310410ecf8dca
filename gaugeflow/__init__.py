"""Keyed sensor-stream analytics on Spark DataFrames.

Every operator is a function from DataFrame to DataFrame that Spark plans and
runs in parallel: record parsing and routing, running aggregates in arrival
order, event- and processing-time windows, count windows, late-data handling,
window and interval joins, windowed Top-N, timers and threshold alerts, plus
file, message-queue and JDBC connectors and Structured Streaming jobs.
"""

__version__ = "0.1.0"
