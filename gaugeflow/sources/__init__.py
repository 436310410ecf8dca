"""Sources: text lines, message-queue topics, literal rows, generated sequences and readings,
and a custom partitioned Python data source."""
