"""Sinks: database tables (append, upsert, exactly-once), key-value
hashes, message topics and fan-out to several writers."""
