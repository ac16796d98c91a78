"""Structured Streaming forms: running queries to the end of available
input, de-duplication with a bounded horizon, windowed rankings on close,
and a file-tailing source."""
