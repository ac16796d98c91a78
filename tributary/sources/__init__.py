"""Sources: text lines, broker topics, address rules, database tables."""
