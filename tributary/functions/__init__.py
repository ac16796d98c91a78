"""Column expressions: text, numbers, times, addresses, JSON and collections."""
