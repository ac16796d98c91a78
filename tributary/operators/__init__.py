"""DataFrame operators: running aggregates, windows, rankings, joins, routing."""
