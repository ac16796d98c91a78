"""Named jobs over the event tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` reading the
tables it needs from ``base_dir`` and returning its result. Where a result
is exactly defined, a reference SQL text (DuckDB dialect, tables as views
under their names) sits beside the job as a constant ending in ``_SQL``.
"""
