"""Side outputs: one output folder per route of a routed DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_routes(df: DataFrame, route_col: str, path: str) -> DataFrame:
    """Write every route to its own folder (``<path>/<route_col>=<route>``)
    in one pass and return the rows as a reader of all outputs sees them."""
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def read_route(spark, path: str, route_col: str, route: str) -> DataFrame:
    """One route's output on its own (partition pruning skips the rest)."""
    from pyspark.sql import functions as F

    return spark.read.parquet(path).where(F.col(route_col) == route)
