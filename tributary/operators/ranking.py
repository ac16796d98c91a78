"""Top-N rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``partition`` under ``order`` with a
    1-based ``row_number``. ``order`` must end in a tie-break so ranks are
    deterministic. Spark inserts a partial group limit before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def rank_all(df: DataFrame, partition: list[str], order: list[Column], name: str = "rn") -> DataFrame:
    """1-based ``row_number`` within each partition, no cut."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
