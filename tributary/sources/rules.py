"""The address-rules file: one '|'-separated line per IPv4 range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.tables import read_table

# 0-based field positions in a rules line.
FIRST_NUMBER_FIELD = 2
LAST_NUMBER_FIELD = 3
PROVINCE_FIELD = 6


def parse_ip_rules(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ranges ``(lo, hi, province)`` from rules lines; ``lo`` and ``hi`` are
    inclusive address numbers."""
    f = F.split(F.col(line_col), r"\|", -1)
    return lines.select(
        F.get(f, FIRST_NUMBER_FIELD).try_cast("bigint").alias("lo"),
        F.get(f, LAST_NUMBER_FIELD).try_cast("bigint").alias("hi"),
        F.get(f, PROVINCE_FIELD).alias("province"),
    ).where(F.col("lo").isNotNull() & F.col("hi").isNotNull())


def read_ip_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_ip_rules(read_table(spark, base_dir, "ip_rules"))
