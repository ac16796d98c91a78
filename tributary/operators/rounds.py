"""Repeat a step over the rows that are not finished yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import scratch_path


def until_done(rows: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All rows that ``step`` ever marks as ``done``, with the ``round`` that did.

    ``step`` returns the columns it was given and the boolean ``done``. Finished
    rows leave the loop, the others are given to it again, and rows that it leaves
    out are dropped. Every round is a written table, so plans stay short and a lost
    executor costs no earlier round, however many there are.
    """
    spark, root = rows.sparkSession, scratch_path(rows.sparkSession, "rounds")
    schema = rows.schema
    number, open_rows = 0, rows
    while True:
        path = f"{root}/round={number}"
        found = step(open_rows)
        found.select(*schema.names, "done").write.parquet(path)
        result = spark.read.schema(found.select(*schema.names, "done").schema).parquet(path)
        open_rows = result.where(~F.col("done")).drop("done")
        number += 1
        if open_rows.isEmpty():
            break
    whole = spark.read.schema(result.schema.add("round", "integer")).parquet(root)
    return whole.where("done").drop("done")
