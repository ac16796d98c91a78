"""Stream-stream joins bounded by watermarks.

Both inputs carry an event-time watermark; Spark keeps each side's rows in
state only as long as a later row of the other side could still match,
then evicts them, so the join state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.times import ms_to_ts


def _timed(df: DataFrame, ms_col: str, ts_col: str, delay: str) -> DataFrame:
    return df.withColumn(ts_col, ms_to_ts(F.col(ms_col))).withWatermark(ts_col, delay)


def interval_join_stream(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str, lower_ms: int, upper_ms: int, delay: str = "10 seconds") -> DataFrame:
    """Pairs with equal ``key`` and ``left + lower <= right < left + upper``
    (milliseconds), as an inner stream-stream join."""
    lt = _timed(left.withColumnRenamed(key, "__lk"), left_ms, "__lts", delay)
    rt = _timed(right, right_ms, "__rts", delay)
    cond = (
        (F.col("__lk") == F.col(key))
        & (F.col("__rts") >= F.col("__lts") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (F.col("__rts") < F.col("__lts") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    return lt.join(rt, cond, "inner").drop("__lts", "__rts", key).withColumnRenamed("__lk", key)


def window_left_join_stream(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str, size_ms: int, delay: str = "10 seconds") -> DataFrame:
    """Each left row with the right rows of the same key and tumbling
    window, or NULLs once the watermark shows no match can come."""
    lt = _timed(left, left_ms, "__lts", delay).withColumn("__lw", F.window("__lts", f"{size_ms} milliseconds"))
    rt = _timed(right.withColumnRenamed(key, "__rk"), right_ms, "__rts", delay).withColumn("__rw", F.window("__rts", f"{size_ms} milliseconds"))
    cond = (F.col(key) == F.col("__rk")) & (F.col("__lw") == F.col("__rw"))
    return lt.join(rt, cond, "leftOuter").withColumn("window_start", F.col("__lw.start")).drop("__lts", "__rts", "__lw", "__rw", "__rk")
