"""Per-key activity sessions from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.times import ms_to_ts, ts_to_ntz


def closed_sessions(stream: DataFrame, key_col: str, event_ms: str, gap: str = "5 seconds", delay: str = "0 seconds") -> DataFrame:
    """Sessions per key closed by more than ``gap`` of event-time
    inactivity, emitted in append mode once the watermark (largest event
    time minus ``delay``) passes a session's end; rows exactly one gap apart
    stay in one session. Columns: key, session_start, session_end, n."""
    timed = stream.withColumn("__ts", ms_to_ts(F.col(event_ms))).withWatermark("__ts", delay)
    grouped = timed.groupBy(key_col, F.session_window("__ts", gap).alias("s")).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(key_col, ts_to_ntz(F.col("s.start")).alias("session_start"), ts_to_ntz(F.col("s.end")).alias("session_end"), "n")
