"""Streaming de-duplication whose state is bounded by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.times import ms_to_ts


def dedupe_within_horizon(stream: DataFrame, id_cols: list[str], event_ms: str, horizon: str = "1 hour") -> DataFrame:
    """Drop re-delivered copies (same ids) that arrive within ``horizon`` of
    event time of the first copy; the state for an id is evicted once the
    watermark passes it. Rows without an event time cannot be bounded and
    are kept as they come."""
    timed = stream.withColumn("__event_ts", ms_to_ts(F.col(event_ms)))
    return timed.withWatermark("__event_ts", horizon).dropDuplicatesWithinWatermark(id_cols).drop("__event_ts")
