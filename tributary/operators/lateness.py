"""Watermarks per row and late-row detection, in arrival order.

A streaming engine advances its watermark as rows arrive: the largest event
time seen so far, minus an allowed delay. In a batch over landed data the
same value is a prefix maximum over arrival order, computed here with the
skew-safe prefix scan (arrival-time chunks), never in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.running import BEFORE_PEERS, Running, prefix_scan


def with_watermark_before(
    df: DataFrame,
    arrival_order: list[Column],
    arrival_ms: Column,
    event_ms: Column,
    delay_ms: int,
    *,
    chunk_ms: int,
    name: str = "watermark_ms",
) -> DataFrame:
    """Add the watermark in force when each row arrived: the largest event
    time among rows that arrived strictly earlier, minus ``delay_ms``; NULL
    before any event time was seen. Exact repeats see the same value."""
    scanned = prefix_scan(
        df.withColumn("__ev", event_ms),
        [],
        arrival_order,
        [Running("__maxev", "max", F.col("__ev"))],
        chunk_by=arrival_ms,
        chunk_ms=chunk_ms,
        frame=BEFORE_PEERS,
    )
    return scanned.withColumn(name, F.col("__maxev") - F.lit(delay_ms)).drop("__maxev", "__ev")


def is_late(event_ms: Column, watermark_ms: Column, window_ms: int) -> Column:
    """A row is late when the watermark has reached the end of its tumbling
    window, i.e. that window was already closed when the row arrived."""
    window_end = F.floor(event_ms / window_ms) * window_ms + window_ms
    return F.coalesce(watermark_ms >= window_end, F.lit(False))
