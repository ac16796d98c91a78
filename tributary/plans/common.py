"""Chunk widths for the chunked prefix scans.

A width suits rows spread evenly over time; ``operators.running.with_chunks``
cuts the chunks of bursts again. A chunk should hold at most about ``TARGET_ROWS`` rows of even the hottest
key. ``chunk_width`` measures the time span and the largest key's row
count with one partially aggregated pass and derives the width from them:
small or evenly spread data gets one chunk per key (a plain per-key
window), while a key holding a third of 100 TB is cut into as many chunks
as it needs. The fixed widths are the fallbacks for empty inputs and the
finest widths used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.running import TARGET_ROWS

KEY_CHUNK_MS = 10_000
GLOBAL_CHUNK_MS = 1_000


def chunk_width(df: DataFrame, keys: list[str], time_ms: Column, finest_ms: int, target_rows: int = TARGET_ROWS) -> int:
    """Chunk width (in the unit of ``time_ms``) keeping the hottest key's
    chunks near ``target_rows`` rows, never finer than ``finest_ms``."""
    t = df.select(*keys, time_ms.alias("__t"))
    per_key = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("__t").alias("lo"), F.max("__t").alias("hi")) if keys else t.agg(
        F.count(F.lit(1)).alias("n"), F.min("__t").alias("lo"), F.max("__t").alias("hi")
    )
    row = per_key.agg(F.max("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if row is None or row["n"] is None or row["lo"] is None:
        return finest_ms
    span = int(row["hi"]) - int(row["lo"]) + 1
    if row["n"] <= target_rows:
        return max(span, finest_ms)
    return max(span * target_rows // int(row["n"]), finest_ms)
