"""Window rankings emitted when each window closes (streaming)."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.times import floor_ms, ms_to_ntz
from tributary.operators.ranking import top_n
from tributary.operators.windows import window_sums_by_panes
from tributary.sinks.batch_log import BatchLog
from tributary.streaming.runner import run_available

_KEYS = ["category_id", "action", "item_id"]


def hot_items_on_close(stream: DataFrame, out_path: str, checkpoint: str, size_ms: int = 10_000, slide_ms: int = 2_000, n: int = 3, delay_ms: int = 0) -> None:
    """Streaming hot items: counts per (window, category, action, item),
    ranked when a window closes and appended to ``out_path``. A window closes
    once the watermark (largest ``event_ms`` so far minus ``delay_ms``) reaches
    its end; rows that come later don't count in it. ``stream`` carries
    event_ms, category_id, action (already normalised) and item_id. A batch
    that is repeated after a failure appends the same rows again, so readers
    take distinct rows.

    What is still open is a table of counts per pane, written anew by each
    batch: no task holds it in memory, and no row is kept once per window."""
    log = BatchLog(stream.sparkSession, f"{checkpoint}/panes")
    schema = ", ".join(["pane_ms long", *(f"{k} {stream.schema[k].dataType.simpleString()}" for k in _KEYS), "n long"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        last, closed = log.last()
        if batch_id <= last:
            return
        rows = batch.where(F.col("event_ms").isNotNull())
        fresh = rows.groupBy(floor_ms(F.col("event_ms"), gcd(size_ms, slide_ms)).alias("pane_ms"), *_KEYS).agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            newest = rows.agg(F.max("event_ms")).first()[0]
            watermark = max((x for x in (closed, None if newest is None else newest - delay_ms) if x is not None), default=None)
            panes = log.read(f"open-{last}", schema).unionByName(fresh)
            reached = F.lit(watermark).cast("long")  # null before the first row: nothing is open then
            due = window_sums_by_panes(panes.where(F.col("pane_ms") < reached), _KEYS, F.col("pane_ms"), size_ms, slide_ms, {"n": F.sum("n")})
            due = due.where(F.col("window_end") <= ms_to_ntz(reached))
            if closed is not None:
                due = due.where(F.col("window_end") > ms_to_ntz(F.lit(closed)))
            ranked = top_n(due, ["window_start", "category_id", "action"], [F.col("n").desc(), F.col("item_id").asc()], n)
            ranked.select("window_start", "window_end", "category_id", "action", "item_id", "n", F.col("rank").cast("int")).write.mode("append").parquet(out_path)
            panes = panes.where(F.col("pane_ms") + size_ms > reached)
            log.write({f"open-{batch_id}": panes}, batch_id, watermark)
        finally:
            fresh.unpersist()

    run_available(stream.writeStream.foreachBatch(per_batch), checkpoint)
