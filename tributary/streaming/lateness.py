"""Windowed counts of a live stream that lose no late row.

Spark's own windows drop what comes after a window has closed. Here a window's
count is reported when it closes and never changes, every later row goes to an
output of its own as it arrives, and the two together give the corrected count.
A row is late if the highest event time among all rows before it had reached the
end of its window, so results do not depend on how a stream is cut into batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.times import floor_ms
from tributary.operators.lateness import is_late, with_watermark_before
from tributary.operators.running import TARGET_ROWS
from tributary.sinks.batch_log import BatchLog

_LAST_MS = 2**62


@dataclass(frozen=True)
class LateCorrectedCounts:
    """Counts per ``key`` (a bigint column) and tumbling window of ``event_ms``.

    Rows arrive in the order ``arrival_us`` (epoch microseconds), then ``row_id``.
    """

    log: BatchLog
    key: str
    window_ms: int
    event_ms: str = "event_ms"
    arrival_us: str = "arrival_us"
    row_id: str = "row_id"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; for ``foreachBatch``. A repeated batch is skipped."""
        last, highest = self.log.last()
        if batch_id <= last:
            return
        rows = batch.where(F.col(self.event_ms).isNotNull()).select(self.key, self.event_ms, self.arrival_us, self.row_id)
        tagged = self._tagged(rows, highest).persist()
        try:
            reached = tagged.agg(F.max(self.event_ms)).first()[0]
            reached = max((x for x in (reached, highest) if x is not None), default=None)
            counts = tagged.where(~F.col("late")).groupBy("window_ms", self.key).agg(F.count(F.lit(1)).alias("n"))
            outputs = {"open": counts, "late": tagged.where("late").select("window_ms", self.key, self.row_id)}
            if reached is not None:
                outputs["closed"] = self._closed(self._counted().unionByName(counts), highest, reached)
            self.log.write(outputs, batch_id, reached)
        finally:
            tagged.unpersist()

    def finish(self) -> None:
        """Close every window still open, at the end of a stream."""
        last, highest = self.log.last()
        if highest is not None:
            self.log.write({"closed": self._closed(self._counted(), highest, _LAST_MS)}, last + 1, _LAST_MS)

    def late_rows(self) -> DataFrame:
        return self.log.read("late", f"window_ms long, {self.key} long, {self.row_id} long")

    def corrected(self) -> DataFrame:
        """(window_ms, key, on_time, late, n) of all closed windows, as they stand now."""
        closed = self.log.read("closed", f"window_ms long, {self.key} long, on_time long").withColumn("late", F.lit(0).cast("long"))
        late = self.late_rows().select("window_ms", self.key, F.lit(0).cast("long").alias("on_time"), F.lit(1).cast("long").alias("late"))
        sums = closed.unionByName(late).groupBy("window_ms", self.key).agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        return sums.withColumn("n", F.col("on_time") + F.col("late"))

    def _tagged(self, rows: DataFrame, highest: int | None) -> DataFrame:
        span = rows.agg(F.count(F.lit(1)).alias("n"), F.min(self.arrival_us).alias("lo"), F.max(self.arrival_us).alias("hi")).first()
        width = max(1, (span.hi - span.lo + 1) * TARGET_ROWS // max(span.n, TARGET_ROWS)) if span.n else 1
        event, order = F.col(self.event_ms), [F.col(self.arrival_us), F.col(self.row_id)]
        seen = with_watermark_before(rows, order, F.col(self.arrival_us), event, 0, chunk_ms=width)
        mark: Column = F.greatest("watermark_ms", F.lit(highest).cast("long"))
        return seen.select(self.key, self.event_ms, self.row_id, floor_ms(event, self.window_ms).alias("window_ms"), is_late(event, mark, self.window_ms).alias("late"))

    def _counted(self) -> DataFrame:
        return self.log.read("open", f"window_ms long, {self.key} long, n long")

    def _closed(self, counts: DataFrame, highest: int | None, reached: int) -> DataFrame:
        """Final counts of the windows that end after ``highest`` and no later than ``reached``."""
        end = F.col("window_ms") + self.window_ms
        due = counts.where((end <= reached) & (end > (-_LAST_MS if highest is None else highest)))
        return due.groupBy("window_ms", self.key).agg(F.sum("n").alias("on_time"))
