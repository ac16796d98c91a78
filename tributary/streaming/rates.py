"""The busiest stretch of every user of a live stream, to tell crawlers from people."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.sinks.batch_log import BatchLog

_CHUNK_SPANS = 10


def once_by_arrival(stream: DataFrame, id_column: str = "action_id", arrival: str = "arrival_ts") -> DataFrame:
    """Each delivered row once. The stream comes in order of ``arrival``, so a row
    delivered again is either still remembered or too old and dropped."""
    return stream.withWatermark(arrival, "1 second").dropDuplicates([id_column, arrival])


@dataclass(frozen=True)
class BusiestSpans:
    """Per user, the most rows within ``span_us`` microseconds, when that was first
    reached, and the number of all rows.

    Batches hold distinct rows (user_id, arrival_us) and follow each other in time.
    Each row counts for ``span_us`` and no longer; only rows that still count are
    handed on to the next batch.
    """

    log: BatchLog
    span_us: int = 30_000_000

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; for ``foreachBatch``. A repeated batch is skipped."""
        last, highest = self.log.last()
        if batch_id <= last:
            return
        new = batch.where(F.col("user_id").isNotNull()).select("user_id", "arrival_us").persist()
        try:
            newest = new.agg(F.max("arrival_us")).first()[0]
            reached = max((x for x in (newest, highest) if x is not None), default=None)
            recent = self.log.read("recent", "user_id long, arrival_us long, version long").where(F.col("version") == last).drop("version")
            rows = new.withColumn("is_new", F.lit(True)).unionByName(recent.withColumn("is_new", F.lit(False)))
            still = rows.where(F.col("arrival_us") > F.lit(reached).cast("long") - self.span_us).drop("is_new")
            self.log.write({"peaks": self._peaks(rows), "recent": still.withColumn("version", F.lit(batch_id).cast("long"))}, batch_id, reached)
        finally:
            new.unpersist()

    def users(self) -> DataFrame:
        """(user_id, peak, peak_us, actions), one row per user as of the last batch."""
        peaks = self.log.read("peaks", "user_id long, peak long, peak_us long, actions long")
        merged = peaks.groupBy("user_id").agg(F.max(F.struct("peak", (-F.col("peak_us")).alias("before"))).alias("best"), F.sum("actions").alias("actions"))
        return merged.select("user_id", F.col("best.peak").alias("peak"), (-F.col("best.before")).alias("peak_us"), "actions")

    def _peaks(self, rows: DataFrame) -> DataFrame:
        """Time is cut into chunks, so that a user with very many rows is spread over
        tasks. A chunk also gets the rows just before it, which still count in it."""
        size = _CHUNK_SPANS * self.span_us
        chunk = lambda us: F.floor(us / size).cast("long")
        own = chunk(F.col("arrival_us"))
        both = F.array_distinct(F.array(own, chunk(F.col("arrival_us") + self.span_us - 1)))
        dealt = rows.withColumn("chunk", F.explode(both)).withColumn("counts_here", F.col("is_new") & (F.col("chunk") == own))
        span = Window.partitionBy("user_id", "chunk").orderBy("arrival_us").rangeBetween(1 - self.span_us, 0)
        rated = dealt.withColumn("rate", F.count(F.lit(1)).over(span)).where("counts_here")
        best = rated.groupBy("user_id").agg(F.max(F.struct("rate", (-F.col("arrival_us")).alias("before"))).alias("best"), F.count(F.lit(1)).alias("actions"))
        return best.select("user_id", F.col("best.rate").alias("peak"), (-F.col("best.before")).alias("peak_us"), "actions")
