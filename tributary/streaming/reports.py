"""Reports on periods of a live stream, each given when its time has passed
and again whenever late rows change it.

Spark's own windows forget a period once it has closed. Here every micro-batch
is condensed to a few facts per period, which are kept. Only the periods that a
batch touches, or whose reports are still to come, are worked out again.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.times import floor_ms
from tributary.sinks.batch_log import BatchLog

HOUR_MS = 3_600_000
_LAST_MS = 2**62


@dataclass(frozen=True)
class CorrectedReports(ABC):
    """Rows have their event time in ``event_ms``; those without one are left out.

    Facts and reports both carry ``period_ms``, the start of their period, and a
    report carries ``report_ms``, its own time and identity. The highest event
    time met so far is the watermark that brings reports out.
    """

    log: BatchLog

    period_ms = HOUR_MS
    facts_schema = ""
    reports_schema = ""

    @abstractmethod
    def condense(self, rows: DataFrame) -> DataFrame:
        """Facts from some rows of a stream."""

    @abstractmethod
    def report(self, facts: DataFrame) -> DataFrame:
        """All reports of the periods in ``facts``, which may come from several batches."""

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch; for ``foreachBatch``. A repeated batch is skipped."""
        last, highest = self.log.last()
        if batch_id <= last:
            return
        rows = batch.where(F.col("event_ms").isNotNull())
        facts = self.condense(rows).persist()
        try:
            newest = rows.agg(F.max("event_ms")).first()[0]
            reached = max((x for x in (newest, highest) if x is not None), default=None)
            self._publish(facts, batch_id, highest, reached)
        finally:
            facts.unpersist()

    def finish(self) -> None:
        """Give all reports that remain, at the end of a stream."""
        last, highest = self.log.last()
        if highest is not None:
            self._publish(self.log.spark.createDataFrame([], self.facts_schema), last + 1, highest, _LAST_MS)

    def current(self) -> DataFrame:
        """Every report given so far, as last corrected."""
        given = self.log.read("reports", f"{self.reports_schema}, version long")
        latest = given.groupBy("report_ms").agg(F.max_by(F.struct(*[c for c in given.columns if c != "version"]), "version").alias("r"))
        return latest.select("r.*")

    def _publish(self, facts: DataFrame, batch_id: int, highest: int | None, reached: int | None) -> None:
        known = self.log.read("facts", self.facts_schema)
        periods = facts.select("period_ms")
        if highest is not None:
            periods = periods.union(known.where(F.col("period_ms") > highest - self.period_ms).select("period_ms"))
        whole = known.unionByName(facts).join(periods.distinct(), "period_ms", "left_semi")
        due = self.report(whole).where(F.col("report_ms") <= F.lit(reached).cast("long"))
        current = self.current()
        changed = due.select(*current.columns).subtract(current).withColumn("version", F.lit(batch_id).cast("long"))
        self.log.write({"facts": facts, "reports": changed}, batch_id, reached)


class VisitorsSoFar(CorrectedReports):
    """Actions and distinct users of a UTC day up to each full hour.

    A user counts from the first hour of the day in which they were seen, so one
    fact per user and day is enough, and the same holds for an action delivered twice.
    """

    period_ms = 24 * HOUR_MS
    facts_schema = "period_ms long, is_user boolean, id long, hour int"
    reports_schema = "period_ms long, report_ms long, actions long, users long"

    def condense(self, rows: DataFrame) -> DataFrame:
        day = floor_ms(F.col("event_ms"), self.period_ms)
        ids = F.array(F.struct(F.lit(False).alias("is_user"), F.col("action_id").alias("id")), F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("id")))
        seen = rows.select(day.alias("period_ms"), F.floor((F.col("event_ms") - day) / HOUR_MS).cast("int").alias("hour"), F.inline(ids))
        return self._first_hours(seen)

    def report(self, facts: DataFrame) -> DataFrame:
        count = lambda of_users: F.count(F.when(F.col("is_user") == of_users, F.col("id")))
        new = self._first_hours(facts).groupBy("period_ms", "hour").agg(count(False).alias("actions"), count(True).alias("users"))
        later = new.withColumn("until", F.explode(F.sequence(F.col("hour") + 1, F.lit(24))))
        sums = later.groupBy("period_ms", "until").agg(F.sum("actions").alias("actions"), F.sum("users").alias("users"))
        return sums.select("period_ms", (F.col("period_ms") + F.col("until") * F.lit(HOUR_MS).cast("long")).alias("report_ms"), "actions", "users")

    @staticmethod
    def _first_hours(seen: DataFrame) -> DataFrame:
        return seen.groupBy("period_ms", "is_user", "id").agg(F.min("hour").alias("hour"))


class PeakOnline(CorrectedReports):
    """The most users online at one moment of each UTC hour, and the first such moment.

    A user is online for half an hour from each action. Between their first and
    last action of an aligned half hour they are never away, so those two times
    stand for all the actions in it, however many a user has.
    """

    online_ms = HOUR_MS // 2
    facts_schema = "period_ms long, user_id long, slot_ms long, first_ms long, last_ms long"
    reports_schema = "period_ms long, report_ms long, peak long, peak_ms long"

    def condense(self, rows: DataFrame) -> DataFrame:
        slots = rows.where(F.col("user_id").isNotNull()).groupBy("user_id", floor_ms(F.col("event_ms"), self.online_ms).alias("slot_ms"))
        slots = slots.agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"))
        hours = F.array_distinct(F.array(floor_ms(F.col("first_ms"), HOUR_MS), floor_ms(F.col("last_ms") + self.online_ms - 1, HOUR_MS)))
        return slots.select(F.explode(hours).alias("period_ms"), "user_id", "slot_ms", "first_ms", "last_ms")

    def report(self, facts: DataFrame) -> DataFrame:
        slots = facts.groupBy("period_ms", "user_id", "slot_ms").agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        following = F.lead("first_ms").over(Window.partitionBy("period_ms", "user_id").orderBy("slot_ms"))
        stays = slots.select("period_ms", F.greatest("first_ms", "period_ms").alias("start"), F.least(F.col("last_ms") + self.online_ms, following).alias("end"))
        steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
        moments = stays.select("period_ms", F.inline(steps)).where(F.col("at") < F.col("period_ms") + HOUR_MS)
        # Steps are summed per millisecond, so an hour never has more than 3.6 million to put in order.
        moments = moments.groupBy("period_ms", "at").agg(F.sum("step").alias("step"))
        online = F.sum("step").over(Window.partitionBy("period_ms").orderBy("at"))
        best = moments.withColumn("online", online).groupBy("period_ms").agg(F.max(F.struct("online", (-F.col("at")).alias("before"))).alias("best"))
        return best.select("period_ms", (F.col("period_ms") + HOUR_MS).alias("report_ms"), F.col("best.online").alias("peak"), (-F.col("best.before")).alias("peak_ms"))
