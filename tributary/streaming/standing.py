"""What stands in each status right now, from a live stream of things that move on.

Each thing (an order) keeps its status and its value in state. When it moves on,
its value is taken out of the old status and put into the new one, so the sums
per status and the grand total agree after every batch.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tributary.session import ship_package
from tributary.sinks.batch_log import BatchLog
from tributary.streaming.state import use_rocksdb_state

_CHANGES = "status string, things long, value long"


class Standing(StatefulProcessor):
    """Emits (status, things, value) changes: minus for the status left, plus for the one reached.

    All that is known of a thing is one value, read and written once a batch,
    as each call to the state store takes longer than the work between them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("known", "at long, seq long, status string, parts array<long>, value long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        at, seq, status, parts, value = self.known.get() or (None, None, None, [], 0)
        latest = None if at is None else (at, seq, status)
        before, parts = (status, value) if parts else None, set(parts)
        for row in rows:
            if not row.is_part:
                event = (row.at, row.seq, row.status)
                latest = event if latest is None else max(latest, event)
            elif row.seq not in parts:
                parts.add(row.seq)
                value += row.at
        at, seq, status = latest or (None, None, None)
        self.known.update((at, seq, status, sorted(parts), value))
        # Nothing stands anywhere before its first part has come.
        after = (status, value) if parts else None
        if before != after:
            for standing, sign in ((before, -1), (after, 1)):
                if standing:
                    yield Row(status=standing[0], things=sign, value=sign * standing[1])

    def close(self) -> None:
        return None


def standing_changes(parts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Changes from two streams: ``parts`` (thing, part, value), each part once
    however often it comes, and ``statuses`` (thing, seq, at, status), of which the
    latest ``at``, then ``seq``, holds. All but ``status`` are whole numbers."""
    ship_package(parts.sparkSession)
    use_rocksdb_state(parts.sparkSession)
    both = parts.select("thing", F.lit(True).alias("is_part"), F.col("part").alias("seq"), F.col("value").alias("at"), F.lit(None).cast("string").alias("status")).unionByName(
        statuses.select("thing", F.lit(False).alias("is_part"), "seq", "at", "status")
    )
    return both.groupBy("thing").transformWithState(Standing(), _CHANGES, "Update", "None")


def add_changes(batch: DataFrame, batch_id: int, log: BatchLog) -> None:
    """Sum a batch's changes per status and over all, and publish both together; for ``foreachBatch``."""
    if batch_id > log.last()[0]:
        sums = batch.rollup("status").agg(F.grouping("status").cast("boolean").alias("is_total"), F.sum("things").alias("things"), F.sum("value").alias("value"))
        log.write({"changes": sums}, batch_id, None)


def standing(log: BatchLog) -> DataFrame:
    """(status, is_total, things, value) as of the last batch; statuses that nothing is in are left out."""
    changes = log.read("changes", "status string, is_total boolean, things long, value long")
    return changes.groupBy("status", "is_total").agg(F.sum("things").alias("things"), F.sum("value").alias("value")).where("things > 0")
