"""Alerts for orders that nobody paid in time, from two live streams.

An order waits in keyed state for its payment. A timer fires once both streams
have passed its deadline, also if no status event ever arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tributary.functions.times import ms_to_ts
from tributary.session import ship_package
from tributary.streaming.state import use_rocksdb_state

# Stands for rows without an order, as keys of state must not be null.
_NO_ORDER = -(2**63)
_ALERTS = "order_id long, placed_ms long, due_ms long, lines long, value long"


class UnpaidOrders(StatefulProcessor):
    """One alert per order without a settling event up to ``wait_ms`` after its first line."""

    def __init__(self, wait_ms: int):
        self.wait_ms = wait_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # One value, read and written once a batch: calls to the state store take most of the time.
        self.known = handle.getValueState("known", "placed long, settled long, judged boolean, lines array<struct<line: long, at: long, value: long>>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] == _NO_ORDER:
            return
        before, settled, judged, lines = self.known.get() or (None, None, False, [])
        if judged:
            return
        placed, found = before, {line: (at, value) for line, at, value in lines}
        for row in rows:
            if row.settles:
                settled = row.at if settled is None else min(settled, row.at)
            elif row.is_line:
                placed = row.at if placed is None else min(placed, row.at)
                found[row.line] = (row.at, row.value)
        if placed is None and settled is None:
            return
        self.known.update((placed, settled, False, [(line, *rest) for line, rest in found.items()]))
        if placed != before:
            if before is not None:
                self.handle.deleteTimer(before + self.wait_ms)
            self.handle.registerTimer(placed + self.wait_ms)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        placed, settled, _, lines = self.known.get()
        due = placed + self.wait_ms
        self.known.update((None, None, True, []))
        if settled is None or settled > due:
            values = [value for _, at, value in lines if at <= due]
            yield Row(order_id=key[0], placed_ms=placed, due_ms=due, lines=len(values), value=sum(values))

    def close(self) -> None:
        return None


def unpaid_orders(lines: DataFrame, settling: DataFrame, wait_ms: int = 900_000) -> DataFrame:
    """Alerts from ``lines`` (order_id, line, at, value) and ``settling`` (order_id, at,
    settles), both streams in order of ``at`` (epoch milliseconds).

    Rows of ``settling`` that do not settle an order only tell how far that stream
    has come, and so do rows without an order. Repeated lines count once."""
    ship_package(lines.sparkSession)
    use_rocksdb_state(lines.sparkSession)
    order = F.coalesce("order_id", F.lit(_NO_ORDER)).alias("order_id")
    timed = lambda df: df.withColumn("ts", ms_to_ts(F.col("at"))).withWatermark("ts", "1 second")
    nothing = F.lit(0).cast("long")
    events = timed(settling).select(order, "settles", F.lit(False).alias("is_line"), nothing.alias("line"), "at", nothing.alias("value"), "ts")
    both = timed(lines).select(order, F.lit(False).alias("settles"), F.lit(True).alias("is_line"), "line", "at", "value", "ts").unionByName(events)
    return both.groupBy("order_id").transformWithState(UnpaidOrders(wait_ms), _ALERTS, "Append", "EventTime")
