"""Keyed state in streams: counters, pending follow-ups and periodic
flushes, as ``transformWithStateInPandas`` processors.

State lives in the RocksDB state store and is checkpointed with the query,
so it survives restarts. Within a micro-batch a key's rows are sorted by
the job's order columns before they are applied; across batches the order
columns are assumed to rise per key. Timers are registered on an event
time column (for example ``arrival_ts`` standing for processing time), so
they fire as the watermark passes them and results are reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed-state processors need the RocksDB state store."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class RunningCount(StatefulProcessor):
    """After every row, the number of the key's rows so far (value state)."""

    def __init__(self, order: list[str], id_col: str, key_col: str, out_col: str = "seen"):
        self.order, self.id_col, self.key_col, self.out_col = order, id_col, key_col, out_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        start = int(self.count.get()[0]) if self.count.exists() else 0
        seen = range(start + 1, start + len(pdf) + 1)
        self.count.update((start + len(pdf),))
        yield pd.DataFrame({self.id_col: pdf[self.id_col].to_numpy(), self.key_col: key[0], self.out_col: list(seen)})

    def close(self) -> None:
        return None


class DueFollowups(StatefulProcessor):
    """One follow-up per key and due time (``time + delay_ms``): requests
    for the same due time are counted in map state, a timer is registered
    once per due time and the follow-up is emitted when it fires."""

    def __init__(self, time_ms_col: str, delay_ms: int, key_col: str):
        self.time_ms_col, self.delay_ms, self.key_col = time_ms_col, delay_ms, key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getMapState("pending", "due long", "requests long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            for due, n in (pdf[self.time_ms_col].astype("int64") + self.delay_ms).value_counts().items():
                k = (int(due),)
                before = int(self.pending.getValue(k)[0]) if self.pending.containsKey(k) else 0
                if before == 0:
                    self.handle.registerTimer(int(due))
                self.pending.updateValue(k, (before + int(n),))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = int(expiredTimerInfo.getExpiryTimeInMs())
        k = (due,)
        if self.pending.containsKey(k):
            n = int(self.pending.getValue(k)[0])
            self.pending.removeKey(k)
            yield pd.DataFrame({self.key_col: [key[0]], "due_ms": [due], "requests": [n]})

    def close(self) -> None:
        return None


class PeriodicFlush(StatefulProcessor):
    """Sum a value per key and emit-and-reset it at every ``every_ms``
    boundary after the rows (one timer per key and boundary)."""

    def __init__(self, time_ms_col: str, value_col: str, every_ms: int, key_col: str):
        self.time_ms_col, self.value_col, self.every_ms, self.key_col = time_ms_col, value_col, every_ms, key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "flush long", "total long, events long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            flush = (pdf[self.time_ms_col].astype("int64") // self.every_ms + 1) * self.every_ms
            grouped = pdf.assign(__flush=flush).groupby("__flush")[self.value_col].agg(["sum", "count"])
            for f, row in grouped.iterrows():
                k = (int(f),)
                if self.open.containsKey(k):
                    total, events = self.open.getValue(k)
                else:
                    total, events = 0, 0
                    self.handle.registerTimer(int(f))
                self.open.updateValue(k, (int(total) + int(row["sum"]), int(events) + int(row["count"])))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        f = int(expiredTimerInfo.getExpiryTimeInMs())
        k = (f,)
        if self.open.containsKey(k):
            total, events = self.open.getValue(k)
            self.open.removeKey(k)
            yield pd.DataFrame({self.key_col: [key[0]], "flush_ms": [f], "total_gold": [int(total)], "events": [int(events)]})

    def close(self) -> None:
        return None


def running_count_stream(stream: DataFrame, key_col: str, id_col: str, order: list[str]) -> DataFrame:
    """Streaming per-key running count (update: one row per input row)."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{id_col} long, {key_col} long, seen long"
    return stream.groupBy(key_col).transformWithStateInPandas(RunningCount(order, id_col, key_col), out, "Append", "None")


def followups_stream(stream: DataFrame, key_col: str, time_col: str, delay_ms: int, watermark_delay: str = "0 seconds") -> DataFrame:
    """Follow-ups due ``delay_ms`` after each row, once per key and due time,
    fired by event-time timers on ``time_col`` (a timestamp column)."""
    from pyspark.sql import functions as F

    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    timed = stream.withColumn("timer_ms", (F.unix_micros(F.col(time_col)) / 1000).cast("long")).withWatermark(time_col, watermark_delay)
    return timed.groupBy(key_col).transformWithStateInPandas(
        DueFollowups("timer_ms", delay_ms, key_col), f"{key_col} long, due_ms long, requests long", "Append", "EventTime"
    )


def periodic_flush_stream(stream: DataFrame, key_col: str, time_col: str, value_col: str, every_ms: int, watermark_delay: str = "0 seconds") -> DataFrame:
    """Per-key sums emitted and reset at every ``every_ms`` boundary."""
    from pyspark.sql import functions as F

    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    timed = stream.withColumn("timer_ms", (F.unix_micros(F.col(time_col)) / 1000).cast("long")).withWatermark(time_col, watermark_delay)
    return timed.groupBy(key_col).transformWithStateInPandas(
        PeriodicFlush("timer_ms", value_col, every_ms, key_col), f"{key_col} string, flush_ms long, total_gold long, events long", "Append", "EventTime"
    )


class TopNByTotal(StatefulProcessor):
    """Per key (a category), the lifetime total of every item in map state;
    after each batch touching the key, the top ``n`` items by total
    (ties: smaller item) are emitted as (key, rank, item, total) rows for
    an upsert keyed by (key, rank).

    The best items are also kept as a short list, with the place in the order
    up to which it is complete. Only the items of a batch are looked at, unless
    so many leaders fell behind that place that fewer than ``n`` are left; then
    the list is made anew from all totals."""

    def __init__(self, key_col: str, item_col: str, value_col: str, n: int = 3, spare: int = 60):
        self.key_col, self.item_col, self.value_col, self.n, self.most = key_col, item_col, value_col, n, n + spare

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "item long", "total long")
        self.leaders = handle.getListState("leaders", "place long, item long")
        self.complete_to = handle.getValueState("complete_to", "place long, item long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added: dict[int, int] = {}
        for pdf in rows:
            for item, v in pdf.groupby(self.item_col)[self.value_col].sum().items():
                added[int(item)] = added.get(int(item), 0) + int(v)
        # Places are negative totals, so that the best come first.
        leaders = {int(item): int(place) for place, item in self.leaders.get()}
        limit = tuple(map(int, self.complete_to.get())) if self.complete_to.exists() else None
        for item, v in added.items():
            total = v + (int(self.totals.getValue((item,))[0]) if self.totals.containsKey((item,)) else 0)
            self.totals.updateValue((item,), (total,))
            leaders.pop(item, None)
            if limit is None or (-total, item) <= limit:
                leaders[item] = -total
        if limit is not None and len(leaders) < self.n:
            leaders, limit = {int(k[0]): -int(v[0]) for k, v in self.totals.iterator()}, None
        best = sorted((place, item) for item, place in leaders.items())
        if len(best) > self.most:
            best = best[: (self.n + self.most) // 2]
            limit = best[-1]
        if limit is not None:
            self.complete_to.update(limit)
        self.leaders.put(best)
        top = best[: self.n]
        yield pd.DataFrame(
            {self.key_col: [key[0]] * len(top), "rank": list(range(1, len(top) + 1)), self.item_col: [e[1] for e in top], "total": [-e[0] for e in top]}
        )

    def close(self) -> None:
        return None


def top_n_by_total_stream(stream: DataFrame, key_col: str, item_col: str, value_col: str, n: int = 3) -> DataFrame:
    """Continuously updated top ``n`` items per key by lifetime total of an
    integer value (for money, integer cents), one row per (key, rank) each
    time the key changes."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{key_col} long, rank int, {item_col} long, total long"
    return stream.groupBy(key_col).transformWithStateInPandas(TopNByTotal(key_col, item_col, value_col, n), out, "Update", "None")


class RecentValues(StatefulProcessor):
    """After every row, the key's last ``n`` values, oldest first (list
    state trimmed to ``n``; ``n=None`` keeps the whole history)."""

    def __init__(self, order: list[str], id_col: str, key_col: str, value_col: str, n: int | None = 10):
        self.order, self.id_col, self.key_col, self.value_col, self.n = order, id_col, key_col, value_col, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "v string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        values = [t[0] for t in self.recent.get()] if self.recent.exists() else []
        out = []
        for v in pdf[self.value_col]:
            values.append(v)
            if self.n is not None and len(values) > self.n:
                values = values[-self.n:]
            out.append(list(values))
        self.recent.put([(v,) for v in values])
        yield pd.DataFrame({self.id_col: pdf[self.id_col].to_numpy(), self.key_col: key[0], "recent": out})

    def close(self) -> None:
        return None


class ExpiringSubkeyCounts(StatefulProcessor):
    """Per key, a count for each sub-key in map state; an entry expires
    when ``ttl_ms`` or more pass between its writes (time from a column),
    and each write renews it."""

    def __init__(self, order: list[str], id_col: str, key_col: str, subkey_col: str, time_ms_col: str, ttl_ms: int):
        self.order, self.id_col, self.key_col, self.subkey_col, self.time_ms_col, self.ttl_ms = order, id_col, key_col, subkey_col, time_ms_col, ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.entries = handle.getMapState("entries", "sub string", "n long, last_ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        counts = []
        for sub, t in zip(pdf[self.subkey_col], pdf[self.time_ms_col].astype("int64")):
            k = (sub,)
            n, last = self.entries.getValue(k) if self.entries.containsKey(k) else (0, None)
            n = 1 if last is None or int(t) - int(last) >= self.ttl_ms else int(n) + 1
            self.entries.updateValue(k, (n, int(t)))
            counts.append(n)
        yield pd.DataFrame({self.id_col: pdf[self.id_col].to_numpy(), self.key_col: key[0], self.subkey_col: pdf[self.subkey_col].to_numpy(), "count": counts})

    def close(self) -> None:
        return None


def recent_values_stream(stream: DataFrame, key_col: str, id_col: str, value_col: str, order: list[str], n: int | None = 10) -> DataFrame:
    """Streaming last-``n`` values per key, emitted after every row."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{id_col} long, {key_col} long, recent array<string>"
    return stream.groupBy(key_col).transformWithStateInPandas(RecentValues(order, id_col, key_col, value_col, n), out, "Append", "None")


def expiring_subkey_counts_stream(stream: DataFrame, key_col: str, id_col: str, subkey_col: str, time_ms_col: str, order: list[str], ttl_ms: int) -> DataFrame:
    """Streaming per (key, sub-key) counts that restart after ``ttl_ms``
    without a write to the entry."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{id_col} long, {key_col} long, {subkey_col} string, count long"
    return stream.groupBy(key_col).transformWithStateInPandas(
        ExpiringSubkeyCounts(order, id_col, key_col, subkey_col, time_ms_col, ttl_ms), out, "Append", "None"
    )


class CountChangelog(StatefulProcessor):
    """The change log of a running count per key: '+I' for the first
    occurrence, then '-U' of the old and '+U' of the new total, in order."""

    def __init__(self, order: list[str], key_col: str, pos_cols: list[str]):
        self.order, self.key_col, self.pos_cols = order, key_col, pos_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        k = int(self.count.get()[0]) if self.count.exists() else 0
        out = {c: [] for c in self.pos_cols}
        out.update({"step": [], "op": [], "counts": []})
        for rec in pdf[self.pos_cols].itertuples(index=False):
            k += 1
            entries = [(1, "+I", 1)] if k == 1 else [(1, "-U", k - 1), (2, "+U", k)]
            for step, op, c in entries:
                for name, v in zip(self.pos_cols, rec):
                    out[name].append(v)
                out["step"].append(step)
                out["op"].append(op)
                out["counts"].append(c)
        self.count.update((k,))
        frame = pd.DataFrame(out)
        frame.insert(len(self.pos_cols), self.key_col, key[0])
        yield frame

    def close(self) -> None:
        return None


def count_changelog_stream(stream: DataFrame, key_col: str, pos_cols: list[str], pos_types: str) -> DataFrame:
    """Streaming change log of per-key counts (append mode): rows keep
    their position columns, then key, step, op and the count."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{pos_types}, {key_col} string, step int, op string, counts long"
    return stream.groupBy(key_col).transformWithStateInPandas(CountChangelog(pos_cols, key_col, pos_cols), out, "Append", "None")


class CountAndDistinct(StatefulProcessor):
    """After every row, the key's running row count and number of distinct
    non-NULL ids (value state for the counts, map state of seen ids)."""

    def __init__(self, order: list[str], key_cols: list[str], id_col: str):
        self.order, self.key_cols, self.id_col = order, key_cols, id_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getValueState("counts", "events long, users long")
        self.seen = handle.getMapState("seen", "id long", "first boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable", na_position="first")
        events, users = self.counts.get() if self.counts.exists() else (0, 0)
        out_e, out_u = [], []
        for uid in pdf[self.id_col]:
            events += 1
            if uid is not None and not pd.isna(uid) and not self.seen.containsKey((int(uid),)):
                self.seen.updateValue((int(uid),), (True,))
                users += 1
            out_e.append(int(events))
            out_u.append(int(users))
        self.counts.update((int(events), int(users)))
        out = pdf.copy()
        for i, c in enumerate(self.key_cols):
            out[c] = key[i]
        out["events"] = out_e
        out["users"] = out_u
        yield out

    def close(self) -> None:
        return None


def count_and_distinct_stream(stream: DataFrame, key_cols: list[str], id_col: str, order: list[str], out_schema: str) -> DataFrame:
    """Streaming running count and exact distinct count per key."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    return stream.groupBy(*key_cols).transformWithStateInPandas(CountAndDistinct(order, key_cols, id_col), out_schema, "Append", "None")


class WindowHistory(StatefulProcessor):
    """Fed with closed windows' counts, adds each to the key's lifetime
    total (value state) and emits the window with the total so far."""

    def __init__(self, key_cols: list[str]):
        self.key_cols = key_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "t long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("window_start", kind="stable")
        total = int(self.total.get()[0]) if self.total.exists() else 0
        totals = []
        for n in pdf["n"]:
            total += int(n)
            totals.append(total)
        self.total.update((total,))
        out = pdf[["window_start", "window_end", "n"]].copy()
        for i, c in enumerate(self.key_cols):
            out.insert(i, c, key[i])
        out["total"] = totals
        yield out

    def close(self) -> None:
        return None


def window_counts_with_history_stream(stream: DataFrame, key_cols: list[str], key_types: str, event_ms: str, size: str, delay: str = "0 seconds") -> DataFrame:
    """Counts per key and tumbling window, emitted when the window closes,
    each with the key's lifetime total up to that window: an append-mode
    window aggregate chained into keyed state."""
    from pyspark.sql import functions as F

    from tributary.functions.times import ms_to_ts
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    timed = stream.withColumn("__ts", ms_to_ts(F.col(event_ms))).withWatermark("__ts", delay)
    closed = timed.groupBy(*key_cols, F.window("__ts", size).alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        *key_cols, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )
    out = f"{key_types}, window_start timestamp, window_end timestamp, n long, total long"
    return closed.groupBy(*key_cols).transformWithStateInPandas(WindowHistory(key_cols), out, "Append", "None")


class ChangelogEnricher(StatefulProcessor):
    """Facts and dimension changes arrive as one tagged stream keyed by the
    dimension key. A change sets the value in value state (a delete clears
    it); a fact is emitted with the value in force at its time. Within a
    batch, rows are applied in time order with changes first on ties;
    across batches, times are assumed to rise."""

    def __init__(self, key_col: str, time_col: str, seq_col: str):
        self.key_col, self.time_col, self.seq_col = key_col, time_col, seq_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", "value string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf = pdf.assign(fact_first=pdf["is_fact"].astype(int)).sort_values([self.time_col, "fact_first", self.seq_col], kind="stable")
        value = self.current.get()[0] if self.current.exists() else None
        out_ids, out_times, out_values = [], [], []
        for rec in pdf.itertuples(index=False):
            if rec.is_fact:
                out_ids.append(int(getattr(rec, self.seq_col)))
                out_times.append(int(getattr(rec, self.time_col)))
                out_values.append(value)
            elif str(rec.op).strip().upper() == "DELETE":
                value = None
            else:
                value = rec.value
        if value is None:
            self.current.clear()
        else:
            self.current.update((value,))
        if out_ids:
            yield pd.DataFrame(
                {
                    "fact_id": pd.Series(out_ids, dtype="int64"),
                    self.key_col: pd.Series([key[0]] * len(out_ids), dtype="int64"),
                    self.time_col: pd.Series(out_times, dtype="int64"),
                    "value": pd.Series(out_values, dtype=object),
                }
            )

    def close(self) -> None:
        return None


def changelog_join_stream(facts: DataFrame, changes: DataFrame, key_col: str, fact_id: str, fact_ms: str, change_id: str, change_ms: str, op: str, value: str) -> DataFrame:
    """Each fact with the dimension value in force at its time, from a
    change stream of inserts, updates and deletes (earlier output is never
    revised). Output: fact_id, key, time, value."""
    from pyspark.sql import functions as F

    from tributary.session import ship_package

    ship_package(facts.sparkSession)
    use_rocksdb_state(facts.sparkSession)
    f = facts.select(F.col(key_col), F.col(fact_ms).alias("t"), F.col(fact_id).alias("seq"), F.lit(True).alias("is_fact"), F.lit(None).cast("string").alias("op"), F.lit(None).cast("string").alias("value"))
    c = changes.select(F.col(key_col), F.col(change_ms).alias("t"), F.col(change_id).alias("seq"), F.lit(False).alias("is_fact"), F.col(op).alias("op"), F.col(value).alias("value"))
    out = f"fact_id long, {key_col} long, t long, value string"
    return f.unionByName(c).groupBy(key_col).transformWithStateInPandas(ChangelogEnricher(key_col, "t", "seq"), out, "Append", "None")


class CountWindows(StatefulProcessor):
    """Sum a value over each run of ``n`` consecutive rows of a key; the
    open run is held in state and emitted once it is complete."""

    def __init__(self, order: list[str], key_col: str, value_col: str, n: int = 5):
        self.order, self.key_col, self.value_col, self.n = order, key_col, value_col, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getValueState("open", "window_no long, size long, total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        window_no, size, total = self.open.get() if self.open.exists() else (1, 0, 0)
        done_no, done_total = [], []
        for v in pdf[self.value_col]:
            size += 1
            total += int(v)
            if size == self.n:
                done_no.append(int(window_no))
                done_total.append(int(total))
                window_no, size, total = window_no + 1, 0, 0
        self.open.update((int(window_no), int(size), int(total)))
        if done_no:
            yield pd.DataFrame(
                {self.key_col: [key[0]] * len(done_no), "window_no": pd.Series(done_no, dtype="int64"), "total_gold": pd.Series(done_total, dtype="int64")}
            )

    def close(self) -> None:
        return None


def count_windows_stream(stream: DataFrame, key_col: str, value_col: str, order: list[str], n: int = 5) -> DataFrame:
    """Streaming count windows of ``n`` rows per key (an incomplete run
    stays open in state)."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{key_col} string, window_no long, total_gold long"
    return stream.groupBy(key_col).transformWithStateInPandas(CountWindows(order, key_col, value_col, n), out, "Append", "None")


class OccurrenceCount(StatefulProcessor):
    """After every occurrence of a key (a word), its running count; rows
    keep their position columns."""

    def __init__(self, order: list[str], key_col: str):
        self.order, self.key_col = order, key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        start = int(self.count.get()[0]) if self.count.exists() else 0
        self.count.update((start + len(pdf),))
        out = pdf[self.order].copy()
        out[self.key_col] = key[0]
        out["running_count"] = pd.Series(range(start + 1, start + len(pdf) + 1), dtype="int64").to_numpy()
        yield out

    def close(self) -> None:
        return None


def occurrence_count_stream(stream: DataFrame, key_col: str, order: list[str], order_types: str, key_type: str = "string") -> DataFrame:
    """Streaming running count per key emitted after every occurrence."""
    from tributary.session import ship_package

    ship_package(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    out = f"{order_types}, {key_col} {key_type}, running_count long"
    return stream.groupBy(key_col).transformWithStateInPandas(OccurrenceCount(order, key_col), out, "Append", "None")
