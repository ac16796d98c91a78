"""Jobs that take in batches give the same result after repeated, lost and restarted batches."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tributary.plans import delivery, event_table
from tributary.plans.delivery import category_revenue_top3_table, read_topic_from_offsets
from tributary.sinks.batch_log import BatchLog
from tributary.streaming.lateness import LateCorrectedCounts

DAY = 86_400_000


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="tributary-replays-")


def _arrivals():
    """Made-up rows (key, event time, arrival): many come late, some twice."""
    rng = random.Random(7)
    rows = [(rng.randrange(3), DAY + i * 400 - rng.choice([0, 0, 0, 900, 7_000, 60_000]), i, i) for i in range(400)]
    return rows + [rows[-1], rows[-1]]


@pytest.mark.parametrize("portions", [1, 3, 7])
def test_late_rows_correct_their_window_however_the_stream_is_cut(spark, root, portions):
    rows = _arrivals()
    counts = LateCorrectedCounts(BatchLog(spark, root), "k", 5_000)
    for batch_id in range(portions):
        part = rows[len(rows) * batch_id // portions : len(rows) * (batch_id + 1) // portions]
        # The two equal rows at the end stay in one portion.
        batch = spark.createDataFrame(part, "k long, event_ms long, arrival_us long, row_id long")
        counts.add(batch, batch_id)
        counts.add(batch, batch_id)
    counts.finish()

    expected, highest, late = {}, 0, []
    for i, (k, t, arrival, row_id) in enumerate(rows):
        window = t // 5_000 * 5_000
        seen = max((r[1] for r in rows if (r[2], r[3]) < (arrival, row_id)), default=0)
        cell = expected.setdefault((window, k), [0, 0])
        cell[seen >= window + 5_000] += 1
        late += [row_id] if seen >= window + 5_000 else []
    assert {(r.window_ms, r.k): [r.on_time, r.late] for r in counts.corrected().collect()} == expected
    assert sorted(r.row_id for r in counts.late_rows().collect()) == late and late
    assert counts.corrected().agg(F.sum("n")).first()[0] == len(rows)


def test_outputs_of_a_lost_try_stay_unseen(spark, root, monkeypatch):
    log = BatchLog(spark, root)
    assert log.last() == (-1, None) and log.read("numbers", "id long").collect() == []
    with monkeypatch.context() as broken:
        # A made-up failure after the output was written and before it was recorded.
        broken.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("made-up loss")))
        with pytest.raises(RuntimeError):
            log.write({"numbers": spark.range(3)}, 0, 5)
    log.write({"numbers": spark.range(3)}, 0, 5)
    assert log.last() == (0, 5) and log.read("numbers", "id long").count() == 3


# Messages made up for this test; some are deliberately corrupted.
MESSAGES = [
    ("user-behavior-json", '{"ts": 1000, "user_id": 1, "item_id": 2, "behavior": " View "}'),
    ("user-behavior-csv", "1000,1,2,view,more"),
    ("user-behavior-json", '{"ts": 1000, "user_id": 1, "item_id": 2, "behavior": "view"}'),
    ("user-behavior-json", '{"ts": "1000", "user_id": 1, "item_id": 2, "behavior": "view"}'),
    ("user-behavior-json", '{"ts": 1000, "user_id": 1, "item_id": 2, "behavior": 5}'),
    ("user-behavior-json", '{"ts": 1000, "user_id": 1, "item_id": 2, "behavior": "view"}] x'),
    ("user-behavior-csv", "1000,1,2"),
    ("user-behavior-csv", "1000,+1,2,view"),
    ("user-behavior-csv", "1000,1,2,  "),
    ("user-behavior-csv", ""),
    ("user-behavior-csv", "9223372036854775807,1,2,pay"),
    ("user-behavior-csv", f"{DAY},-1,2,cart"),
    ("user-behavior-json", f'{{"ts": {DAY}, "user_id": -1, "item_id": 2, "behavior": "cart"}}'),
]
EVENTS = [(1000, 1, 2, "view", 3), (DAY, -1, 2, "cart", 2), (2**63 - 1, 1, 2, "pay", 1)]


def _records(spark, part):
    rows = [(t, 0, i, v.encode(), i) for i, (t, v) in part]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, at long").withColumn("timestamp", F.timestamp_seconds("at")).drop("at")


def _events(df):
    return sorted((r.event_ms, r.user_id, r.item_id, r.behavior, r.messages) for r in df.collect())


def test_event_table_holds_each_event_once_after_replays(spark, root):
    event_table.create_event_table(spark, "replayed_events", f"{root}/table")
    numbered = list(enumerate(MESSAGES))
    for part in (numbered[:2], numbered[2:], numbered[2:], numbered[:2]):
        event_table.insert_events(_records(spark, part), "replayed_events", root)
    assert _events(spark.table("replayed_events")) == EVENTS
    assert spark.table("replayed_events").where("event_ms = 1000").first().first_seen.second == 0
    assert event_table.rejected_messages(spark, root).count() + sum(e[-1] for e in EVENTS) == len(MESSAGES)


def test_event_table_job_continues_after_a_stop(spark, root):
    numbered = list(enumerate(MESSAGES))
    for part in (numbered[:5], numbered[5:]):
        _records(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/in/action_messages.parquet")
        found = event_table.behavior_topics_to_event_table(spark, f"{root}/in", root=f"{root}/job")
    assert _events(found) == EVENTS


def _landed(spark, root, offsets):
    rows = [("t", p, o, None, f"{p}:{o}".encode(), o) for p in (0, 1) for o in offsets]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, at long")
    records.withColumn("timestamp", F.timestamp_seconds("at")).drop("at").coalesce(1).write.mode("append").parquet(f"{root}/in/action_messages.parquet")


def _values(df):
    return sorted(r.value for r in df.collect())


def test_top_three_is_kept_over_restarts_and_falling_totals(spark, root):
    # Made-up order lines: 90 items of one category; in the end the leaders are refunded.
    first = [(1, i, float(i)) for i in range(90)]
    refunds = [(1, i, -200.0) for i in range(40, 90)] + [(2, 5, 0.01), (1, 95, None)]
    for part in (first, refunds):
        spark.createDataFrame(part, "category_id long, item_id long, money double").coalesce(1).write.mode("append").parquet(f"{root}/in/order_lines.parquet")
        found = category_revenue_top3_table(spark, f"{root}/in", root=f"{root}/job")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 39, 39.0), (1, 2, 38, 38.0), (1, 3, 37, 37.0), (2, 1, 5, 0.01)]


def test_top_three_lie_in_files_that_every_task_can_read(spark, root):
    spark.createDataFrame([(1, 7, 2.5)], "category_id long, item_id long, money double").write.parquet(f"{root}/in/order_lines.parquet")
    found = category_revenue_top3_table(spark, f"{root}/in", root=f"{root}/job")
    assert [tuple(r) for r in found.collect()] == [(1, 1, 7, 2.5)] and found.inputFiles()


def test_orders_take_their_money_along_when_they_move_on(spark, root):
    # Made-up orders, in three runs; some lines and statuses come again or late.
    lines = [[(1, 10, 5.0), (2, 10, 1.25), (3, 11, 2.0)], [(1, 10, 5.0), (4, 12, None)], [(5, 11, -0.5)]]
    events = [[(1, 10, 100, " Created"), (2, 99, 100, "paid")], [(3, 10, 300, "paid"), (4, 10, 200, "shipped")], [(5, 11, 50, "created"), (6, 12, 60, None)]]
    totals = []
    for part, moved in zip(lines, events):
        spark.createDataFrame(part, "line_id long, order_id long, money double").coalesce(1).write.mode("append").parquet(f"{root}/in/order_lines.parquet")
        spark.createDataFrame(moved, "status_id long, order_id long, status_ms long, status string").coalesce(1).write.mode("append").parquet(f"{root}/in/order_status.parquet")
        found = {(r.status, r.is_total): (r.orders, r.revenue) for r in delivery.revenue_by_order_status(spark, f"{root}/in", root=f"{root}/job").collect()}
        totals.append(found)
        assert found[None, True] == tuple(map(sum, zip(*(v for (_, is_total), v in found.items() if not is_total))))
    assert totals[0] == {("created", False): (1, 6.25), (None, False): (1, 2.0), (None, True): (2, 8.25)}
    assert totals[2] == {("paid", False): (1, 6.25), ("created", False): (1, 1.5), (None, False): (1, 0.0), (None, True): (3, 7.75)}


PERSONS = [(i, i % 5, f"n{i}", i, None, i) for i in range(12)]
LINES = [(0, i, line) for i, line in enumerate(["a b a", "", "b", "a  c"])]


@pytest.mark.parametrize(
    ("job", "table", "schema", "rows", "expected"),
    [
        (delivery.person_rows_to_db_exactly_once, "person_updates", "seq long, id long, name string, age int, gender string, update_ms long", PERSONS, 12),
        (delivery.person_rows_to_db_append, "person_updates", "seq long, id long, name string, age int, gender string, update_ms long", PERSONS, 12),
        (delivery.word_totals_to_db_resumable, "word_lines", "file_no int, line_no long, line string", LINES, {"a": 3, "b": 2, "": 2, "c": 1}),
        (delivery.topic_relay_exactly_once, "action_messages", None, MESSAGES, len(MESSAGES)),
        (delivery.behavior_json_to_db_append, "action_messages", None, MESSAGES, 4),
        (delivery.behavior_json_to_db_upsert, "action_messages", None, MESSAGES, 2),
    ],
)
def test_delivery_jobs_continue_after_a_stop(spark, root, job, table, schema, rows, expected):
    for part in (slice(0, len(rows) // 2), slice(len(rows) // 2, None)):
        df = spark.createDataFrame(rows[part], schema) if schema else _records(spark, list(enumerate(rows))[part]).withColumn("key", F.lit(None).cast("binary"))
        df.coalesce(1).write.mode("append").parquet(f"{root}/in/{table}.parquet")
        found = job(spark, f"{root}/in", root=f"{root}/job")
    assert (dict(found.collect()) if isinstance(expected, dict) else found.count()) == expected
