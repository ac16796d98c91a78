"""Reports of live streams equal plain loops over all rows, however the stream is cut."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tributary.sinks.batch_log import BatchLog
from tributary.streaming.deadlines import unpaid_orders
from tributary.streaming.rates import BusiestSpans, once_by_arrival
from tributary.streaming.reports import HOUR_MS, PeakOnline, VisitorsSoFar
from tributary.streaming.runner import run_available

DAY = 24 * HOUR_MS
ACTIONS = "action_id long, user_id long, event_ms long"


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="tributary-reports-")


def _actions():
    """Made-up actions over two days: some late by hours, some twice, some without user, id or time."""
    rng = random.Random(3)
    rows = [(i, rng.randrange(6), DAY + i * 500_000 - rng.choice([0, 0, 0, 9 * HOUR_MS])) for i in range(300)]
    rows += [(300, None, DAY + 5), (None, 2, 3 * DAY), (301, 2, None), (302, 3, 5 * HOUR_MS - HOUR_MS // 2), rows[4], rows[4]]
    return rows


def _fed(spark, reports, rows, portions):
    for batch_id in range(portions):
        part = rows[len(rows) * batch_id // portions : len(rows) * (batch_id + 1) // portions]
        batch = spark.createDataFrame(part, ACTIONS)
        reports.add(batch, batch_id)
        reports.add(batch, batch_id)
    return reports


@pytest.mark.parametrize("portions", [1, 4])
def test_visitors_since_midnight(spark, root, portions):
    rows = _actions()
    reports = _fed(spark, VisitorsSoFar(BatchLog(spark, root)), rows, portions)
    reached = max(t for *_, t in rows if t is not None)
    before_end = {r.report_ms for r in reports.current().collect()}
    reports.finish()
    expected = {}
    for day in {t // DAY * DAY for *_, t in rows if t is not None}:
        for until in range(day + HOUR_MS, day + DAY + 1, HOUR_MS):
            covered = [r for r in rows if r[2] is not None and day <= r[2] < until]
            if covered:
                expected[until] = tuple(len({r[k] for r in covered} - {None}) for k in (0, 1))
    assert {r.report_ms: (r.actions, r.users) for r in reports.current().collect()} == expected
    assert before_end == {until for until in expected if until <= reached}


@pytest.mark.parametrize("portions", [1, 4])
def test_most_users_online_at_a_moment(spark, root, portions):
    rows = _actions()
    reports = _fed(spark, PeakOnline(BatchLog(spark, root)), rows, portions)
    reports.finish()
    stays = [(u, t, t + HOUR_MS // 2) for _, u, t in rows if u is not None and t is not None]
    expected = {}
    for hour in {x // HOUR_MS * HOUR_MS for _, start, end in stays for x in (start, end - 1)}:
        moments = {hour} | {start for _, start, _ in stays if hour <= start < hour + HOUR_MS}
        online = {at: len({u for u, start, end in stays if start <= at < end}) for at in moments}
        peak = max(online.values())
        expected[hour] = (peak, min(at for at, n in online.items() if n == peak))
    assert {r.period_ms: (r.peak, r.peak_ms) for r in reports.current().collect()} == expected


def test_reports_of_an_empty_stream(spark, root):
    for reports in (VisitorsSoFar(BatchLog(spark, f"{root}/a")), PeakOnline(BatchLog(spark, f"{root}/b"))):
        reports.add(spark.createDataFrame([], ACTIONS), 0)
        reports.finish()
        assert reports.current().collect() == []


def test_busiest_seconds_over_batches_and_chunks(spark, root):
    # Made-up arrivals in microseconds; one user sends bursts that cross batches and chunks.
    rng = random.Random(5)
    second = 1_000_000
    times = sorted([rng.randrange(900 * second) for _ in range(400)] + [k * 300 * second + d * second for k in (1, 2) for d in range(-9, 9)])
    rows = [(i, rng.choice([1, 1, 1, 2, None]), us) for i, us in enumerate(times)]
    rows += [(501 + i, 3, us * second) for i, us in enumerate((1000, 1020, 1040, 1070))]
    spans = BusiestSpans(BatchLog(spark, f"{root}/log"))
    parts = [rows[:150], rows[150:290] + rows[100:103], rows[290:]]
    for i, part in enumerate(parts):
        landed = spark.createDataFrame(part + part[-2:], "action_id long, user_id long, us long").withColumn("arrival_ts", F.timestamp_micros("us")).drop("us")
        landed.coalesce(1).write.parquet(f"{root}/in/{i}")
        stream = once_by_arrival(spark.readStream.schema(landed.schema).parquet(f"{root}/in/*")).select("user_id", F.unix_micros("arrival_ts").alias("arrival_us"))
        run_available(stream.writeStream.foreachBatch(spans.add), f"{root}/checkpoint")
    expected = {}
    for user in (1, 2, 3):
        own = [us for _, u, us in rows if u == user]
        rate = {us: sum(us - 30 * second < other <= us for other in own) for us in own}
        peak = max(rate.values())
        expected[user] = (peak, min(us for us, n in rate.items() if n == peak), len(own))
    assert {r.user_id: (r.peak, r.peak_us, r.actions) for r in spans.users().collect()} == expected
    assert expected[3] == (2, 1020 * second, 4)


def test_alert_comes_once_both_streams_have_passed_the_deadline(spark, root):
    # Made-up orders with a deadline of 100 seconds; a row without an order only moves the time on.
    lines = [
        [(1, 1, 10_000, 500), (1, 2, 10_003, -100), (2, 3, 20_000, 700), (3, 4, 30_000, 0), (1, 1, 10_000, 500)],
        [(1, 5, 110_001, 9), (None, None, 900_000, 0)],
        [(1, 6, 950_000, 9)],
    ]
    settling = [[(2, 5_000, True), (1, 12_000, False)], [(3, 130_001, True)], [(None, 900_000, False)]]
    alerts = []
    for i, (placed, events) in enumerate(zip(lines, settling)):
        spark.createDataFrame(placed, "order_id long, line long, at long, value long").coalesce(1).write.parquet(f"{root}/lines/{i}")
        spark.createDataFrame(events, "order_id long, at long, settles boolean").coalesce(1).write.parquet(f"{root}/events/{i}")
        streams = [spark.readStream.schema(spark.read.parquet(f"{root}/{name}/0").schema).parquet(f"{root}/{name}/*") for name in ("lines", "events")]
        run_available(unpaid_orders(*streams, wait_ms=100_000).writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/checkpoint")
        alerts.append(sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect()))
    first = (1, 10_000, 110_000, 2, 400)
    assert alerts == [[], [first], [first, (3, 30_000, 130_000, 1, 0)]]
