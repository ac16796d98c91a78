"""Repeated steps: many rounds, finished rows leave, and billing against a plain loop."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from tributary.operators.rounds import until_done
from tributary.plans.ads_games import billable_ad_events

HOUR = 3_600_000


def test_rows_leave_once_done_however_many_rounds_it_takes(spark):
    given = []

    def step(rows):
        given.append(rows.count())
        return rows.withColumn("left", F.col("left") - 1).withColumn("done", F.col("left") <= 0)

    rows = spark.createDataFrame([(1, 1), (2, 3), (3, 103)], "id long, left int").coalesce(1)
    found = {r.id: r["round"] for r in until_done(rows, step).collect()}
    assert found == {1: 0, 2: 2, 3: 102}
    assert given == [3, 2, 2] + [1] * 100


def test_nothing_to_repeat(spark):
    rows = spark.createDataFrame([], "id long")
    assert until_done(rows, lambda df: df.withColumn("done", F.lit(True))).collect() == []


def test_billing_skips_what_follows_within_a_day(spark):
    # Made-up views and clicks over many days; some have no ad, some come twice.
    rng = random.Random(2)
    rows = [("a", " View", 9, h * HOUR) for h in (0, 20, 30, 45, 54)]
    rows += [(rng.choice(["b", None]), rng.choice(["click", "view"]), rng.randrange(3), rng.randrange(200) * HOUR) for _ in range(200)]
    rows += [rows[0], rows[7], ("b", None, 1, 0), ("b", "view", None, 0)]
    root = tempfile.mkdtemp(prefix="tributary-billing-")
    spark.createDataFrame(rows, "ad_id string, event string, user_id long, event_ms long").write.parquet(f"{root}/ad_events.parquet")
    expected, billed = {}, {}
    for ad, event, user, ms in sorted((r for r in rows if None not in r[1:3]), key=lambda r: r[3]):
        event = event.strip().lower()
        cell = expected.setdefault((ad, event, ms // (24 * HOUR)), [0, 0])
        cell[0] += 1
        if ms - billed.get((ad, event, user), -24 * HOUR) >= 24 * HOUR:
            billed[ad, event, user] = ms
            cell[1] += 1
    found = {(r.ad_id, r.event, r.day.toordinal() - 719_163): [r.events, r.billable] for r in billable_ad_events(spark, root).collect()}
    assert found == expected
    assert [found["a", "view", day] for day in (0, 1, 2)] == [[3, 1], [2, 1], [1, 1]]
