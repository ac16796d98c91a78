"""Jobs without an exact SQL statement of their result: checked against
brute force, error bounds or their delivery guarantees."""

from __future__ import annotations

import collections
import os
import tempfile

import duckdb
import pytest

from tributary.plans import actions, ads_games, delivery, orders


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _duck(sf, sql):
    con = duckdb.connect()
    for t in ("order_lines", "ad_events", "gold_events", "action_messages", "actions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_approx_quartiles_rank_error(spark, sf):
    got = {r.category_id: r for r in orders.approx_money_quartiles(spark, sf).collect()}
    amounts = collections.defaultdict(list)
    for cat, money in _duck(sf, "SELECT category_id, money FROM order_lines WHERE money IS NOT NULL"):
        amounts[cat].append(money)
    for cat, vals in amounts.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.25, got[cat].q1), (0.5, got[cat].median), (0.75, got[cat].q3)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_approx_distinct_error_bounds(spark, sf):
    got = {(r.ad_id, r.day): r.users_est for r in ads_games.approx_distinct_ad_users(spark, sf).collect()}
    exact = {(a, d): n for a, d, n in _duck(sf, "SELECT ad_id, make_timestamp(event_ms * 1000)::DATE, count(DISTINCT user_id) FROM ad_events WHERE user_id IS NOT NULL GROUP BY ALL")}
    assert got.keys() == exact.keys()
    close = [abs(got[k] - exact[k]) <= 0.10 * exact[k] + 2 for k in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(got[k] - exact[k]) <= 0.25 * exact[k] + 2 for k in exact)


def test_math_functions(spark, sf):
    for r in ads_games.math_functions(spark, sf).collect():
        g = r.gold
        assert r.times_ten == g * 10 and r.ratio == g / 1000
        assert r.rem == int(abs(g) % 2) * (1 if g >= 0 else -1)
        assert r.half == int(g / 2)
        assert 0 <= r.dice <= 9


def test_iterate_countdown_brute_force(spark, sf):
    for r in ads_games.iterate_countdown(spark, sf).collect():
        v, steps = r.gold - 3, 1
        while v > 0:
            v, steps = v - 3, steps + 1
        assert (r.result, r.steps) == (v, steps)


def test_partition_by_key_keeps_users_together(spark, sf):
    rows = actions.partition_by_key(spark, sf).collect()
    parts = collections.defaultdict(set)
    for r in rows:
        parts[r.user_id].add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert len(rows) == _duck(sf, "SELECT count(*) FROM actions")[0][0]


def test_spread_rows_evenly_is_balanced_and_repeatable(spark, sf):
    first = actions.spread_rows_evenly(spark, sf, 8).collect()
    sizes = collections.Counter(r.part for r in first)
    mean = len(first) / 8
    assert set(sizes) <= set(range(8)) and max(sizes.values()) <= 1.1 * mean + 20
    again = actions.spread_rows_evenly(spark, sf, 8).collect()
    assert collections.Counter((r.action_id, r.part) for r in first) == collections.Counter((r.action_id, r.part) for r in again)


def test_partition_by_rule(spark, sf):
    rule = {"view": 1, "click": 2, "pay": 3}
    for r in actions.partition_by_rule(spark, sf).collect():
        label = r.action.strip().lower() if r.action is not None else None
        assert r.part == rule.get(label, 0)


def test_upsert_rerun_is_idempotent(spark, sf):
    once = sorted(delivery.person_rows_to_db_upsert(spark, sf, runs=1).collect())
    twice = sorted(delivery.person_rows_to_db_upsert(spark, sf, runs=2).collect())
    assert once == twice


def test_tail_files_resumes_without_loss(spark):
    root = tempfile.mkdtemp(prefix="tributary-tail-")
    files = os.path.join(root, "files")
    os.makedirs(files)
    # made-up file contents: a multi-byte line and a line still being written
    with open(os.path.join(files, "1.txt"), "wb") as fh:
        fh.write("a\ndaten 数据\npart".encode("utf-8"))
    with open(os.path.join(files, "2.txt"), "wb") as fh:
        fh.write(b"x\n")
    out = os.path.join(root, "run")
    first = {(r.file_no, r.line_no, r.text) for r in delivery.tail_files(spark, files, out).collect()}
    assert first == {(1, 1, "1:a"), (1, 2, "1:daten 数据"), (2, 1, "2:x")}
    with open(os.path.join(files, "1.txt"), "ab") as fh:
        fh.write("ial é\nz\n".encode("utf-8"))
    second = {(r.file_no, r.line_no, r.text) for r in delivery.tail_files(spark, files, out).collect()}
    assert second == first | {(1, 3, "1:partial é"), (1, 4, "1:z")}


def test_streaming_dedupe_within_horizon(spark):
    from tributary.streaming.dedupe import dedupe_within_horizon

    root = tempfile.mkdtemp(prefix="tributary-dedupe-")
    src = os.path.join(root, "in")
    # made-up deliveries: action 1 arrives twice, in two files
    spark.createDataFrame([(1, 86_400_000), (2, 86_401_000)], "action_id long, event_ms long").write.parquet(f"{src}/a")
    spark.createDataFrame([(1, 86_400_000), (3, 86_402_000)], "action_id long, event_ms long").write.parquet(f"{src}/b")
    stream = spark.readStream.schema("action_id long, event_ms long").option("maxFilesPerTrigger", "1").parquet(f"{src}/*")
    from tributary.streaming.runner import run_available

    run_available(dedupe_within_horizon(stream, ["action_id"], "event_ms").writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    assert sorted(r.action_id for r in spark.read.parquet(f"{root}/out").collect()) == [1, 2, 3]


def test_insert_select_batch_and_stream(spark):
    from tributary.sinks.tables import insert_select

    root = tempfile.mkdtemp(prefix="tributary-insert-")
    spark.sql(f"CREATE TABLE tributary_insert_target (user_id BIGINT, behavior STRING) USING parquet LOCATION '{root}/table'")
    try:
        # made-up decoded rows; the filter mirrors an INSERT ... SELECT ... WHERE job
        rows = spark.createDataFrame([(1, "view"), (2, "pay"), (None, "cart")], "user_id bigint, behavior string")
        insert_select(rows.where("user_id IS NOT NULL AND behavior <> 'pay'"), "tributary_insert_target")
        assert sorted(tuple(r) for r in spark.table("tributary_insert_target").collect()) == [(1, "view")]
        with pytest.raises(ValueError):
            insert_select(spark.readStream.format("rate").load(), "tributary_insert_target")
    finally:
        spark.sql("DROP TABLE IF EXISTS tributary_insert_target")
