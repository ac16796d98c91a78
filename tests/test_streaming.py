"""Streaming forms agree with the batch jobs over several micro-batches."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from tributary.operators.ranking import top_n
from tributary.operators.windows import window_agg
from tributary.streaming.ranking import hot_items_on_close

DAY = 86_400_000  # keeps event times away from epoch 0, where the watermark starts


def test_hot_items_rank_on_close_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="tributary-hot-")
    schema = "event_ms long, category_id long, action string, item_id long"
    # made-up actions in three files, arriving in order; the last file has a
    # far-future row whose only job is to close the earlier windows
    files = [
        [(DAY + 1000, 1, "view", 10), (DAY + 1500, 1, "view", 11), (DAY + 2500, 1, "view", 10), (DAY + 3000, 2, "cart", 20)],
        [(DAY + 5000, 1, "view", 11), (DAY + 5200, 1, "view", 11), (DAY + 9000, 1, "view", 12), (DAY + 9999, 2, "cart", 21)],
        [(DAY + 12000, 1, "view", 12), (DAY + 10_000_000, 9, "view", 99)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/in/*")
    hot_items_on_close(stream, f"{root}/out", f"{root}/ck")
    got = spark.read.parquet(f"{root}/out").where(F.col("category_id") != 9)

    batch_in = spark.createDataFrame([r for rows in files for r in rows], schema).where(F.col("category_id") != 9)
    counts = window_agg(batch_in, ["category_id", "action", "item_id"], F.col("event_ms"), 10_000, [F.count(F.lit(1)).alias("n")], slide_ms=2_000)
    want = top_n(counts, ["window_start", "category_id", "action"], [F.col("n").desc(), F.col("item_id").asc()], 3)
    cols = ["window_start", "category_id", "action", "item_id", "n", "rank"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert got.count() > 0 and os.path.isdir(f"{root}/ck")


def test_hot_items_count_late_rows_and_hold_no_state_in_tasks(spark):
    root = tempfile.mkdtemp(prefix="tributary-hot-late-")
    schema = "event_ms long, category_id long, action string, item_id long"
    rng = random.Random(3)
    # Made-up actions, up to 20 s late; some have no category or no time.
    rows = [(DAY + i * 150 - rng.randrange(20_000), rng.choice([1, 2, None]), "view", rng.randrange(6)) for i in range(400)] + [(None, 1, "view", 1)]
    portions = [rows[:150], rows[150:300], rows[300:], [(2 * DAY, 9, "view", 99)]]
    for i, part in enumerate(portions):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{root}/in/{i}")
        # Each run continues where the one before stopped.
        hot_items_on_close(spark.readStream.schema(schema).parquet(f"{root}/in/*"), f"{root}/out", f"{root}/ck", delay_ms=20_000)

    counts = window_agg(spark.createDataFrame(rows[:-1], schema), ["category_id", "action", "item_id"], F.col("event_ms"), 10_000, [F.count(F.lit(1)).alias("n")], slide_ms=2_000)
    want = top_n(counts, ["window_start", "category_id", "action"], [F.col("n").desc(), F.col("item_id").asc()], 3)
    found = spark.read.parquet(f"{root}/out").select(*want.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert not os.path.exists(f"{root}/ck/state")


def _file_stream(spark, root, schema, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{i}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/in/*")


def test_running_count_state_matches_batch(spark):
    from tributary.streaming.runner import run_available
    from tributary.streaming.state import running_count_stream

    root = tempfile.mkdtemp(prefix="tributary-count-")
    schema = "action_id long, user_id long, arrival_ms long"
    # made-up arrivals over three micro-batches, with a repeated row
    batches = [[(1, 7, 10), (2, 8, 11), (3, 7, 12)], [(4, 7, 20), (4, 7, 20)], [(5, 8, 30)]]
    stream = _file_stream(spark, root, schema, batches)
    out = running_count_stream(stream, "user_id", "action_id", ["arrival_ms", "action_id"])
    run_available(out.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    got = sorted((r.action_id, r.user_id, r.seen) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(1, 7, 1), (2, 8, 1), (3, 7, 2), (4, 7, 3), (4, 7, 4), (5, 8, 2)]


def test_followup_and_flush_timers_fire_once(spark):
    from tributary.streaming.runner import run_available
    from tributary.streaming.state import followups_stream, periodic_flush_stream

    root = tempfile.mkdtemp(prefix="tributary-timers-")
    schema = "user_id long, game_id string, gold long, t timestamp"
    import datetime as dt

    base = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)

    def at(s):
        return base + dt.timedelta(seconds=s)

    # made-up events; the last batch only moves event time far ahead
    batches = [
        [(1, "g", 5, at(1)), (1, "g", 7, at(1)), (2, "h", 1, at(3))],
        [(1, "g", 2, at(29)), (1, "g", 4, at(31))],
        [(9, "z", 0, at(100_000))],
    ]
    stream = _file_stream(spark, root, schema, batches)
    follow = followups_stream(stream, "user_id", "t", 20_000)
    run_available(follow.writeStream.format("parquet").option("path", f"{root}/f"), f"{root}/ckf")
    got = sorted((r.user_id, r.due_ms, r.requests) for r in spark.read.parquet(f"{root}/f").collect() if r.user_id != 9)
    def ms(s):
        return int(at(s).timestamp() * 1000)

    assert got == [(1, ms(21), 2), (1, ms(49), 1), (1, ms(51), 1), (2, ms(23), 1)]

    stream2 = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/in/*")
    flush = periodic_flush_stream(stream2, "game_id", "t", "gold", 30_000)
    run_available(flush.writeStream.format("parquet").option("path", f"{root}/p"), f"{root}/ckp")
    got = sorted((r.game_id, r.flush_ms, r.total_gold, r.events) for r in spark.read.parquet(f"{root}/p").collect() if r.game_id != "z")
    assert got == [("g", ms(30), 14, 3), ("g", ms(60), 4, 1), ("h", ms(30), 1, 1)]


def test_list_and_expiring_map_state_match_batch(spark):
    from pyspark.sql import functions as F

    from tributary.operators.running import Running, prefix_scan, running_list
    from tributary.operators.windows import with_segments
    from tributary.streaming.runner import run_available
    from tributary.streaming.state import expiring_subkey_counts_stream, recent_values_stream

    root = tempfile.mkdtemp(prefix="tributary-lists-")
    schema = "action_id long, user_id long, action string, t long"
    # made-up actions over three batches: gaps of 20, 20 and 30 s for 'view'
    batches = [
        [(1, 7, "view", 0), (2, 7, "cart", 5_000), (3, 8, "view", 1_000)],
        [(4, 7, "view", 20_000), (5, 7, "view", 40_000)] + [(10 + i, 8, "fav", 2_000 + i) for i in range(12)],
        [(6, 7, "view", 70_000), (7, 7, "cart", 90_000)],
    ]
    stream = _file_stream(spark, root, schema, batches)
    recent = recent_values_stream(stream, "user_id", "action_id", "action", ["t", "action_id"], 10)
    run_available(recent.writeStream.format("parquet").option("path", f"{root}/r"), f"{root}/ckr")
    stream2 = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/in/*")
    expiring = expiring_subkey_counts_stream(stream2, "user_id", "action_id", "action", "t", ["t", "action_id"], 30_000)
    run_available(expiring.writeStream.format("parquet").option("path", f"{root}/e"), f"{root}/cke")

    rows = spark.createDataFrame([r for b in batches for r in b], schema)
    order = [F.col("t"), F.col("action_id")]
    want_recent = running_list(rows, ["user_id"], order, F.col("action"), "recent", chunk_by=F.col("t"), chunk_ms=10_000, last_n=10)
    assert sorted((r.action_id, tuple(r.recent)) for r in spark.read.parquet(f"{root}/r").collect()) == sorted(
        (r.action_id, tuple(r.recent)) for r in want_recent.collect()
    )
    seg = with_segments(rows, ["user_id", "action"], order, F.col("t"), 30_000, closed_gap=True, chunk_ms=10_000, name="seg")
    want = prefix_scan(seg, ["user_id", "action", "seg"], order, [Running("count", "count", F.lit(1))], chunk_by=F.col("t"), chunk_ms=10_000)
    got = sorted((r.action_id, r["count"]) for r in spark.read.parquet(f"{root}/e").collect())
    assert got == sorted((r.action_id, r["count"]) for r in want.collect())
    assert dict(got)[6] == 1 and dict(got)[5] == 3


def test_closed_sessions_match_batch(spark):
    from pyspark.sql import functions as F

    from tributary.operators.windows import session_agg
    from tributary.streaming.runner import run_available
    from tributary.streaming.sessions import closed_sessions

    root = tempfile.mkdtemp(prefix="tributary-sessions-")
    schema = "user_id long, event_ms long"
    # made-up events; gaps of exactly 5 s stay together; the last batch only closes sessions
    batches = [[(1, DAY + 1000), (1, DAY + 6000), (2, DAY + 2000)], [(1, DAY + 11001), (2, DAY + 3000), (1, DAY + 12000)], [(9, DAY + 10_000_000)]]
    stream = _file_stream(spark, root, schema, batches)
    run_available(closed_sessions(stream, "user_id", "event_ms").writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").where(F.col("user_id") != 9).collect())
    rows = spark.createDataFrame([r for b in batches for r in b], schema).where(F.col("user_id") != 9)
    want = sorted(tuple(r) for r in session_agg(rows, ["user_id"], F.col("event_ms"), 5000).select("user_id", "session_start", "session_end", "n").collect())
    assert got == want and len(got) == 3


def test_stream_stream_joins_match_batch(spark):
    from pyspark.sql import functions as F

    from tributary.operators.joins import interval_join
    from tributary.streaming.joins import interval_join_stream, window_left_join_stream
    from tributary.streaming.runner import run_available

    root = tempfile.mkdtemp(prefix="tributary-sjoin-")
    s_schema, l_schema = "status_id long, order_id long, status_ms long", "line_id long, order_id long, event_ms long"
    # made-up status events and order lines on the interval edges (-1000 included, +1000 excluded)
    statuses = [[(1, 5, DAY + 10_000), (2, 6, DAY + 20_000)], [(3, 7, DAY + 30_000)], [(9, 99, DAY + 9_000_000)]]
    lines = [[(10, 5, DAY + 9_000), (11, 5, DAY + 11_000), (12, 6, DAY + 20_999)], [(13, 7, DAY + 29_500), (14, 8, DAY + 30_000)], [(19, 99, DAY + 9_000_000)]]
    s_stream = _file_stream(spark, f"{root}/s", s_schema, statuses)
    l_stream = _file_stream(spark, f"{root}/l", l_schema, lines)
    j = interval_join_stream(s_stream, l_stream, "order_id", "status_ms", "event_ms", -1000, 1000)
    run_available(j.writeStream.format("parquet").option("path", f"{root}/ij"), f"{root}/ckij")
    got = sorted((r.status_id, r.line_id) for r in spark.read.parquet(f"{root}/ij").collect() if r.order_id != 99)
    s_all = spark.createDataFrame([r for b in statuses for r in b], s_schema)
    l_all = spark.createDataFrame([r for b in lines for r in b], l_schema)
    want = sorted((r.status_id, r.line_id) for r in interval_join(s_all, l_all, ["order_id"], "status_ms", "event_ms", -1000, 1000).collect() if r.status_id != 9)
    assert got == want == [(1, 10), (2, 12), (3, 13)]

    l_stream2 = spark.readStream.schema(l_schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/l/in/*")
    s_stream2 = spark.readStream.schema(s_schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/s/in/*")
    lj = window_left_join_stream(l_stream2, s_stream2, "order_id", "event_ms", "status_ms", 5_000)
    run_available(lj.writeStream.format("parquet").option("path", f"{root}/lj"), f"{root}/cklj")
    from tributary.operators.joins import tumbling_window_join

    got = sorted((r.line_id, r.status_id if r.status_id is not None else -1) for r in spark.read.parquet(f"{root}/lj").where(F.col("order_id") != 99).collect())
    batch = tumbling_window_join(l_all.where(F.col("order_id") != 99), s_all, ["order_id"], "event_ms", "status_ms", 5_000, how="left")
    want = sorted((r.line_id, r.status_id if r.status_id is not None else -1) for r in batch.collect())
    assert got == want == [(10, -1), (11, 1), (12, 2), (13, -1), (14, -1)]


def test_count_and_distinct_stream_matches_batch_job(spark, data_dir):
    from pyspark.sql import functions as F

    from tributary.functions.strings import label
    from tributary.plans.ads_games import ad_event_running_counts
    from tributary.streaming.runner import run_available
    from tributary.streaming.state import count_and_distinct_stream

    base = os.path.join(data_dir, "sf0.01")
    root = tempfile.mkdtemp(prefix="tributary-distinct-")
    ads = spark.read.parquet(f"{base}/ad_events.parquet").where(F.col("event").isNotNull()).select("ad_id", label("event").alias("event"), "user_id", "event_ms")
    # the same rows replayed as three micro-batches, cut by event time
    cuts = ads.agg(F.percentile_approx("event_ms", [0.33, 0.66])).first()[0]
    for i, (lo, hi) in enumerate([(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]):
        part = ads
        if lo is not None:
            part = part.where(F.col("event_ms") > lo)
        if hi is not None:
            part = part.where(F.col("event_ms") <= hi)
        part.coalesce(1).write.parquet(f"{root}/in/{i}")
    stream = spark.readStream.schema(ads.schema).option("maxFilesPerTrigger", "1").parquet(f"{root}/in/*")
    out = count_and_distinct_stream(stream, ["ad_id", "event"], "user_id", ["event_ms", "user_id"], "ad_id string, event string, user_id long, event_ms long, events long, users long")
    run_available(out.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    cols = ["ad_id", "event", "event_ms", "user_id", "events", "users"]
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").select(*cols).collect())
    want = sorted(tuple(r) for r in ad_event_running_counts(spark, base).select(*cols).collect())
    assert got == want


def test_window_history_stream_matches_batch(spark):
    from pyspark.sql import functions as F

    from tributary.functions.times import ms_to_ntz, ts_to_ntz
    from tributary.operators.running import Running, prefix_scan
    from tributary.streaming.runner import run_available
    from tributary.streaming.state import window_counts_with_history_stream

    root = tempfile.mkdtemp(prefix="tributary-history-")
    schema = "item_id long, action string, event_ms long"
    # made-up actions; the last batch only closes the open windows
    batches = [
        [(1, "view", DAY + 1000), (1, "view", DAY + 2000), (2, "cart", DAY + 3000)],
        [(1, "view", DAY + 12000), (1, "view", DAY + 15000), (2, "cart", DAY + 31000)],
        [(1, "view", DAY + 40000), (9, "view", DAY + 9_000_000)],
    ]
    stream = _file_stream(spark, root, schema, batches)
    out = window_counts_with_history_stream(stream, ["item_id", "action"], "item_id long, action string", "event_ms", "10 seconds")
    run_available(out.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    got = sorted(
        (r.item_id, r.action, r.window_start, r.n, r.total)
        for r in spark.read.parquet(f"{root}/out").withColumn("window_start", ts_to_ntz(F.col("window_start"))).where(F.col("item_id") != 9).collect()
    )
    rows = spark.createDataFrame([r for b in batches for r in b], schema).where(F.col("item_id") != 9)
    counts = rows.groupBy("item_id", "action", (F.floor(F.col("event_ms") / 10_000) * 10_000).cast("long").alias("ws")).agg(F.count(F.lit(1)).alias("n"))
    hist = prefix_scan(counts, ["item_id", "action"], [F.col("ws")], [Running("total", "sum", F.col("n"))], chunk_by=F.col("ws"), chunk_ms=10_000)
    want = sorted((r.item_id, r.action, r.window_start, r.n, r.total) for r in hist.select("item_id", "action", ms_to_ntz(F.col("ws")).alias("window_start"), "n", "total").collect())
    assert got == want and len(got) == 5


def test_changelog_join_and_count_windows_streams(spark):
    from pyspark.sql import functions as F

    from tributary.operators.joins import asof_changelog_join
    from tributary.operators.windows import count_windows
    from tributary.streaming.runner import run_available
    from tributary.streaming.state import changelog_join_stream, count_windows_stream

    root = tempfile.mkdtemp(prefix="tributary-cl-")
    f_schema = "line_id long, category_id long, event_ms long"
    c_schema = "change_id long, change_ms long, category_id long, name string, op string"
    # made-up facts and changes; two streams do not advance in lockstep, so
    # each arrives whole in one micro-batch and order comes from the times
    facts = [[(1, 7, 50), (2, 7, 100), (3, 8, 120)], [(4, 7, 250), (5, 7, 300), (6, 8, 400)]]
    changes = [[(1, 100, 7, "a", "INSERT"), (2, 110, 8, "x", "insert")], [(3, 200, 7, "b", "update"), (4, 300, 7, None, "DELETE")]]
    spark.createDataFrame([r for b in facts for r in b], f_schema).coalesce(1).write.parquet(f"{root}/f/0")
    spark.createDataFrame([r for b in changes for r in b], c_schema).coalesce(1).write.parquet(f"{root}/c/0")
    fs = spark.readStream.schema(f_schema).parquet(f"{root}/f/*")
    cs = spark.readStream.schema(c_schema).parquet(f"{root}/c/*")
    out = changelog_join_stream(fs, cs, "category_id", "line_id", "event_ms", "change_id", "change_ms", "op", "name")
    run_available(out.writeStream.format("parquet").option("path", f"{root}/out"), f"{root}/ck")
    got = {r.fact_id: r.value for r in spark.read.parquet(f"{root}/out").collect()}
    fa = spark.createDataFrame([r for b in facts for r in b], f_schema)
    ch = spark.createDataFrame([r for b in changes for r in b], c_schema)
    want = {r.line_id: r.nm for r in asof_changelog_join(fa, ch, "category_id", "event_ms", change_ms="change_ms", change_seq="change_id", op="op", value="name", out="nm").collect()}
    assert got == want == {1: None, 2: "a", 3: "x", 4: "b", 5: None, 6: "x"}

    g_schema = "game_id string, user_id long, gold int, event_ms long"
    # made-up gold events: 12 for game g over three batches, 3 for game h
    gold = [[("g", 1, i, 100 + i) for i in range(4)] + [("h", 2, 1, 50)], [("g", 1, i, 200 + i) for i in range(4, 9)], [("g", 1, i, 300 + i) for i in range(9, 12)] + [("h", 2, 2, 60), ("h", 2, 3, 70)]]
    gs = _file_stream(spark, f"{root}/g", g_schema, gold)
    cw = count_windows_stream(gs, "game_id", "gold", ["event_ms", "user_id", "gold"], 5)
    run_available(cw.writeStream.format("parquet").option("path", f"{root}/cw"), f"{root}/ckcw")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/cw").collect())
    rows = spark.createDataFrame([r for b in gold for r in b], g_schema)
    want = sorted(tuple(r) for r in count_windows(rows, ["game_id"], [F.col("event_ms"), F.col("user_id"), F.col("gold")], 5, F.col("gold"), chunk_by=F.col("event_ms"), chunk_ms=100).select("game_id", "window_no", "total_gold").collect())
    assert got == want == [("g", 1, 10), ("g", 2, 35)]
