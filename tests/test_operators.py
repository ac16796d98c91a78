"""Operators on small hand-built inputs, including edge rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tributary.functions.addresses import ip_to_long
from tributary.functions.strings import split_keep_inner
from tributary.functions.udfs import register_ip_location
from tributary.operators import running
from tributary.operators.joins import asof_changelog_join, last_event_join, range_lookup
from tributary.operators.running import BEFORE, BEFORE_PEERS, Running, prefix_scan, recent_within, running_list
from tributary.operators.windows import count_windows, session_agg, with_cumulate_windows
from tributary.tables import files_per_portion

# made-up sales (province, city, amount): two provinces that take turns, with a refund and a tie
SALES = [("North", "Alba", 40), ("South", "Dune", 15), ("North", "Brin", -5), ("North", "Alba", 70), ("South", "Eyre", 15), ("North", "Cove", 70), ("South", "Dune", 2)]


def _sales(spark):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(SALES)], "seq long, province string, city string, amount int")


@pytest.mark.parametrize("chunk", [1, 2, 3, 100])
def test_prefix_scan_matches_fixture_for_any_chunking(spark, chunk):
    out = prefix_scan(
        _sales(spark), ["province"], [F.col("seq")],
        [Running("total", "sum", F.col("amount")), Running("mx", "max", F.col("amount")), Running("first_city", "first", F.col("city")),
         Running("best", "max", F.struct("amount", "seq", "city"))],
        chunk_by=F.col("seq"), chunk_ms=chunk,
    )
    rows = {r.seq: r for r in out.collect()}
    assert [rows[i].total for i in range(7)] == [40, 15, 35, 105, 30, 175, 32]
    assert [rows[i].mx for i in range(7)] == [40, 15, 40, 70, 15, 70, 15]
    assert {rows[i].first_city for i in range(7) if rows[i].province == "North"} == {"Alba"}
    # the later of two equal amounts wins
    assert rows[3].best.city == "Alba" and rows[5].best.city == "Cove" and rows[6].best.city == "Eyre"


def test_prefix_scan_null_keys_and_times(spark):
    # made-up rows with NULL keys and NULL times
    df = spark.createDataFrame([(None, None, 1), (None, 5, 2), ("a", 1, 3), ("a", None, 4)], "k string, t long, v int")
    out = prefix_scan(df, ["k"], [F.col("t"), F.col("v")], [Running("s", "sum", F.col("v"))], chunk_by=F.col("t"), chunk_ms=2)
    got = {(r.k, r.v, r.s) for r in out.collect()}
    assert got == {(None, 1, 1), (None, 2, 3), ("a", 4, 4), ("a", 3, 7)}


def test_prefix_scan_before_frames(spark):
    # made-up rows with a tie on time
    df = spark.createDataFrame([(1, 10), (1, 10), (2, 30), (3, 20)], "t long, v int")
    rows = prefix_scan(df, [], [F.col("t")], [Running("m", "max", F.col("v"))], chunk_by=F.col("t"), chunk_ms=1, frame=BEFORE_PEERS).collect()
    assert sorted((r.t, r.m) for r in rows) == [(1, None), (1, None), (2, 10), (3, 30)]
    rows = prefix_scan(df, [], [F.col("t")], [Running("c", "count", F.lit(1))], chunk_by=F.col("t"), chunk_ms=1, frame=BEFORE).collect()
    assert sorted(r.c for r in rows) == [0, 1, 2, 3]


def test_split_like_java(spark):
    # made-up text lines with spacing edge cases
    df = spark.createDataFrame([("red fox red",), ("a  b ",), ("",), (" ",), (" x",)], "line string")
    got = [r.t for r in df.select(split_keep_inner(F.col("line"), " ").alias("t")).collect()]
    assert got == [["red", "fox", "red"], ["a", "", "b"], [""], [], ["", "x"]]


def test_sessions_merge_at_exact_gap(spark):
    # made-up event times one gap apart
    df = spark.createDataFrame([("u", 1000), ("u", 6000), ("u", 11001), ("v", 0)], "user string, t long")
    rows = session_agg(df, ["user"], F.col("t"), 5000).collect()
    got = sorted((r.user, r.n, str(r.session_start), str(r.session_end)) for r in rows)
    assert [(g[0], g[1]) for g in got] == [("u", 1), ("u", 2), ("v", 1)]
    assert ("u", 2, "1970-01-01 00:00:01", "1970-01-01 00:00:11") in got


def test_cumulate_windows_and_rejects_bad_size(spark):
    # made-up event times
    df = spark.createDataFrame([(1000,), (9999,)], "ms long")
    rows = with_cumulate_windows(df, F.col("ms"), 5000, 10000).collect()
    assert sorted((r.ms, str(r.window_end)) for r in rows) == [
        (1000, "1970-01-01 00:00:05"), (1000, "1970-01-01 00:00:10"), (9999, "1970-01-01 00:00:10")]
    with pytest.raises(ValueError):
        with_cumulate_windows(df, F.col("ms"), 3000, 10000)


def test_count_windows_drop_incomplete_tail(spark):
    # made-up gold events
    df = spark.createDataFrame([("g", i, 1) for i in range(12)], "game_id string, event_ms long, gold int")
    rows = count_windows(df, ["game_id"], [F.col("event_ms")], 5, F.col("gold"), chunk_by=F.col("event_ms"), chunk_ms=4).collect()
    assert sorted((r.window_no, r.total_gold) for r in rows) == [(1, 5), (2, 5)]


def test_running_list_tail_and_expiry(spark):
    # made-up labelled rows
    df = spark.createDataFrame([(i, "u", i * 10_000, f"x{i}") for i in range(12)], "seq long, user string, t long, v string")
    rows = {r.seq: r.recent for r in running_list(df, ["user"], [F.col("seq")], F.col("v"), "recent", chunk_by=F.col("t"), chunk_ms=25_000, last_n=10).collect()}
    assert rows[0] == ["x0"] and rows[11] == [f"x{i}" for i in range(2, 12)]
    times = spark.createDataFrame([(1, 0), (2, 20), (3, 40), (4, 70)], "seq long, s long").withColumn("user", F.lit("u"))
    alive = {r.seq: r.alive for r in recent_within(times, ["user"], [F.col("seq")], F.col("s"), 30, F.col("seq"), "alive").collect()}
    assert [len(alive[i]) for i in (1, 2, 3, 4)] == [1, 2, 2, 1]


def test_ip_to_long_edges(spark):
    # made-up addresses, valid and malformed
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), ("",), (None,), ("unknown",), ("1.2.3.4.5",), (" 1.2.3.4",)], "ip string")
    assert [r.n for r in df.select(ip_to_long(F.col("ip")).alias("n")).collect()] == [16909060, 4294967295, None, None, None, None, None, None, None]


def test_range_lookup_inclusive_edges(spark):
    # made-up ranges and numbers on their edges
    ranges = spark.createDataFrame([(10, 20, "a"), (70_000, 200_000, "b")], "lo long, hi long, p string")
    facts = spark.createDataFrame([(n,) for n in (9, 10, 20, 21, 70_000, 131_072, 200_000, 200_001)], "n long")
    got = {r.n: r.p for r in range_lookup(facts, F.col("n"), ranges, "lo", "hi", "p", "p").collect()}
    assert got == {9: None, 10: "a", 20: "a", 21: None, 70_000: "b", 131_072: "b", 200_000: "b", 200_001: None}


def test_asof_changelog_join(spark):
    # made-up change log and facts
    changes = spark.createDataFrame(
        [(1, 100, 7, "a", "INSERT"), (2, 200, 7, "b", "update"), (3, 300, 7, None, "DELETE"), (4, 300, 8, "z", "INSERT")],
        "change_id long, change_ms long, category_id long, name string, op string",
    )
    facts = spark.createDataFrame([(1, 7, 50), (2, 7, 100), (3, 7, 250), (4, 7, 300), (5, 8, 299), (6, 9, 1000)], "line_id long, category_id long, event_ms long")
    out = asof_changelog_join(facts, changes, "category_id", "event_ms", change_ms="change_ms", change_seq="change_id", op="op", value="name", out="nm")
    assert {r.line_id: r.nm for r in out.collect()} == {1: None, 2: "a", 3: "b", 4: None, 5: None, 6: None}


def test_segments_with_exact_copies_keep_one_session(spark):
    from tributary.operators.windows import with_segments

    # made-up arrivals: a copy of the row that opens the second session
    rows = [("u", 0), ("u", 100), ("u", 100), ("u", 101)]
    df = spark.createDataFrame(rows * 1, "k string, t long")
    for chunk in (1, 50, 1000):
        seg = with_segments(df, ["k"], [F.col("t")], F.col("t"), 10, closed_gap=False, chunk_ms=chunk, name="sid")
        sizes = sorted(r["count"] for r in seg.groupBy("sid").count().collect())
        assert sizes == [1, 3]


def test_chunk_width_follows_the_hottest_key(spark):
    from tributary.plans.common import chunk_width

    # made-up rows: key 'hot' has 1000 rows over 0..999 ms, key 'cold' two rows
    rows = [("hot", t) for t in range(1000)] + [("cold", 0), ("cold", 999)]
    df = spark.createDataFrame(rows, "k string, t long")
    assert chunk_width(df, ["k"], F.col("t"), 1, target_rows=5000) == 1000
    assert chunk_width(df, ["k"], F.col("t"), 1, target_rows=100) == 100
    assert chunk_width(df, ["k"], F.col("t"), 250, target_rows=100) == 250
    assert chunk_width(df.where(F.col("t") < 0), ["k"], F.col("t"), 7) == 7


def test_a_burst_of_one_key_is_cut_into_chunks(spark):
    from tributary.operators.running import with_chunks

    # made-up rows: all of one key's rows fall into the same instant
    df = spark.range(20_000).select(F.lit("hot").alias("k"), F.lit(5).cast("long").alias("t"), "id")
    order = [F.col("t"), F.col("id")]
    cut = with_chunks(df, ["k"], order, chunk_by=F.col("t"), chunk_ms=1000, target_rows=1000)
    chunks = cut.groupBy("__tributary_chunk").agg(F.count("id").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy("lo").collect()
    assert max(c.n for c in chunks) <= 3000 and all(a.hi < b.lo for a, b in zip(chunks, chunks[1:]))
    out = prefix_scan(cut, ["k"], order, [Running("n", "count", F.lit(1))], chunk_by=F.col("t"), chunk_ms=1000)
    assert out.where("n <> id + 1").count() == 0 and out.count() == 20_000
    last = running_list(df, ["k"], order, F.col("id").cast("string"), "last", chunk_by=F.col("t"), chunk_ms=1000, last_n=3)
    assert last.where("id = 19999").first()["last"] == ["19997", "19998", "19999"]


def test_last_event_of_a_busy_key_is_carried_over_chunks(spark):
    # made-up clicks and orders of one user, who clicks once and orders for a long time
    orders = spark.range(5_000).select(F.lit("u").alias("user"), (F.col("id") * 10).alias("t"), "id").unionByName(
        spark.createDataFrame([(None, 50, -1), ("v", 50, -2)], "user string, t long, id long")
    )
    clicks = spark.createDataFrame([("u", 20, "b"), ("u", 20, "a"), ("u", 21, "c"), ("v", 51, "d"), (None, 1, "e")], "user string, t long, ad string")
    found = last_event_join(orders, clicks, "user", "t", "ad", chunk_ms=1_000)
    assert found.columns == ["user", "t", "id", "ad"]
    expected = {**{i: None if i < 2 else "a" if i == 2 else "c" for i in range(5_000)}, -1: None, -2: None}
    assert {r.id: r.ad for r in found.collect()} == expected


def test_rules_of_a_folder_are_shipped_file_by_file(spark, tmp_path):
    # Made-up ranges; a cluster refuses local folders.
    for name, lines in {"part-a.txt": ["a|b|10|19|x|y|North"], "part-b.txt": ["a|b|20|29|x|y|South", "short|line"], "_SUCCESS": ["a|b|30|39|x|y|Nowhere"]}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    register_ip_location(spark, str(tmp_path), "made_up_location")
    shipped = {path.rsplit("/", 1)[-1] for path in spark.sparkContext.listFiles}
    assert {"part-a.txt", "part-b.txt"} <= shipped
    assert tmp_path.name not in shipped
    found = spark.sql("SELECT ip, made_up_location(ip) AS at FROM VALUES ('0.0.0.12'), ('0.0.0.29'), ('0.0.0.30'), (NULL) AS t(ip)").collect()
    assert {r.ip: r["at"] for r in found} == {"0.0.0.12": "North", "0.0.0.29": "South", "0.0.0.30": None, None: None}


def test_whole_lists_of_a_hot_key_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(running, "LIST_BLOCK", 4)
    monkeypatch.setattr(running, "LISTED_PER_TASK", 50)
    values = [None if i % 7 == 3 else f"v{i}" for i in range(40)]
    rows = [("hot", i, v) for i, v in enumerate(values)] + [(None, 5, "x"), (None, 6, "y"), ("one", 1, None)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    out = running_list(df, ["k"], [F.col("t")], F.col("v"), "all").withColumn("task", F.spark_partition_id())
    found = out.collect()
    assert {(r.k, r.t): r["all"] for r in found} == {
        (k, t): [v for other, at, v in rows if other == k and at <= t and v is not None] for k, t, _ in rows
    }
    assert len(found) == len(rows)
    assert len({r.task for r in found if r.k == "hot"}) > 3


def test_landed_files_are_read_in_few_portions(spark, tmp_path):
    spark.range(0, 9, 1, 9).write.parquet(f"{tmp_path}/many.parquet")
    spark.range(0, 1, 1, 1).write.parquet(f"{tmp_path}/one.parquet")
    assert files_per_portion(spark, str(tmp_path), "many", 4) == 3
    assert files_per_portion(spark, str(tmp_path), "one", 4) == 1
