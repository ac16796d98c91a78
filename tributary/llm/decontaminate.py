"""Benchmark decontamination as a prefix-filtered set join.

An item's windows are sets of shingles. Shingles are ordered by their
frequency in the corpus, and of each window only the rarest one, its prefix,
has to be joined: a window can occur only where its prefix does. Places where
the whole window would not fit into the document are ruled out by length and
position, and the rest is verified shingle by shingle. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tributary.llm.common import ascii_lower, keep_rows, materialize, row_key, text_of
from tributary.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20
# Digits, lower-case letters and everything beyond ASCII make up words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), _BETWEEN_WORDS), "")


def _shingles(words: Column, size: int) -> Column:
    """All runs of ``size`` words, in order, joined by blanks."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(size))))


def benchmark_shingles(benchmark: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Items by distinct wording: (item, item_ids) and (item, at, shingle, size, n, span).

    ``size`` is the shingle's number of words, ``n`` the item's, and ``span``
    the number of shingles in a window of the item.
    """
    worded = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(text_of()).alias("words")).where(F.size("words") > 0)
    items = materialize(worded.groupBy("words").agg(F.collect_set("item_id").alias("item_ids")).withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    by_size = F.when(size == 1, _shingles(F.col("words"), 1)).when(size == 2, _shingles(F.col("words"), 2)).otherwise(_shingles(F.col("words"), SHINGLE_WORDS))
    parts = items.select("item", size.alias("size"), F.size("words").alias("n"), F.posexplode(by_size).alias("at", "shingle"))
    parts = parts.withColumn("span", F.least(F.col("n"), F.lit(window)) - F.col("size") + 1)
    return items.select("item", "item_ids"), materialize(parts, "benchmark-shingles")


def _prefixes(parts: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """The rarest shingle of every window that can occur at all, with the first
    and last start of the windows that it stands for."""
    ahead = W.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    rated = parts.join(frequency, "shingle", "left").withColumn("rank", F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "at", "shingle"))
    # A window's shingles are the next ``span``; shorter items have one window.
    least = F.array_min(F.slice(F.collect_list("rank").over(ahead), 1, F.col("span")))
    windows = rated.withColumn("prefix", least).where(F.col("at") <= F.col("n") - F.least(F.col("n"), F.lit(window)))
    windows = windows.where(F.col("prefix.frequency") > 0)
    return windows.groupBy("item", "n", "span", "size", F.col("prefix.at").alias("prefix_at"), F.col("prefix.shingle").alias("shingle")).agg(F.min("at").alias("first_start"), F.max("at").alias("last_start"))


def window_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Every occurrence of a window: (row, item, start, length) in words, and the items."""
    items, parts = benchmark_shingles(benchmark, window)
    wanted = materialize(parts.select("shingle").distinct(), "wanted-shingles")
    worded = docs.select(row_key().alias("row"), words_of(text_of()).alias("words"))
    found = None
    for (size,) in sorted(parts.select("size").distinct().collect()):  # at most three sizes
        placed = worded.select("row", "words", F.posexplode("words").alias("place", "word")).where(F.col("place") + size <= F.size("words"))
        shingle = F.concat_ws(" ", "word", *(F.get("words", F.col("place") + k) for k in range(1, size)))
        some = placed.select("row", F.size("words").alias("n_words"), "place", shingle.alias("shingle")).join(wanted, "shingle")
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = worded.select("row", F.size("words").alias("n_words"), F.lit(0).alias("place"), F.lit("").alias("shingle")).where(F.lit(False))
    seen = materialize(found, "shared-shingles")
    frequency = seen.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency"))
    prefixes = materialize(_prefixes(parts, frequency, window), "prefix-shingles")
    length = F.least(F.col("n"), F.lit(window))
    shift = F.col("place") - F.col("prefix_at")
    placed = seen.join(prefixes, "shingle").withColumn("shift", shift)
    placed = placed.where((F.col("shift") + F.col("last_start") >= 0) & (F.col("shift") + F.col("first_start") + length <= F.col("n_words")))
    needed = placed.select("row", "item", "shift", "span", F.explode(F.sequence(F.col("first_start"), F.col("last_start") + F.col("span") - 1)).alias("at"), length.alias("length")).distinct()
    needed = needed.join(parts.select("item", "at", "shingle"), ["item", "at"]).withColumn("place", F.col("shift") + F.col("at"))
    same = needed.join(seen.select("row", "place", "shingle").distinct(), ["row", "place", "shingle"])
    ahead = W.partitionBy("row", "item", "shift").orderBy("at").rangeBetween(0, window - 1)
    # Shingles of a window all match if ``span`` follow one another from its start.
    run = F.size(F.filter(F.collect_list("at").over(ahead), lambda x: x < F.col("at") + F.col("span")))
    hits = same.withColumn("run", run).where(F.col("run") == F.col("span"))
    return hits.select("row", "item", (F.col("shift") + F.col("at")).alias("start"), "length"), items


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For every document, how many words lie inside an occurrence of a benchmark window.

    Returns ``row`` (the row's key), ``n_words``, ``n_hit``, ``item_ids`` (sorted
    as text) and ``contaminated``. A window is ``window`` consecutive words of
    an item, or the whole item if it is shorter. Null texts have no words.
    Items without words match nothing; an item without an id adds hits but no
    id. Rows repeated whole all get the same result; either table may be empty.
    """
    hits, items = window_hits(docs, benchmark, window)
    hits = materialize(hits, "window-hits")
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))))
    words = hits.groupBy("row").agg(F.size(covered).cast("long").alias("n_hit"))
    named = hits.select("row", "item").distinct().join(items, "item").select("row", F.explode("item_ids").alias("item_id"))
    named = named.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    found = materialize(words.join(named, "row", "left").withColumnRenamed("row", "hit_row"), "contaminated-rows")
    sized = docs.select(row_key().alias("row"), F.size(words_of(text_of())).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sized.join(found, F.col("row") == F.col("hit_row"), "left").select(
        "row", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated; columns as in ``docs``."""
    return keep_rows(docs, contamination(docs, benchmark).where(~F.col("contaminated")))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's benchmark hits, with a digest of the items that occur in it."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        F.col("row.id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
