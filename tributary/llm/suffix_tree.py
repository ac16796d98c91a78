"""Scoring texts with a probabilistic suffix tree.

The tree spells words byte by byte. Its states are contexts of the last few
bytes, then whole words, then words after the word before them. A longer context
is kept only if what follows it differs from what follows its own suffix, by a
likelihood-ratio test. Distributions are smoothed with those of the next shorter
state, and the longest state that matches gives the score: a word that training
has after the same word is predicted by the count of both, smoothed with its own
count, and that with its spelling; a word never met is predicted by its spelling.

The tree grows with the corpus, so no task ever holds it. It is written tables,
built from the shortest contexts to the longest. Every distinct word is scored
once by a join with them, and texts are joined with the pairs of words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.common import materialize, short_lived_tables, text_of
from tributary.session import ship_package
from tributary.tables import read_table

# Bytes of context; with the byte that follows they fit a 64-bit number.
DEPTH = 6
# A context met once cannot tell what else may follow it.
LEAST_CONTEXT = 2
# Scores of words with at least this share of all tokens are sent to every task,
# which are no more than its reciprocal; texts are joined with those of the others.
WORD_SHARE = 2e-6
# The same for pairs of words.
PAIR_SHARE = 2e-7
# Twice the log-likelihood gained must exceed so much for each following byte.
DIVERGENCE = 4.0
FOLDS, HELD_OUT = 5, 1
START, END = b"\n", b" "
_FLUSH_WORDS = 400_000
_FLUSH_PAIRS = 2_000_000
# Pairs are marked in a table of 2 ** (6 + 21) bits, built in 2 ** 6 parts.
_PART_BITS, _PLACE_BITS = 6, 21
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE_VALUES = pd.util.hash_array(np.arange(256))
_STEP = 0x9E3779B97F4A7C15
_BATCH_TEXTS = 100


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training, by a checksum of its id as text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``: lower-case bytes between white space.

    Rows marked ``held_out`` add their words, but nothing to the counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()

        def table() -> pa.RecordBatch:
            unseen = others.difference(counts)
            words, times = [*counts, *unseen], [*counts.values(), *[0] * len(unseen)]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], names=["word", "n"])

        for batch in batches:
            for text, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (others if held else counts).update(text.encode().lower().split())
                if len(counts) + len(others) > _FLUSH_WORDS:
                    yield table()
                    counts.clear()
                    others.clear()
        yield table()

    return texts.select("text", "held_out").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes with their marks, each one's place in its word, and the lengths."""
    marked = [START + w + END for w in words]
    lengths = np.array([len(w) for w in marked])
    data = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.int64)
    return data, np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths), lengths


def _shifted(data: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([np.zeros(by, dtype=np.int64), data])[: len(data)] << 8 * by


def _grams(counts: DataFrame) -> DataFrame:
    """(size, gram, n): every run of up to DEPTH + 1 bytes within a word and its
    marks, packed into a number, with how often it occurs in the corpus."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, place, lengths = _spelled(batch.column(0).to_pylist())
            times = np.repeat(batch.column(1).to_numpy(), lengths)
            grams = np.zeros(len(data), dtype=np.int64)
            for size in range(1, DEPTH + 2):
                grams |= _shifted(data, size - 1)
                inside = place >= max(1, size - 1)  # the start mark is never predicted
                found, at = np.unique(grams[inside], return_inverse=True)
                sums = np.bincount(at, weights=times[inside], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size, dtype=np.int32)), pa.array(found), pa.array(sums)], names=["size", "gram", "n"])

    return counts.select("word", "n").mapInArrow(packed, "size int, gram long, n long")


def suffix_tree(counts: DataFrame, texts: int, written: Callable[[DataFrame, str], DataFrame] = materialize) -> list[DataFrame]:
    """The tree by size of gram: (gram, share, chance), a gram being a context and
    the byte that follows.

    ``counts`` has every word to be scored with its count in training, ``texts``
    says how many texts end. ``share`` is how often the byte follows the context,
    ``chance`` its probability after the longest state that ends the context. A
    gram has at most 256 longer ones by one byte, so no join has a frequent key.
    ``written`` writes the tables."""
    ends = counts.sparkSession.createDataFrame([(1, START[0], texts), (2, START[0] << 8 | START[0], texts)], "size int, gram long, n long")
    grams = written(_grams(counts).union(ends).groupBy("size", "gram").agg(F.sum("n").alias("n")), "grams")
    context = W.partitionBy(F.shiftright("gram", 8))
    levels: list[DataFrame] = []
    for size in range(1, DEPTH + 2):
        level = grams.where(F.col("size") == size).select("gram", "n")
        if levels:
            shorter = levels[-1].select(F.col("gram").alias("suffix"), F.col("share").alias("suffix_share"), F.col("chance").alias("below"))
            level = level.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1))).join(shorter, "suffix").drop("suffix")
        else:
            level = level.withColumns({"suffix_share": F.lit(1.0), "below": F.lit(1 / 256)})
        level = level.withColumns({
            "total": F.sum("n").over(context), "followers": F.count(F.when(F.col("n") > 0, 1)).over(context),
            "gain": F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("suffix_share")))).over(context),
        })
        diverges = 2 * (F.col("gain") - F.col("total") * F.log("total")) > DIVERGENCE * F.col("followers")
        state = (F.col("total") >= LEAST_CONTEXT) & diverges if levels else F.col("total") > 0
        chance = F.when(state, (F.col("n") + F.col("followers") * F.col("below")) / (F.col("total") + F.col("followers"))).otherwise(F.col("below"))
        share = F.when(F.col("n") > 0, F.col("n") / F.col("total"))
        levels.append(written(level.select("gram", share.alias("share"), chance.alias("chance")), "suffix-tree"))
    return levels


def spell_words(words: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(number, spelled): the log10 probability of each word (number, word) by its bytes."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, place, lengths = _spelled(batch.column(1).to_pylist())
            grams = np.zeros(len(data), dtype=np.int64)
            for back in range(DEPTH + 1):
                grams |= np.where(place >= back, _shifted(data, back), 0)
            inside = place >= 1
            numbers = np.repeat(batch.column(0).to_numpy(), lengths)
            yield pa.RecordBatch.from_arrays([pa.array(numbers[inside]), pa.array(grams[inside])], names=["number", "gram"])

    # The longest gram at each place: of full size, or from the start mark, which no word contains.
    longest = levels[-1].select("gram", "chance")
    for size, level in enumerate(levels[1:-1], 2):
        longest = longest.union(level.where(F.shiftright("gram", 8 * (size - 1)) == START[0]).select("gram", "chance"))
    places = words.select("number", "word").mapInArrow(placed, "number long, gram long")
    # Many words share their first two bytes, but there are few such beginnings.
    first = F.col("gram") < 1 << 24
    found = places.where(first).join(F.broadcast(longest.where(first)), "gram").union(places.where(~first).join(longest.where(~first), "gram"))
    return found.groupBy("number").agg(F.sum(F.log10("chance")).alias("spelled"))


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the texts' words, with a 0 for the end of each text, and
    each text's number of these. A hash is a polynomial of the word's bytes."""
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACES[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_BYTE_VALUES[data] * np.cumprod(np.full(len(data), _STEP, dtype=np.uint64)))
    back = np.cumprod(np.full(len(data), pow(_STEP, -1, 1 << 64), dtype=np.uint64))
    words = (sums[ends - 1] - sums[starts - 1]) * back[starts]
    words ^= words >> np.uint64(32)
    until = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return np.insert(words, until, 0).view(np.int64), np.diff(until, prepend=0) + 1


@F.pandas_udf(T.LongType())
def word_hash(words: pd.Series) -> pd.Series:
    hashes, sizes = _hashes(words.tolist())
    return pd.Series(hashes[np.cumsum(sizes) - sizes])


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, _BATCH_TEXTS) for b in batches for at in range(0, b.num_rows, _BATCH_TEXTS))


def pair_counts(texts: DataFrame) -> DataFrame:
    """(context, word, more): how often the column ``text`` has a word after another,
    both as hashes, beyond the first time. Pairs met once have no row."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def table() -> pa.RecordBatch:
            context, word = map(np.concatenate, zip(*found))
            _, first, n = np.unique(word ^ context >> 1, return_index=True, return_counts=True)
            order = np.argsort(context[first])  # equal neighbours take less room in the shuffle
            return pa.RecordBatch.from_arrays([pa.array(context[first[order]]), pa.array(word[first[order]]), pa.array(n[order])], names=["context", "word", "n"])

        for batch in _few_texts(batches):
            hashes, _ = _hashes(batch.column(0).to_pylist())
            found.append((np.append(0, hashes[:-1]), hashes))  # before a text's first word is the end of another
            if sum(len(words) for _, words in found) > _FLUSH_PAIRS:
                yield table()
                found.clear()
        if found:
            yield table()

    # Counted in each task already, so that counting again before the shuffle gains nothing.
    pairs = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "context long, word long, n long").repartition("context", "word")
    return pairs.groupBy("context", "word").agg((F.sum("n") - 1).alias("more")).where("more > 0")


def word_contexts(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The states that are a whole word before the next: (context, pair, more, back, extra).

    ``words`` has each word's ``hash``, its count ``n`` and ``own``, its log10
    probability without context. The first time that a word follows another tells
    only that others may follow too, so it counts for ``own``. After a state every
    word's score changes by ``back``, and by ``extra`` too if it followed again."""
    after = W.partitionBy("context")
    found = pairs.join(words.select(F.col("hash").alias("word"), F.pow(F.lit(10.0), "own").alias("below")), "word")
    found = found.join(words.select(F.col("hash").alias("context"), F.col("n").alias("total")), "context")
    found = found.withColumn("firsts", F.col("total") - F.sum("more").over(after))
    found = found.withColumns({"back": F.log10(F.col("firsts") / F.col("total")), "extra": F.log10(1 + F.col("more") / (F.col("firsts") * F.col("below")))})
    found = found.withColumns({"gain": F.sum((F.col("more") + 1) * F.col("extra")).over(after) + F.col("total") * F.col("back"), "followers": F.count("*").over(after)})
    diverges = 2 * math.log(10) * F.col("gain") > DIVERGENCE * F.col("followers")
    return found.where(diverges).select("context", F.col("word").bitwiseXOR(F.shiftright("context", 1)).alias("pair"), "more", "back", "extra")


def pair_marks(pairs: DataFrame) -> np.ndarray:
    """A table of bits, of the same size for any corpus, with one set for each ``pair``."""

    def marked(part: pa.Table) -> pa.Table:
        bits = np.zeros(1 << _PLACE_BITS, dtype=bool)
        bits[part["place"].to_numpy()] = True
        return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    part = F.col("pair").bitwiseAND(F.lit((1 << _PART_BITS) - 1)).alias("part")
    place = F.shiftright("pair", _PART_BITS).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("place")
    marks = np.zeros((1 << _PART_BITS, 1 << _PLACE_BITS - 3), dtype=np.uint8)
    for row in pairs.select(part, place).groupBy("part").applyInArrow(marked, "part long, bits binary").collect():
        marks[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return marks


def text_sums(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, base, score, rare): what the common ``terms`` add
    to each text's scores, and which other terms the text has.

    Terms are words, by their hashes, and pairs of words, by their numbers with all
    bits turned. Tasks hold the common ones, and marks for the rest of the pairs:
    only pairs that are marked can be among the terms."""
    common = terms.where("common").select("term", "base", "score").toArrow()
    known, first = np.unique(common["term"].to_numpy(), return_index=True)
    # The last entry is what a term that is not found adds here.
    sums = [np.append(common[c].to_numpy()[first], 0.0) for c in ("base", "score")]
    marks = pair_marks(terms.where("is_pair AND NOT common").select(F.bitwise_not("term").alias("pair")))
    shared = texts.sparkSession.sparkContext.broadcast((pd.Index(known), sums, marks))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums, marks = shared.value
        for batch in _few_texts(batches):
            if not batch.num_rows:
                continue
            hashes, sizes = _hashes(batch.column(2).to_pylist())
            pair = hashes ^ np.append(0, hashes[:-1]) >> 1
            found = np.column_stack([hashes, ~pair]).ravel()
            at = known.get_indexer(found)
            rare = at < 0
            place = pair >> _PART_BITS & (1 << _PLACE_BITS) - 1
            rare[1::2] &= (marks[pair & (1 << _PART_BITS) - 1, place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            starts = 2 * (np.cumsum(sizes) - sizes)
            ends = np.append(0, np.cumsum(np.add.reduceat(rare, starts, dtype=np.int32), dtype=np.int32))
            columns = [pa.array(sizes), *(pa.array(np.add.reduceat(s[at], starts)) for s in sums), pa.ListArray.from_arrays(pa.array(ends), pa.array(found[rare]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "held_out", "n_tokens", "base", "score", "rare"])

    schema = texts.select("doc_id", "held_out").schema.add("n_tokens", "long").add("base", "double").add("score", "double").add("rare", T.ArrayType(T.LongType()))
    return texts.select("doc_id", "held_out", F.col("text").cast("binary")).mapInArrow(looked_up, schema)


def score_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Score every text by words alone and by the suffix tree.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score). Each text has one end token. A null text is empty, a null id
    belongs to the training part, repeated rows count as often as they occur.
    If nothing is left to train on, all words are unknown.
    """
    spark = docs.sparkSession
    ship_package(spark, by_value=False)
    texts = docs.select(F.col(id_column).alias("doc_id"), text_of().alias("text"), held_out(id_column).alias("held_out"))
    with short_lived_tables(spark) as written:
        pairs = written(pair_counts(texts.where(~F.col("held_out"))), "pair-counts")
        counts = written(word_counts(texts).withColumn("number", F.monotonically_increasing_id()), "word-counts")
        ends = texts.where(~F.col("held_out")).count()
        words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
        tokens, weight = words + ends, words + ends + 0.5 * (distinct + (ends > 0) + 1)
        least, pull = max(1.0, WORD_SHARE * tokens), max(1, distinct)  # words as yet unseen count as often as distinct ones
        levels = suffix_tree(counts, ends, written)
        end = levels[1].where(F.col("gram") == (START[0] << 8 | START[0])).first().chance
        # A long word's probability can be too small for a number; its logarithm is not.
        own = F.when(F.col("n") > 0, F.log10(F.col("n") + pull * F.pow(F.lit(10.0), "spelled"))).otherwise(math.log10(pull) + F.col("spelled")) - math.log10(tokens + pull)
        scores = counts.join(spell_words(counts, levels), "number").select("word", "n", own.alias("own"))
        scores = scores.union(spark.createDataFrame([(b"", ends, math.log10((ends + pull * end) / (tokens + pull)))], scores.schema))
        scores = written(scores.select(word_hash("word").alias("hash"), "n", "own"), "word-scores")
        pairs = written(word_contexts(pairs, scores), "word-contexts")
        # Each token is the context of one other, so that its own score can bring what it changes there.
        backs = pairs.select(F.col("context").alias("hash"), "back").distinct()
        own = F.col("own") + F.coalesce("back", F.lit(0.0))
        terms = scores.join(backs, "hash", "left").select(
            F.col("hash").alias("term"), F.lit(False).alias("is_pair"), (F.col("n") >= least).alias("common"),
            F.log10((F.col("n") + 0.5) / weight).alias("base"), own.alias("score"), (F.col("n") == 0).alias("unknown"),
        ).union(pairs.select(F.bitwise_not("pair"), F.lit(True), F.col("more") >= PAIR_SHARE * tokens, F.lit(0.0), "extra", F.lit(False)))
        terms = materialize(terms, "terms")
    found = materialize(text_sums(texts, terms).withColumn("number", F.monotonically_increasing_id()), "text-scores")
    rare = found.select("number", F.explode("rare").alias("term")).join(terms.where(~F.col("common")).hint("merge"), "term")
    sums = rare.groupBy("number").agg(F.sum("base").alias("rare_base"), F.sum("score").alias("rare_score"), F.count(F.when(F.col("unknown"), 1)).alias("unknown"))
    total = lambda kind: F.col(kind) + F.coalesce(f"rare_{kind}", F.lit(0.0))
    return found.drop("rare").join(sums, "number", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), total("base").alias("base_score"), total("score").alias("score"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under word frequencies and under the tree."""
    return score_texts(read_table(spark, sf_dir, "documents"))
