"""Removing passages that occur more than once in a corpus, byte for byte.

A passage counts from a given length on. Each window of that length is keyed
by the least hashed gram inside it, the first if there are several; equal
windows then have equal keys. Neighbouring windows with one key form a run.
Runs with a key of their own cannot repeat, runs whose whole content occurs
twice repeat entirely. The others are compared by small groups of windows,
and window by window only where these groups differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.common import materialize, row_key, text_of
from tributary.session import ship_package
from tributary.tables import read_table

PASSAGE_BYTES = 200
_GRAM = 40
_BLOCK = 1 << 21
_GROUP = 12
_BATCH_PARTS = 4_000
_STRETCH = ["start", "first", "size", "key", "content", "copies"]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _Hashes:
    """Hashes of any stretch of a block from sums of its bytes times powers."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n, _BASE, dtype=np.uint64)
        powers[0] = 1
        self.inverse = np.full(n, _INVERSE, dtype=np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from sweeps over blocks."""
    n = len(values)
    padded = np.concatenate([values, np.full(-n % width, values.max(initial=0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def runs(data: np.ndarray, passage: int, gram: int) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, key, hash of the content) of each run."""
    hashes, at = _Hashes(data), np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    order = np.argsort(grams, kind="stable")
    rank = np.empty_like(order)
    rank[order] = at
    least = _sliding_least(rank, passage - gram + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    size = np.diff(np.concatenate([first, [len(least)]]))
    return first, size, grams[order[least[first]]].view(np.int64), hashes.of(first, first + size - 1 + passage).view(np.int64)


def _all_runs(texts: DataFrame, passage: int, gram: int) -> DataFrame:
    """(row, start, first, size, key, content, copies) of every run of every text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                for start in range(0, len(data) - passage + 1, _BLOCK):
                    first, size, key, content = runs(data[start : start + _BLOCK + passage - 1], passage, gram)
                    yield _stretches(batch.column(0), np.full(len(first), i), np.zeros(len(first), dtype=np.int64), first + start, size, key, content, np.ones(len(first), dtype=np.int64))

    return texts.select("row", "text").mapInArrow(found, _stretch_schema(texts))


def _stretch_schema(rows: DataFrame) -> StructType:
    schema = rows.select("row").schema
    for name in _STRETCH:
        schema = schema.add(name, "long")
    return schema


def _stretches(rows: pa.Array, at: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([rows.take(pa.array(at)), *map(pa.array, columns)], names=["row", *_STRETCH])


def _parts(held: DataFrame, listed: DataFrame, passage: int) -> DataFrame:
    """(row, start, size, copies, data): the bytes of the listed stretches.

    ``held`` has (row, start, data), the bytes of a row from ``start`` on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (start, data, wanted) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                first, size, copies = ([w[name] for w in wanted] for name in ("first", "size", "copies"))
                pieces = [data[f - start : f - start + n - 1 + passage] for f, n in zip(first, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * len(first))), pa.array(first), pa.array(size), pa.array(copies), pa.array(pieces, pa.binary())], names=["row", "start", "size", "copies", "data"]
                )

    schema = held.select("row").schema.add("start", "long").add("size", "long").add("copies", "long").add("data", "binary")
    return held.join(listed, ["row", "start"]).select("row", "start", "data", "wanted").mapInArrow(cut, schema)


def _groups(parts: DataFrame, width: int, passage: int, gram: int) -> DataFrame:
    """The windows of every part in groups of up to ``width`` neighbours.

    Groups are cut at fixed distances from the part's least gram, so that
    equal windows fall in groups with the same place. A group's key is the
    hash of the bytes that all windows of its place have in common."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, _BATCH_PARTS) for b in batches for at in range(0, b.num_rows, _BATCH_PARTS)):
            start, size, copies = (batch.column(c).to_numpy() for c in (1, 2, 3))
            hashes = _Hashes(np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8))
            lengths = size - 1 + passage
            begin = np.cumsum(lengths) - lengths
            grams = begin[:, None] + np.arange(passage - gram + 1)
            most = np.argmin(hashes.of(grams, grams + gram), axis=1)  # how far the gram lies from the start of the first window
            least = most - size + 1
            n = most // width - least // width + 1
            part = np.repeat(np.arange(len(n)), n)
            place = (most // width)[part] - np.arange(len(part)) + np.repeat(np.cumsum(n) - n, n)
            near, far = place * width, np.minimum(place * width + width - 1, passage - gram)
            skipped = most[part] - np.minimum(most[part], far)
            number = np.minimum(most[part], far) - np.maximum(least[part], near) + 1
            own, at = begin[part] + skipped, begin[part] + most[part]
            key = hashes.of(at - near, at - far + passage).view(np.int64)
            content = hashes.of(own, own + number - 1 + passage).view(np.int64)
            yield _stretches(batch.column(0), part, start[part], start[part] + skipped, number, key, content, copies[part])

    return parts.mapInArrow(grouped, _stretch_schema(parts))


def repeated_stretches(texts: DataFrame, passage: int = PASSAGE_BYTES, gram: int = _GRAM) -> DataFrame:
    """Stretches (row, start, end) of bytes, maybe overlapping, that hold all
    passages which start more than once in the column ``text``.

    Runs are compared first, then groups of windows within those that neither
    repeat whole nor stand alone, and single windows only where groups differ."""
    found = materialize(_all_runs(texts, passage, gram), "passage-runs")
    held, repeated = texts.select("row", F.lit(0).cast("long").alias("start"), F.col("text").cast("binary").alias("data")), None
    for width in (_GROUP, 1, None):
        keys = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1")
        # Written first, so that adaptive execution can split a frequent key in the join.
        keys = materialize(keys.select("key", "mixed"), "shared-keys")
        shared = materialize(found.join(keys, "key"), "shared-stretches")
        contents = shared.groupBy("key", "content", "mixed").agg(F.sum("copies").alias("copies"), F.min(F.struct("row", "start", "first", "size")).alias("one"))
        contents = materialize(contents, "stretch-contents")
        # Stretches that stand for several copies were reported with these.
        whole = shared.where("copies = 1").join(contents.where("copies > 1").select("key", "content"), ["key", "content"])
        whole = whole.select("row", F.col("first").alias("start"), (F.col("first") + F.col("size") - 1 + passage).alias("end"))
        repeated = whole if repeated is None else repeated.union(whole)
        if width:
            listed = contents.where("mixed").groupBy("one.row", "one.start").agg(F.collect_list(F.struct("one.first", "one.size", "copies")).alias("wanted"))
            held = materialize(_parts(held, listed, passage), "passage-parts")
            found = materialize(_groups(held, width, passage, gram), "window-groups")
    return repeated


def remove_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES) -> DataFrame:
    """Every text without the bytes that repeated passages cover.

    Returns (row, n_bytes, n_removed, n_spans, kept), the last as bytes. Null
    texts are empty. Rows repeated whole are copies of each other and lose
    everything from ``passage`` bytes on."""
    ship_package(docs.sparkSession, by_value=False)
    texts = docs.select(row_key().alias("row"), text_of().alias("text"))
    covered = repeated_stretches(texts, passage).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    covered = materialize(covered.withColumnRenamed("row", "covered_row"), "covered-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, end, n_spans = text.encode(), [], 0, 0
                for span in spans or []:
                    if span["start"] > end or not n_spans:
                        kept.append(data[end : span["start"]])
                        n_spans += 1
                    end = max(end, span["end"])
                rest = b"".join([*kept, data[end:]])
                for column, value in zip(columns, (len(data), len(data) - len(rest), n_spans, rest)):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(covered, F.col("row") == F.col("covered_row"), "left").select("row", "text", "spans")
    return joined.mapInArrow(cut, texts.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("row.id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
