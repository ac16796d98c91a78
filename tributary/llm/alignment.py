"""Which tokens of two tokenizers stand for the same bytes of a text.

Tokens that overlap are linked, and a text is cut into groups wherever tokens
of both end together. How many documents link a pair of tokens tells real
counterparts from chance overlaps. These counts are gathered by a minimal
perfect hash of the pairs that occur at all: each task counts into a vector
with one place per pair, the vectors are summed as a tree, and a second pass
aligns the documents again and looks the counts up. The hash keeps its pairs,
so that a foreign pair is never mistaken for a known one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import materialize, text_of
from tributary.session import ship_package
from tributary.tables import read_table

# Pairs whose counts a task holds at once; more are looked up in further passes.
PAIRS_AT_ONCE = 4_000_000
SHARD_PAIRS = 50_000
VECTOR_PLACES = 1 << 16
BRANCHES = 16
_SLICE_TOKENS = 100_000
_TEXTS_AT_ONCE = 100
_SEEN_PAIRS = 1_000_000

# How byte-level tokenizers split a text before they merge.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level BPE given as JSON and a SentencePiece model, side by side."""

    def __init__(self, definition: str, model: bytes):
        parsed = json.loads(definition)
        letters = _byte_letters()
        special = {t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("the first tokenizer must know every byte")
        first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            first_bytes[i] = token
        self.bytes = first_bytes, [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.lengths = tuple(np.array([len(token) for token in table]) for table in self.bytes)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts end to end, and how many each text has, in both
        tokenizers. The first gets a space before each text, which the second adds
        itself. A text that the second does not give back has none in either."""
        second = self.second.encode(texts, num_threads=1)
        data = [(" " + text).encode() if text else b"" for text in texts]
        ids = np.fromiter(chain.from_iterable(second), dtype=id_type(self.lengths[1]))
        if b"".join(map(self.bytes[1].__getitem__, ids.tolist())) != b"".join(data):
            same = [b"".join([self.bytes[1][i] for i in found]) == x for found, x in zip(second, data)]
            if not all(same):
                return self.encode([text if kept else "" for text, kept in zip(texts, same)])
        first = [self.first.encode_ordinary(" " + text) if text else [] for text in texts]
        counts = [np.array([len(found) for found in lists], dtype=np.int64) for lists in (first, second)]
        return [np.fromiter(chain.from_iterable(first), dtype=id_type(self.lengths[0])), ids], counts


def id_type(lengths: np.ndarray) -> np.dtype:
    """How the ids of a vocabulary are stored: little-endian, in two bytes where they fit."""
    return np.dtype("<u2" if len(lengths) <= 1 << 16 else "<u4")


@dataclass
class Links:
    """The ids of some documents, and for each pair of overlapping tokens, in
    order: the tokens' places, whether both end there, and the document."""

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    closes: np.ndarray
    doc: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        return self.a[self.a_at].astype(np.int64) << 32 | self.b[self.b_at]


def align(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray, a_counts: np.ndarray) -> Links:
    """Align documents laid end to end; ``a_counts``: how many tokens of ``a`` each has.

    Between two neighbouring ends of either tokenizer lies one overlap, so the
    overlaps are the distinct ends."""
    ends = np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])
    marks = np.zeros(ends[0][-1] + 1 if len(a) else 0, dtype=np.uint8)
    for own, bit in zip(ends, (1, 2)):
        marks[own] |= bit
    marks = marks[marks > 0]
    a_ends, b_ends = marks & 1, marks >> 1
    a_at, b_at = (np.cumsum(own, dtype=np.int64) - own for own in (a_ends, b_ends))
    return Links(a, b, a_at, b_at, marks == 3, np.repeat(np.arange(len(a_counts)), a_counts)[a_at])


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def perfect_levels(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash of distinct keys: one bitmap per level, and the keys by their place.

    A key takes the first level where no other key falls on its bit; its place
    is the number of bits set before its own."""
    levels, placed = [], []
    while len(keys):
        at = (_mixed(keys, len(levels)) % np.uint64(2 * len(keys))).astype(np.int64)
        alone = np.bincount(at, minlength=2 * len(keys)) == 1
        taken = alone[at]
        levels.append(alone)
        placed.append(keys[taken][np.argsort(at[taken])])
        keys = keys[~taken]
    return levels, np.concatenate(placed) if placed else keys


class PairIndex:
    """Pair -> its place among all pairs, or -1. Built from the hashes of shards."""

    def __init__(self, shards: list[tuple[int, list[int], bytes, bytes]], n_shards: int):
        depth = max((len(sizes) for _, sizes, _, _ in shards), default=0)
        self.starts, self.sizes = np.zeros((n_shards, depth), dtype=np.int64), np.zeros((n_shards, depth), dtype=np.int64)
        bits, at = [], 0
        for shard, sizes, packed, _ in shards:
            self.sizes[shard, : len(sizes)] = sizes
            self.starts[shard, : len(sizes)] = at + np.cumsum([0, *sizes[:-1]])
            bits.append(np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=sum(sizes), bitorder="little"))
            at += sum(sizes)
        flat = np.concatenate([*bits, np.zeros(64 - at % 64, dtype=np.uint8)])
        self.words = np.packbits(flat, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.keys = np.concatenate([np.frombuffer(keys, dtype="<i8") for *_, keys in shards]) if shards else np.zeros(0, dtype=np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        found = np.full(len(pairs), -1, dtype=np.int64)
        shard, rest = pairs % len(self.sizes), np.arange(len(pairs))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard[rest], level]
            rest, size = rest[size > 0], size[size > 0]
            bit = self.starts[shard[rest], level] + (_mixed(pairs[rest], level) % size.astype(np.uint64)).astype(np.int64)
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            taken = (word >> shift & np.uint64(1)).astype(bool)
            below = word[taken] & (np.uint64(1) << shift[taken]) - np.uint64(1)
            found[rest[taken]] = self.before[bit[taken] >> 6] + np.bitwise_count(below)
            rest = rest[~taken]
        known = found >= 0
        known[known] = self.keys[found[known]] == pairs[known]
        return np.where(known, found, -1)


def token_ids(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """(doc_id, a, b, pairs): each text's ids in both tokenizers, stored as
    ``id_type`` says. Some rows also hold pairs that are linked somewhere, as
    64-bit numbers; every linked pair is in at least one."""
    with open(byte_bpe, encoding="utf-8") as definition, open(piece_model, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(*files.value)
        seen = np.zeros(0, dtype=np.int64)
        for batch in (whole.slice(at, _TEXTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, _TEXTS_AT_ONCE)):
            ids, counts = both.encode(batch.column(1).to_pylist())
            fresh = np.setdiff1d(align(*ids, *both.lengths, counts[0]).pairs, seen)
            seen = np.union1d(seen, fresh) if len(seen) < _SEEN_PAIRS else fresh
            a, b = ([x.tobytes() for x in np.split(own, np.cumsum(n)[:-1])] for own, n in zip(ids, counts))
            found = [fresh.tobytes() if len(fresh) else None, *[None] * (batch.num_rows - 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.binary()) for x in (a, b, found))], names=["doc_id", "a", "b", "pairs"])

    schema = docs.select("doc_id").schema.add("a", "binary").add("b", "binary").add("pairs", "binary")
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(encoded, schema)


def _aligned(batches: Iterator[pa.RecordBatch], lengths: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Links]]:
    """Runs of rows with at most about ``_SLICE_TOKENS`` tokens, each with its links."""
    for batch in batches:
        (a_bounds, a), (b_bounds, b) = (_ids(batch.column(name), size) for name, size in zip(("a", "b"), lengths))
        edges = np.flatnonzero(np.diff((a_bounds[1:] - a_bounds[0]) // _SLICE_TOKENS, prepend=-1))
        for start, end in zip(edges, [*edges[1:], batch.num_rows]):
            own = a[a_bounds[start] : a_bounds[end]], b[b_bounds[start] : b_bounds[end]]
            yield batch.slice(start, end - start), align(*own, *lengths, np.diff(a_bounds[start : end + 1]))


def _ids(column: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's ids start, and all of them end to end."""
    column, kind = column.cast(pa.large_binary()), id_type(lengths)
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return bounds // kind.itemsize, np.frombuffer(column.buffers()[2] or b"", dtype=kind)


def linked_pairs(tokens: DataFrame) -> DataFrame:
    """The distinct pairs of linked ids: ``pair`` is the first id times 2**32 plus the second."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(found))], names=["pair"])

    return tokens.where(F.col("pairs").isNotNull()).select("pairs").mapInArrow(unpacked, "pair long").distinct()


def index_pairs(pairs: DataFrame, n_pairs: int) -> PairIndex:
    """Hash the pairs shard by shard; only the finished hashes come together."""
    n_shards = n_pairs // SHARD_PAIRS * 2 + 1

    def hashed(table: pa.Table) -> pa.Table:
        levels, keys = perfect_levels(table.column("pair").to_numpy())
        bits = np.packbits(np.concatenate(levels), bitorder="little").tobytes()
        row = {"shard": table.column("shard")[:1].to_pylist(), "sizes": [[len(x) for x in levels]], "bits": [bits], "keys": [keys.astype("<i8").tobytes()]}
        return pa.table(row, schema=pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("keys", pa.binary())]))

    shards = pairs.withColumn("shard", F.pmod("pair", F.lit(n_shards))).groupBy("shard").applyInArrow(hashed, "shard long, sizes array<long>, bits binary, keys binary")
    return PairIndex([(r.shard, r.sizes, bytes(r.bits), bytes(r.keys)) for r in shards.collect()], n_shards)


def document_counts(tokens: DataFrame, lengths: tuple[np.ndarray, np.ndarray], index: PairIndex) -> np.ndarray:
    """For each place of the index, how many documents link its pair."""
    shared = tokens.sparkSession.sparkContext.broadcast(index)
    n = len(index.keys)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n, dtype=np.int64)
        for _, links in _aligned(batches, lengths):
            places = shared.value.find(links.pairs)
            once = np.unique(links.doc[places >= 0] * n + places[places >= 0])
            counts += np.bincount(once % n, minlength=n)
        if counts.any():
            yield from _vectors({i: counts[i * VECTOR_PLACES : (i + 1) * VECTOR_PLACES] for i in range(-(-n // VECTOR_PLACES))})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype="<i8")
        yield from _vectors(sums)

    leaves = tokens.mapInArrow(counted, "part int, counts binary").withColumn("branch", F.spark_partition_id() % BRANCHES)
    branches = leaves.repartition("part", "branch").select("part", "counts").mapInArrow(summed, "part int, counts binary")
    total = np.zeros(n, dtype=np.int64)
    for row in branches.repartition("part").mapInArrow(summed, "part int, counts binary").collect():
        total[row.part * VECTOR_PLACES : (row.part + 1) * VECTOR_PLACES] = np.frombuffer(row.counts, dtype="<i8")
    return total


def _vectors(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part, counts in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.astype("<i8").tobytes()], pa.binary())], names=["part", "counts"])


def _best(index: PairIndex, counts: np.ndarray) -> np.ndarray:
    """Which pairs have the highest count of all pairs with their first id."""
    first = index.keys >> 32
    highest = np.zeros(first.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, first, counts)
    return counts == highest[first]


def _with_counts(batch: pa.RecordBatch, links: Links, known: tuple[PairIndex, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Add what an index knows of the links to the columns ``n_best`` and ``count_sum``."""
    index, counts, best = known
    places = index.find(links.pairs)
    doc, places = links.doc[places >= 0], places[places >= 0]
    starts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
    for name, values in (("n_best", best), ("count_sum", counts)):
        sums = np.diff(np.append(0, np.cumsum(values[places], dtype=np.int64))[starts])
        at = batch.schema.get_field_index(name)
        batch = batch.set_column(at, name, pa.array(batch.column(at).to_numpy() + sums))
    return batch


def _add_counts(found: DataFrame, lengths: tuple[np.ndarray, np.ndarray], known: Broadcast) -> DataFrame:
    """Align again and look up one part of the pairs."""
    return found.mapInArrow(lambda batches: (_with_counts(*aligned, known.value) for aligned in _aligned(batches, lengths)), found.schema)


def _described(found: DataFrame, lengths: tuple[np.ndarray, np.ndarray], known: Broadcast) -> DataFrame:
    """Look up the last part of the pairs, and replace the ids by the groups as text and by their numbers."""

    longest = max(map(len, lengths))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written_ids = [np.array([f"{i}{mark}" for mark in marks for i in range(len(size))], dtype=f"S{len(str(longest)) + 1}") for size, marks in zip(lengths, (",|", ",;"))]
        n_letters = [np.char.str_len(x) for x in written_ids]
        for batch, links in _aligned(batches, lengths):
            batch = _with_counts(batch, links, known.value)
            last_a, last_b = (np.zeros(len(ids), dtype=bool) for ids in (links.a, links.b))
            last_a[links.a_at[links.closes]] = last_b[links.b_at[links.closes]] = True
            group_a, group_b = (np.cumsum(last) - last for last in (last_a, last_b))
            # In each group the first tokenizer's ids stand before the second's.
            before_group, through_group = (np.append(0, np.flatnonzero(last) + 1) for last in (last_b, last_a))
            places = np.arange(len(last_a)) + before_group[group_a], np.arange(len(last_b)) + through_group[group_b + 1]
            words, letters = np.empty(len(last_a) + len(last_b), dtype=written_ids[0].dtype), np.zeros(len(last_a) + len(last_b), dtype=np.int64)
            for at, ids, last, texts, sizes in zip(places, (links.a, links.b), (last_a, last_b), written_ids, n_letters):
                which = ids + last * (len(texts) // 2)
                words[at], letters[at] = texts[which], sizes[which]
            data = words.tobytes().translate(None, b"\0")
            n_a, n_b = (np.diff(_ids(batch.column(c), size)[0]) for c, size in zip(("a", "b"), lengths))
            edges = np.append(0, np.cumsum(letters))[np.append(0, np.cumsum(n_a + n_b))].tolist()
            groups = [data[s : max(s, e - 1)].decode() for s, e in zip(edges, edges[1:])]
            n_groups = np.bincount(links.doc[links.closes], minlength=batch.num_rows)
            numbers = [pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups, n_a + n_b - n_groups)]
            columns = [batch.column("doc_id"), *numbers, batch.column("n_best"), batch.column("count_sum"), pa.array(groups, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = found.select("doc_id").schema
    for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    schema = schema.add("groups", "string")
    return found.mapInArrow(written, schema)


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the ids of a byte-level BPE with those of a SentencePiece model.

    Returns one row per input row: ``doc_id``, the numbers of ids (``n_a``,
    ``n_b``), of groups and of links, ``n_best`` (links whose pair is linked by
    as many documents as any pair with the same first id), ``count_sum`` (the
    sum over links of how many documents link the pair) and ``groups``:
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that either
    tokenizer changes, have zeros and no groups. Rows without or with equal ids
    are documents like any other; other columns are not read.
    """
    ship_package(docs.sparkSession, by_value=False)
    with open(byte_bpe, encoding="utf-8") as definition, open(piece_model, "rb") as model:
        lengths = Tokenizers(definition.read(), model.read()).lengths
    tokens = materialize(token_ids(docs, byte_bpe, piece_model), "token-ids")
    pairs = materialize(linked_pairs(tokens), "linked-pairs")
    n_pairs = pairs.count()
    passes = max(1, -(-n_pairs // pairs_at_once))
    tokens = tokens.drop("pairs")
    found = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(passes):
        # All pairs of a first id share a part, so that its best one is known.
        own = pairs.where(F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(passes)) == part)
        index = index_pairs(own, n_pairs // passes)
        counts = document_counts(tokens, lengths, index)
        known = docs.sparkSession.sparkContext.broadcast((index, counts, _best(index, counts)))
        if part < passes - 1:
            found = materialize(_add_counts(found, lengths, known), "counted-links")
    return _described(found, lengths, known)


def default_tokenizers() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's alignment in numbers, with a digest of its groups."""
    found = align_tokenizers(read_table(spark, sf_dir, "documents"), *default_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
