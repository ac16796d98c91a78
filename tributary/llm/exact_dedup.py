"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes modulo two primes. The
fingerprint of two adjoining pieces follows from theirs: shift the first by
the length of the second and add. A long text is therefore hashed in equal
chunks side by side, and the chunk hashes are combined. Rows with equal
fingerprints are then compared chunk by chunk with the row of their group
that stays, so a collision can never merge different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import keep_rows, materialize, row_key, text_of
from tributary.session import ship_package
from tributary.tables import read_table

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 69_069)
CHUNK_BYTES = 1 << 16


class Polynomial:
    """Fingerprints modulo one prime below 2**31, so that products fit 64 bits."""

    def __init__(self, prime: int, base: int, chunk: int = CHUNK_BYTES):
        self.prime, self.base, self.chunk = prime, base, chunk
        powers = np.ones(1, dtype=np.uint64)
        while len(powers) < chunk:
            powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
        self.falling = powers[:chunk][::-1].copy()

    def combine(self, left: int, right: int, right_length: int) -> int:
        """The fingerprint of two adjoining pieces from those of the pieces."""
        return (left * pow(self.base, right_length, self.prime) + right) % self.prime

    def of(self, data: np.ndarray) -> int:
        """The fingerprint of bytes plus one, given as unsigned 64-bit numbers."""
        whole = len(data) // self.chunk * self.chunk
        found = 0
        if whole:
            for piece in (data[:whole].reshape(-1, self.chunk) @ self.falling) % np.uint64(self.prime):
                found = self.combine(found, int(piece), self.chunk)
        rest = data[whole:]
        return self.combine(found, int(rest @ self.falling[self.chunk - len(rest):]) % self.prime, len(rest)) if len(rest) else found


def fingerprints(texts: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Replace the column ``text`` of (row, text, ...) by ``n_bytes`` and ``print``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (Polynomial(p, b) for p, b in zip(primes, BASES))
        for batch in batches:
            at = batch.schema.get_field_index("text")
            sizes, prints = [], []
            for text in batch.column(at).to_pylist():
                data = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
                sizes.append(len(data))
                prints.append(first.of(data) << 31 | second.of(data))
            rest = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64())],
                names=[*(batch.schema.names[i] for i in rest), "n_bytes", "print"],
            )

    schema = texts.drop("text").schema.add("n_bytes", "long").add("print", "long")
    return texts.mapInArrow(hashed, schema)


def _chunks(texts: DataFrame) -> DataFrame:
    """(row, text, ...) as one row for each chunk of a text's bytes."""
    data = F.col("text").cast("binary")
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.octet_length("text") - 1) / CHUNK_BYTES).cast("int")), lambda i: F.substring(data, i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    return texts.where(F.col("text") != "").select(*(c for c in texts.columns if c != "text"), F.posexplode(pieces).alias("chunk_no", "chunk"))


def _groups(found: DataFrame) -> DataFrame:
    return found.groupBy("print", "n_bytes").agg(F.max(F.struct("row", "number")).alias("stays"), F.count(F.lit(1)).alias("group_size"))


def _differing(texts: DataFrame, found: DataFrame, groups: DataFrame) -> DataFrame:
    """Row keys whose text is not that of the row which stays in their group."""
    shared = groups.where((F.col("group_size") > 1) & (F.col("n_bytes") > 0)).select("print", "n_bytes", F.col("stays.row").alias("first"))
    members = found.join(shared, ["print", "n_bytes"]).select("row", "first")
    # Texts move once, by their row, however few or many share a fingerprint.
    chunks = materialize(_chunks(texts.join(members.hint("merge"), "row")), "shared-print-chunks")
    # Written first: of a join between tables, a large group's rows can be split over tasks.
    stay = materialize(chunks.where(F.col("row") == F.col("first")).select("first", "chunk_no", F.col("chunk").alias("own")).dropDuplicates(["first", "chunk_no"]), "kept-chunks")
    others = chunks.where(F.col("row") != F.col("first"))
    return others.join(stay, ["first", "chunk_no"]).where(F.col("chunk") != F.col("own")).select("row").distinct()


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group rows by identical text; of each group the row with the largest id stays.

    Returns one row per input row: ``row`` (its key), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as
    empty. A null id is smaller than any other. Of rows repeated whole one
    stays. An empty table gives an empty result; other columns are not read.
    """
    ship_package(docs.sparkSession, by_value=False)
    texts = docs.select(row_key(id_column, text_column).alias("row"), text_of(text_column).alias("text"))
    hashed = fingerprints(texts.withColumn("text_sha256", F.sha2("text", 256)), primes)
    found = materialize(hashed.withColumn("number", F.monotonically_increasing_id()), "text-prints")
    parts = []
    while True:
        groups = materialize(_groups(found), "equal-prints")
        other = materialize(_differing(texts, found, groups), "differing-texts")
        if other.isEmpty():
            parts.append(found.join(groups, ["print", "n_bytes"]))
            break
        # Different texts that share a fingerprint are settled among themselves.
        agreed = found.join(other, "row", "left_anti")
        parts.append(agreed.join(_groups(agreed), ["print", "n_bytes"]))
        found = materialize(found.join(other, "row", "left_semi"), "collided-prints")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select("row", F.col("stays.row.id").alias("keep_id"), "group_size", (F.struct("row", "number") == F.col("stays")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of identical texts; columns as in ``docs``."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of identical texts."""
    found = exact_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("row.id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
