"""Near duplicates by SimHash fingerprints.

The bits of a fingerprint are cut into segments of two, and each segment is
replaced by its number of set bits. The Manhattan distance of two such count
vectors never exceeds the number of differing bits, so it serves as a lower
bound: vectors are dealt to the cells of a grid, only fingerprints that share
a cell and lie within the bound are compared, and the comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import keep_rows, materialize, row_key, text_of
from tributary.llm.components import connected_components
from tributary.session import ship_package
from tributary.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Groups of segments; a pair within the distance agrees in all but MAX_BITS of them.
SEGMENT_GROUPS = 6
# Cells with more fingerprints are linked over shared one-bit neighbours.
CELL_ROWS = 64
_LOW_BITS = 0x5555555555555555
_BLOCK = 1 << 15


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, unsigned: a bit is set if it is set in over
    half the hashes of the text's shingles; zero for a text without words."""
    found = text.encode().lower().split()
    if not found:
        return 0
    if len(found) <= words:
        return xxhash.xxh64_intdigest(b" ".join(found), SEED)
    n, ones = len(found) - words + 1, np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _BLOCK):
        columns = [found[at + i : min(at + _BLOCK, n) + i] for i in range(words)]
        hashes = np.array([digest(s, SEED) for s in map(b" ".join, zip(*columns))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(``row``, ``print``) for every row; the print is the fingerprint as a signed number."""
    ship_package(docs.sparkSession, by_value=False)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch.column(1).to_pylist()], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=["row", "print"])

    texts = docs.select(row_key(id_column, text_column).alias("row"), text_of(text_column).alias("text"))
    return texts.mapInArrow(hashed, texts.select("row").schema.add("print", "long"))


def segment_counts(fingerprint: Column) -> Column:
    """Each two-bit segment's number of set bits, written as that many ones.

    So written, the differing bits of two vectors are their Manhattan distance."""
    next_bit = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(next_bit).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(next_bit).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _grid_masks(groups: int, max_bits: int) -> list[int]:
    """For every choice of groups that may differ, a mask over the others."""
    parts = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), groups)]
    return [_signed(sum(parts[i] for i in kept)) for kept in combinations(range(groups), groups - max_bits)]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, groups: int = SEGMENT_GROUPS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (``print``) that connect
    exactly those within ``max_bits`` (0, 1 or 2) differing bits of each other.

    In small cells every pair is checked. A crowded cell would have too many
    pairs; there, each fingerprint also names all that differ from it in one
    bit. Two fingerprints differ in at most two bits if and only if they share
    such a name, at most 65 share one, and all who do are linked to the least.
    """
    grid = F.explode(F.array(*(F.struct(F.lit(i).alias("axis"), F.col("counts").bitwiseAND(F.lit(m)).alias("place")) for i, m in enumerate(_grid_masks(groups, max_bits)))))
    dealt = prints.select("print", segment_counts(F.col("print")).alias("counts")).select("print", "counts", grid.alias("cell"))
    sizes = materialize(dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "grid-cells")
    shared = materialize(dealt.join(sizes, "cell"), "grid-rows")
    small = shared.where(F.col("n") <= cell_rows)
    left, right = (small.select("cell", F.col("print").alias(x), F.col("counts").alias(f"{x}_counts")) for x in "ab")
    bits = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    links = left.join(right, "cell").where((F.col("a") < F.col("b")) & (bits("a_counts", "b_counts") <= max_bits) & (bits("a", "b") <= max_bits)).select("a", "b")
    if max_bits == 0:
        return links.distinct()
    crowded = shared.where(F.col("n") > cell_rows).select("print").distinct()
    own_or_flipped = [F.col("print"), *(F.col("print").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64))]
    if max_bits == 1:
        # A neighbour is then itself one of the names.
        named = crowded.select(F.col("print").alias("a"), F.explode(F.array(*own_or_flipped[1:])).alias("b")).join(crowded.select(F.col("print").alias("b")), "b").select("a", "b")
    else:
        names = crowded.select("print", F.explode(F.array(*own_or_flipped)).alias("name"))
        named = names.groupBy("name").agg(F.collect_set("print").alias("all")).where(F.size("all") > 1)
        named = named.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a <> b")
    return links.union(named).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``row`` (its key), ``print``, ``root``, the least
    fingerprint that linked ones lead to, and ``component_id``, the least id there.

    Null and empty texts have the fingerprint zero and are linked like any
    other. Null ids are passed over when the least is sought; a component of
    null ids alone has a null ``component_id``, and components that share an id can
    share theirs; only ``root`` tells all components apart. Repeated rows stay.
    """
    prints = materialize(fingerprints(docs, id_column, text_column, words), "simhash")
    distinct = materialize(prints.groupBy("print").agg(F.min("row.id").alias("least")), "distinct-simhash")
    found = materialize(connected_components(near_links(distinct.select("print"), max_bits)).withColumnRenamed("node", "print"), "simhash-components")
    rooted = distinct.join(found, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(least, "root").select("print", "root", "component_id")
    return prints.join(classes, "print").select("row", "print", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    found = near_duplicates(docs, words=words, max_bits=max_bits)
    first = found.groupBy("root").agg(F.min("row").alias("row"))
    return keep_rows(docs, first)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the component it belongs to."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("row.id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
