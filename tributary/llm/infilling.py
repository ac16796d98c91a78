"""Fill-in-the-middle: texts rearranged so that a model learns to fill gaps.

A text is cut at two places into a prefix, a middle and a suffix, and the
middle is moved to the end. Places are counted in code points, but texts are
cut as UTF-8 bytes: eight bytes at a time are viewed as one number, the bytes
that end a code point are marked by arithmetic and counted per number, and the
wanted one is found by searching the running counts, then within its number.
All texts of a batch are cut together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import free_name, text_of
from tributary.session import ship_package
from tributary.tables import read_table

# What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


def _numbers(data: np.ndarray) -> np.ndarray:
    """Bytes as 64-bit numbers, filled up with zero bytes, at least one of them."""
    return np.append(data, np.zeros(8 - len(data) % 8, dtype=np.uint8)).view("<u8")


def unit_ends(data: np.ndarray) -> np.ndarray:
    """One byte of 1 for every byte that ends a code point: the next byte doesn't continue it."""
    words = _numbers(data)
    starts = ~(words >> np.uint64(7) & ~(words >> np.uint64(6))) & _ONES
    return starts >> np.uint64(8) | np.append(starts[1:], _ONES) << np.uint64(56)


class Units:
    """The code points of UTF-8 bytes, counted and found by their number."""

    def __init__(self, data: np.ndarray):
        self.ends = unit_ends(data)
        self.counts = np.append(0, np.cumsum(np.bitwise_count(self.ends), dtype=np.int64))

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many code points end in the first ``at`` bytes."""
        word, rest = at >> 3, (at & 7).astype(np.uint64)
        within = np.append(self.ends, np.uint64(0))[word] & (np.uint64(1) << np.uint64(8) * rest) - np.uint64(1)
        return self.counts[word] + np.bitwise_count(within)

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The byte after code point ``number``, counted from 1."""
        word = np.searchsorted(self.counts, number) - 1
        wanted = (number - self.counts[word]).astype(np.uint64)
        # Each byte gets how many ends the number has up to it; those with too few lie before the place.
        sums = self.ends[word] * _ONES
        reached = ((sums | _HIGH) - wanted * _ONES) & _HIGH
        return 8 * word + 8 - np.bitwise_count(reached) + 1


def cut_units(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> dict[str, np.ndarray]:
    """Cut each text after ``first`` and ``second`` modulo one more than its code
    points, the smaller first. Places are given in code points and in bytes."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    starts, units = bounds - bounds[0], Units(data)
    edges = units.before(starts)
    n = np.diff(edges)
    places = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    numbers = places + edges[:-1]
    # A cut after no code point lies at the text's start.
    cuts = [np.where(p == 0, 0, units.end_of(np.maximum(k, 1)) - starts[:-1]) for p, k in zip(places, numbers)]
    return {"n": n, "prefix": places[0], "middle": places[1] - places[0], "prefix_end": cuts[0], "middle_end": cuts[1]}


_CUTS = "n long, prefix long, middle long, prefix_end long, middle_end long"


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, first, second in batches:
        found = cut_units(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
        yield pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in found.values()], names=list(found))


def _draw(key: Column, number: int) -> Column:
    """Eight hexadecimal digits of a hash as a number."""
    return F.conv(F.substring(key, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    sentinels: tuple[str, str, str] = SENTINELS,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Rearrange every text; all columns stay and the struct column ``infilling`` is added.

    It holds ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``. Form 'psm' is prefix, suffix, middle, each after its
    sentinel; 'spm' is suffix, prefix, middle; 'plain' is the text as it was,
    without places. Cuts and forms follow from ``seed`` and ``doc_id`` alone, so
    a repeated run gives the same texts. Null texts count as empty; empty texts
    and those that contain a sentinel stay plain. Rows without an id share their
    draws. A column that is already called ``infilling`` is kept and the new one
    gets underscores appended.
    """
    if len(set("".join(s[0] for s in sentinels))) > 1 or any(s[0] in s[1:] for s in sentinels) or len(set(sentinels)) < 3:
        raise ValueError("sentinels must differ and share a first character that they do not repeat")
    ship_package(docs.sparkSession, by_value=False)
    before_prefix, before_suffix, before_middle = map(F.lit, sentinels)
    text, cuts = text_of("doc.text"), F.col("cuts")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))
    rows = rows.withColumn("cuts", F.arrow_udf(_cuts, _CUTS)(text, _draw(F.col("key"), 0), _draw(F.col("key"), 1)))
    plain = (text == "") | (_draw(F.col("key"), 2) % 100 >= 100 - plain_percent)
    for sentinel in sentinels:
        plain |= F.contains(text, F.lit(sentinel))
    rows = rows.withColumn("form", F.when(plain, "plain").when(_draw(F.col("key"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))

    def piece(start: Column, end: Column) -> Column:
        return F.substring(text.cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    prefix, middle = piece(F.lit(0), cuts["prefix_end"]), piece(cuts["prefix_end"], cuts["middle_end"])
    suffix = piece(cuts["middle_end"], F.octet_length(text))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle))
        .otherwise(F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle))
    )
    placed = F.col("form") != "plain"
    found = F.struct(cuts["n"].alias("n"), "form", F.when(placed, cuts["prefix"]).alias("prefix_chars"), F.when(placed, cuts["middle"]).alias("middle_chars"), output.alias("output"))
    return rows.select("doc.*", found.alias(free_name(docs, "infilling")))


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{s}\E" for s in sentinels), -1)
    in_order = F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))).otherwise(F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
    return F.when(form == "plain", output).otherwise(in_order)


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's form and cuts, with digests of its new text and of the text restored from that."""
    found = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "infilling.*")
    back = restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
