"""Packing documents into training sequences by a grouping genetic algorithm.

Pieces of documents are dealt to cells, and each cell's packing is evolved on
several islands. A solution is a set of filled sequences. Crossover injects
whole, well-filled sequences of one parent into the other, drops the
sequences that hold the same pieces, and best-fits the pieces displaced by
that. Between epochs every island sends its elite to the next one. What the
cells' emptiest sequences hold is dealt and packed again, until one cell is
left, so that cutting the corpus into cells costs no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import materialize, text_of
from tributary.llm.tokens import word_ids
from tributary.session import ship_package
from tributary.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
CELL_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 8
POPULATION = 4
# Sequences per cell whose pieces are packed again with those of other cells.
REOPENED = 3


def best_fit(sizes: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add items, largest first, each to the fullest bin that has room for it."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for b, held in enumerate(bins):
        room = capacity - sum(sizes[i] for i in held)
        rooms[room].append(b)
        open_rooms |= 1 << room
    for item in sorted(items, key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        rooms[room - size].append(b)
        open_rooms |= 1 << (room - size)
    return bins


def _cost(sizes: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones beside emptier ones."""
    return len(bins), -sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def cross(sizes: list[int], first: list[list[int]], second: list[list[int]], capacity: int, rng: Random) -> list[list[int]]:
    """A child of ``first`` with some of the fullest bins of ``second``."""
    fullest = sorted(second, key=lambda b: -sum(sizes[i] for i in b))[: max(1, len(second) // 2)]
    injected = rng.sample(fullest, max(1, len(fullest) // 4))
    inside = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in first:
        if inside.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in inside]
    # The emptiest bin is dissolved as well: only fewer bins make a better solution.
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda k: sum(sizes[i] for i in kept[k])))
    return best_fit(sizes, displaced, [*map(list, injected), *kept], capacity)


def evolve(sizes: list[int], elites: list[list[list[int]]], capacity: int, rng: Random, generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing found from the given ones and fresh ones. It ends early
    when no packing can have fewer bins."""
    least = -(-sum(sizes) // capacity)
    everything = list(range(len(sizes)))
    population = [e for e in elites if e] or [best_fit(sizes, everything, [], capacity)]
    if min(map(len, population)) > least:
        while len(population) < POPULATION:
            seeded = set(rng.sample(everything, len(everything) // 10))
            start = best_fit(sizes, list(seeded), [], capacity)
            population.append(best_fit(sizes, [i for i in everything if i not in seeded], start, capacity))
    population.sort(key=lambda p: _cost(sizes, p, capacity))
    for _ in range(generations):
        if len(population[0]) <= least:
            break
        for _ in range(POPULATION):
            first, second = rng.sample(population, 2)
            population.append(cross(sizes, first, second, capacity, rng))
        population = sorted(population, key=lambda p: _cost(sizes, p, capacity))[:POPULATION]
    return population[0]


def _bins(places: list[int]) -> list[list[int]]:
    found: list[list[int]] = []
    for item, b in enumerate(places):
        while len(found) <= b:
            found.append([])
        found[b].append(item)
    return found


def _evolved(islands: DataFrame, epoch: int, capacity: int) -> DataFrame:
    """(cell, island, sizes, elites) with the elites replaced by the island's best."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, counts = [], []
            for cell, island, sizes, elites in zip(batch["cell"], batch["island"], batch["sizes"], batch["elites"]):
                sizes = sizes.tolist()
                bins = evolve(sizes, [_bins(list(e)) for e in elites], capacity, Random(f"{cell} {island} {epoch}"))
                places = [0] * len(sizes)
                for b, held in enumerate(bins):
                    for i in held:
                        places[i] = b
                best.append([places])
                counts.append(len(bins))
            yield pd.DataFrame({"cell": batch["cell"], "island": batch["island"], "sizes": batch["sizes"], "elites": best, "n_bins": counts})

    return islands.select("cell", "island", "sizes", "elites").mapInPandas(run, "cell long, island int, sizes array<int>, elites array<array<int>>, n_bins int")


def _packed_cells(pieces: DataFrame, n_cells: int, level: int, capacity: int) -> DataFrame:
    """Pieces (number, length) with ``cell``, ``bin``, ``offset`` and the bin's ``room_rank``, emptiest first."""
    cell = F.pmod(F.xxhash64("number", F.lit(level)), F.lit(n_cells))
    ordered = F.sort_array(F.collect_list(F.struct("length", "number")), asc=False)
    cells = materialize(pieces.groupBy(cell.alias("cell")).agg(ordered.alias("held")), "packing-cells")
    islands = cells.select("cell", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), F.col("held.length").alias("sizes"), F.array().cast("array<array<int>>").alias("elites"))
    for epoch in range(EPOCHS):
        # Little data, but much work: one task per cell, which Spark must not merge.
        islands = materialize(_evolved(islands.repartition(n_cells, "cell", "island"), epoch, capacity), "packing-islands")
        if epoch + 1 < EPOCHS:
            sent = islands.select("cell", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("elites").alias("arrived"))
            islands = islands.join(sent, ["cell", "island"]).withColumn("elites", F.concat("elites", "arrived"))
    best = islands.groupBy("cell").agg(F.min_by(F.col("elites")[0], F.struct("n_bins", "island")).alias("places"))

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, places, numbers, lengths in zip(batch["cell"], batch["places"], batch["numbers"], batch["lengths"]):
                filled: dict[int, int] = {}
                offsets = []
                for b, n in zip(places, lengths):
                    offsets.append(filled.get(b, 0))
                    filled[b] = offsets[-1] + int(n)
                rank = {b: r for r, b in enumerate(sorted(filled, key=lambda b: (filled[b], b)))}
                yield pd.DataFrame({"number": numbers, "length": lengths, "cell": cell, "bin": places, "offset": offsets, "room_rank": [rank[b] for b in places]})

    joined = cells.join(best, "cell").select("cell", "places", F.col("held.number").alias("numbers"), F.col("held.length").alias("lengths"))
    return joined.mapInPandas(laid_out, "number long, length int, cell long, bin int, offset long, room_rank int")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, cell_pieces: int = CELL_PIECES) -> DataFrame:
    """Sequences for pieces (number, length), numbers unique and lengths from 1 to
    ``capacity``: (number, sequence_id, offset), without gaps from offset 0."""
    full = pieces.where(F.col("length") == capacity).select("number", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, level, done = pieces.where(F.col("length") < capacity), 0, full
    n_cells = -(-left.count() // cell_pieces)
    while n_cells:
        packed = materialize(_packed_cells(left, n_cells, level, capacity), "packed-pieces")
        reopened, cells_left = 0, 0
        if n_cells > 1:
            reopened, cells_left = REOPENED, -(-packed.where(F.col("room_rank") < REOPENED).count() // cell_pieces)
            if 2 * cells_left > n_cells:
                # Short pieces fill so few sequences that nearly all would be packed again, for ever.
                # One sequence holds at most half of a cell of this size, so that each level halves the cells.
                reopened, cell_pieces = 1, max(cell_pieces, 2 * capacity)
                cells_left = -(-packed.where(F.col("room_rank") < reopened).count() // cell_pieces)
        closed = packed.where(F.col("room_rank") >= reopened)
        done = done.union(closed.select("number", ((F.col("cell") * 64 + level) * (1 << 20) + F.col("bin")).alias("sequence_id"), "offset"))
        left, level, n_cells = packed.where(F.col("room_rank") < reopened).select("number", "length"), level + 1, cells_left
    return done


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document and an end id, cut where they exceed ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32)."""
    ship_package(docs.sparkSession, by_value=False)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(definition.value)
        for batch in batches:
            found: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = ids.of(text) + end
                step = 4 * capacity
                found += [(doc_id, at // step, at // 4, len(part := data[at : at + step]) // 4, zlib.crc32(part)) for at in range(0, len(data), step)]
            columns = list(zip(*found)) or [()] * 5
            kinds = (batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = docs.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "integer").add("ids_crc32", "long")
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack whole documents into as few sequences as can be found.

    A null or empty text is one end token. Every row is packed, repeated rows
    and rows without an id as well; an empty table gives an empty result.
    """
    pieces = materialize(document_pieces(docs, tokenizer_path).withColumn("number", F.monotonically_increasing_id()), "document-pieces")
    return pieces.join(pack(pieces.select("number", "length")), "number").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, sf_dir, "documents"), default_tokenizer())
