"""Running ("after every row") aggregates that stay parallel under skew.

A running aggregate per key is naturally a window over
``partitionBy(keys).orderBy(seq)``. That window puts every row of a key in
one task, so one hot key (a crawler user, a hot item, a hot game holding a
third of the data) becomes one huge task. Here each key's rows are cut into
chunks instead, by time and, where many rows share a short time, also between
rows (see ``with_chunks``):

1. rows are windowed per ``(key, chunk)``, so a hot key is spread over as
   many tasks as it has chunks;
2. each ``(key, chunk)`` is summarised with a partial aggregate;
3. the summaries (one row per key and chunk, small) carry the aggregate of
   all earlier chunks forward with a window over chunk order;
4. the carry is joined back on ``(key, chunk)`` -- the same columns the first
   window is partitioned on, so the large side is not shuffled again (the
   carry is broadcast when small, else shuffled to match).

Sums, counts, minima, maxima (also of structs, which gives "row holding the
maximum") and "first row" compose this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_K = "__tributary_key"
_C = "__tributary_chunk"
_R = "__tributary_rank"

TARGET_ROWS = 2_000_000
_CUTS_PER_TARGET = 4
# Whole lists: rows that share the values before them, and values listed by one task.
LIST_BLOCK = 512
LISTED_PER_TASK = 10_000_000
MOST_LIST_TASKS = 20_000

INCLUSIVE = "inclusive"
BEFORE = "before"
BEFORE_PEERS = "before_peers"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column, kind and input expression.

    kind is one of ``sum``, ``count``, ``max``, ``min`` or ``first`` (the
    value of the key's first row in order, NULLs included).
    """

    name: str
    kind: str
    expr: Column


def _key_struct(keys: list[str]) -> Column:
    # A struct key groups NULL key values together and joins them back with
    # plain equality, keeping the join an equi-join on the window's columns.
    return F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)


def _floor_div(value: Column, width: int) -> Column:
    """Whole-number division rounded down, exact for all 64-bit values."""
    whole = value.cast("bigint")
    return F.floor((whole - F.pmod(whole, F.lit(width))).cast("decimal(20,0)") / F.lit(width)).cast("bigint") if width > 1 else whole


def _chunk(chunk_by: Column, chunk_ms: int) -> Column:
    # Rows without a time sort first, as NULLs do in the row order.
    return F.coalesce(_floor_div(chunk_by, chunk_ms), F.lit(-(2**62)).cast("bigint"))


def with_chunks(df: DataFrame, keys: list[str], order: list[Column], *, chunk_by: Column, chunk_ms: int, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Deal each key's rows to consecutive chunks of about ``target_rows`` at most.

    Rows are first cut by time, every ``chunk_ms``. A burst can put any number
    of rows into so short a time, so chunks are cut again at rows picked by a
    hash of the key and the order columns: a few per ``target_rows``, wherever
    the rows are. Rows equal in all order columns stay together.

    Scans over the same rows share the chunks if they are added before the
    first of them; their keys must include these, and their order start with
    this one. Drop the column with ``without_chunks`` afterwards.
    """
    place = F.struct(*order)
    d = df.withColumn("__key", _key_struct(keys)).withColumn("__time", _chunk(chunk_by, chunk_ms))
    picked = F.pmod(F.xxhash64("__key", "__place"), F.lit(max(1, target_rows // _CUTS_PER_TARGET))) == 0
    cuts = d.select("__key", "__time", place.alias("__place")).where(picked).groupBy("__key", "__time").agg(F.collect_set("__place").alias("__cuts"))
    d = d.withColumn("__place", place).join(cuts, ["__key", "__time"], "left")
    passed = F.when(F.col("__cuts").isNull(), 0).otherwise(F.size(F.filter("__cuts", lambda cut: cut <= F.col("__place"))))
    return d.withColumn(_C, F.struct(F.col("__time").alias("time"), passed.alias("cut"))).drop("__key", "__time", "__place", "__cuts")


def without_chunks(df: DataFrame) -> DataFrame:
    return df.drop(_C)


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    aggs: list[Running],
    *,
    chunk_by: Column,
    chunk_ms: int,
    frame: str = INCLUSIVE,
) -> DataFrame:
    """Add one column per aggregate, over the key's rows up to this row.

    ``order`` sorts rows within a key; ``chunk_by`` is a time in epoch
    milliseconds that never decreases along ``order`` (normally its first
    column). ``frame`` is ``inclusive`` (rows up to and including this one),
    ``before`` (rows strictly before it) or ``before_peers`` (rows strictly
    before its order value, so rows tied on every order column see the same
    result). Chunks that ``df`` already has are used and kept.
    """
    if frame not in (INCLUSIVE, BEFORE, BEFORE_PEERS):
        raise ValueError(f"unknown frame {frame!r}")
    shared = _C in df.columns
    d = (df if shared else with_chunks(df, keys, order, chunk_by=chunk_by, chunk_ms=chunk_ms)).withColumn(_K, _key_struct(keys))
    within = Window.partitionBy(_K, _C).orderBy(*order)
    if frame == INCLUSIVE:
        local_w = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elif frame == BEFORE:
        local_w = within.rowsBetween(Window.unboundedPreceding, -1)
    else:
        d = d.withColumn(_R, F.dense_rank().over(within))
        local_w = Window.partitionBy(_K, _C).orderBy(_R).rangeBetween(Window.unboundedPreceding, -1)

    summary_aggs, carry_cols, local_cols = [], [], {}
    chunk_order = Window.partitionBy(_K).orderBy(_C).rowsBetween(Window.unboundedPreceding, -1)
    for i, a in enumerate(aggs):
        s, p, loc = f"__s{i}", f"__p{i}", f"__l{i}"
        if a.kind == "sum":
            local_cols[loc] = F.sum(a.expr).over(local_w)
            summary_aggs.append(F.sum(a.expr).alias(s))
            carry_cols.append(F.sum(s).over(chunk_order).alias(p))
        elif a.kind == "count":
            local_cols[loc] = F.count(a.expr).over(local_w)
            summary_aggs.append(F.count(a.expr).alias(s))
            carry_cols.append(F.sum(s).over(chunk_order).alias(p))
        elif a.kind in ("max", "min"):
            fn = F.max if a.kind == "max" else F.min
            local_cols[loc] = fn(a.expr).over(local_w)
            summary_aggs.append(fn(a.expr).alias(s))
            carry_cols.append(fn(s).over(chunk_order).alias(p))
        elif a.kind == "first":
            boxed = F.struct(a.expr.alias("v"))
            local_cols[loc] = F.first(boxed).over(local_w)
            summary_aggs.append(F.min_by(boxed, F.struct(*order)).alias(s))
            carry_cols.append(F.first(s).over(chunk_order).alias(p))
        else:
            raise ValueError(f"unknown running aggregate {a.kind!r}")

    d = d.withColumns(local_cols)
    # Catalyst prunes the window from this branch: the summary is a partial
    # aggregate over a column-pruned second scan, so only one row per
    # (key, chunk) and task is shuffled, not the rows themselves.
    carry = d.groupBy(_K, _C).agg(*summary_aggs).select(_K, _C, *carry_cols)
    joined = d.join(carry, [_K, _C], "inner")

    out = {}
    for i, a in enumerate(aggs):
        p, loc = F.col(f"__p{i}"), F.col(f"__l{i}")
        if a.kind == "sum":
            out[a.name] = F.coalesce(p + loc, p, loc)
        elif a.kind == "count":
            out[a.name] = F.coalesce(p, F.lit(0)) + loc
        elif a.kind == "max":
            out[a.name] = F.greatest(p, loc)
        elif a.kind == "min":
            out[a.name] = F.least(p, loc)
        else:
            out[a.name] = F.coalesce(p, loc).getField("v")
    internal = [_K, _R, *([] if shared else [_C])] + [f"__p{i}" for i in range(len(aggs))] + [f"__l{i}" for i in range(len(aggs))]
    return joined.withColumns(out).drop(*internal)


def _tail(arr: Column, n: int) -> Column:
    """The last ``n`` elements (all of them when there are fewer)."""
    return F.slice(arr, F.greatest(F.size(arr) - n + 1, F.lit(1)), F.lit(n))


def running_list(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: Column,
    name: str,
    *,
    chunk_by: Column | None = None,
    chunk_ms: int = 0,
    last_n: int | None = None,
) -> DataFrame:
    """After each row, the list of ``value`` over the key's rows so far,
    oldest first; with ``last_n`` only the most recent ``last_n``.

    Each chunk contributes its tail to a small per-chunk summary, which is
    carried forward over chunk order and prepended to the list built inside
    the row's own chunk. Whole lists need no chunks, see ``_whole_lists``.
    """
    if not last_n:
        return _whole_lists(df, keys, order, value, name)
    d = with_chunks(df, keys, order, chunk_by=chunk_by, chunk_ms=chunk_ms).withColumn(_K, _key_struct(keys))
    within = Window.partitionBy(_K, _C).orderBy(*order)
    d = d.withColumn("__local", F.collect_list(value).over(within.rowsBetween(-(last_n - 1), Window.currentRow)))

    # Only a chunk's last rows are gathered; Spark drops the others before the shuffle.
    newest = Window.partitionBy(_K, _C).orderBy(*(c.desc() for c in order), value.desc())
    told = d.withColumn(_R, F.row_number().over(newest)).where(F.col(_R) <= last_n)
    per_chunk = told.groupBy(_K, _C).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.struct(*order).alias("o"), value.alias("v")))), lambda e: e["v"]).alias("__vals")
    )
    back = Window.partitionBy(_K).orderBy(_C).rowsBetween(-last_n, -1)
    carry = per_chunk.select(_K, _C, F.flatten(F.collect_list("__vals").over(back)).alias("__carry"))
    joined = d.join(carry, [_K, _C], "inner")
    full = F.concat(F.coalesce(F.col("__carry"), F.array().cast("array<string>")), F.col("__local"))
    return joined.withColumn(name, _tail(full, last_n)).drop(_K, _C, "__local", "__carry")


def _whole_lists(df: DataFrame, keys: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """After each row, the list of all the key's values so far.

    The lists of a key with n rows hold n * n / 2 values, so they are made last
    and never shuffled. Rows are numbered and dealt by blocks; each block gets
    the values before it once, and its rows take their lists from these. A hot
    key is spread over as many tasks as its lists need."""
    d = df.withColumn(_K, _key_struct(keys))
    sizes = d.groupBy(_K).agg(F.count(F.lit(1)).cast("double").alias("n"))
    listed = sizes.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    tasks = int(min(listed // LISTED_PER_TASK + 1, MOST_LIST_TASKS))
    d = d.withColumn(_R, F.row_number().over(Window.partitionBy(_K).orderBy(*order, value)) - 1).withColumn("__value", value)
    d = d.withColumn(_C, F.floor(F.col(_R) / LIST_BLOCK))
    own = F.transform(F.array_sort(F.collect_list(F.struct(F.col(_R).alias("r"), F.col("__value").alias("v")))), lambda e: e["v"])
    blocks = d.groupBy(_K, _C).agg(own.alias("__own"))
    earlier = Window.partitionBy(_K).orderBy(_C).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.filter(F.flatten(F.collect_list("__own").over(earlier)), lambda v: v.isNotNull()))
    joined = d.drop("__value").repartition(tasks, _K, _C).join(blocks.repartition(tasks, _K, _C).hint("merge"), [_K, _C])
    so_far = F.filter(F.slice("__own", 1, F.col(_R) % LIST_BLOCK + 1), lambda v: v.isNotNull())
    return joined.withColumn(name, F.concat("__before", so_far)).drop(_K, _C, _R, "__own", "__before")


def recent_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    time: Column,
    span: int,
    value: Column,
    name: str,
) -> DataFrame:
    """After each row at time ``t``, the list of ``value`` over the key's
    rows with time in ``(t - span, t]`` that come no later in ``order``
    (each element expires on its own), oldest first.

    Rows are cut into chunks of ``span``; each chunk also receives a copy of
    the previous chunk's rows as context, so a window over (key, chunk) sees
    everything a row can need while a hot key stays split by time.
    """
    base = df.withColumn("__t", time).withColumn("__v", value).withColumn(_C, F.floor(F.col("__t") / span))
    target = base.withColumn("__ctx", F.lit(False))
    context = base.withColumn(_C, F.col(_C) + 1).withColumn("__ctx", F.lit(True))
    both = target.unionByName(context)
    w = Window.partitionBy(*keys, _C).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = both.withColumn("__all", F.collect_list(F.struct(F.col("__t").alias("t"), F.col("__v").alias("v"))).over(w))
    alive = F.transform(F.filter("__all", lambda e: e["t"] > F.col("__t") - span), lambda e: e["v"])
    return listed.where(~F.col("__ctx")).withColumn(name, alive).drop("__t", "__v", _C, "__ctx", "__all")
