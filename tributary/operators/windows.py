"""Event- and arrival-time windows: tumbling, sliding, cumulating, session
and count windows.

Window bounds are returned as UTC ``timestamp_ntz``. Times are epoch
milliseconds; windows are half-open and aligned to the epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.times import ms_to_ntz
from tributary.operators.running import BEFORE, INCLUSIVE, Running, prefix_scan, with_chunks, without_chunks


def with_window_start_ms(df: DataFrame, ms: Column, size_ms: int, slide_ms: int | None = None, name: str = "__ws") -> DataFrame:
    """Add the start (epoch ms) of each tumbling or sliding window holding
    the row; a sliding row is repeated once per covering window (the slide
    need not divide the size). Plain long arithmetic inside one stage."""
    slide = slide_ms or size_ms
    last_start = F.floor(ms / slide) * slide
    if slide >= size_ms:
        return df.withColumn(name, last_start.cast("bigint")).where(ms < F.col(name) + size_ms)
    copies = -(-size_ms // slide)
    out = df.withColumn(name, F.explode(F.array(*[(last_start - i * slide).cast("bigint") for i in range(copies)])))
    return out.where(F.col(name) + size_ms > ms)


def with_window(df: DataFrame, ms: Column, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """Assign each row to its tumbling or sliding window(s): adds
    ``window_start`` and ``window_end``."""
    w = with_window_start_ms(df, ms, size_ms, slide_ms)
    return w.withColumn("window_start", ms_to_ntz(F.col("__ws"))).withColumn("window_end", ms_to_ntz(F.col("__ws") + size_ms)).drop("__ws")


def window_agg(df: DataFrame, keys: list[str], ms: Column, size_ms: int, aggs: list[Column], slide_ms: int | None = None) -> DataFrame:
    """Aggregate per window and key, with partial aggregation before the
    shuffle; grouping is on the numeric window start, bounds are turned into
    timestamps only on the aggregated rows."""
    g = with_window_start_ms(df, ms, size_ms, slide_ms).groupBy("__ws", *keys).agg(*aggs)
    rest = [c for c in g.columns if c != "__ws"]
    return g.select(ms_to_ntz(F.col("__ws")).alias("window_start"), ms_to_ntz(F.col("__ws") + size_ms).alias("window_end"), *rest)


def window_sums_by_panes(df: DataFrame, keys: list[str], ms: Column, size_ms: int, slide_ms: int, sums: dict[str, Column]) -> DataFrame:
    """Sliding-window sums (and counts, as sums of 1) computed by panes.

    Rows are first summed per pane of ``gcd(size, slide)`` milliseconds and
    key -- one partially aggregated shuffle of the raw rows -- and only the
    pane partials are copied into the ``ceil(size / slide)`` windows that
    cover each pane and summed again. The raw rows are never multiplied by
    the window overlap before the shuffle.
    """
    from math import gcd

    pane = gcd(size_ms, slide_ms)
    panes = df.groupBy((F.floor(ms / pane) * pane).cast("bigint").alias("__p"), *keys).agg(*[v.alias(k) for k, v in sums.items()])
    last_start = F.floor(F.col("__p") / slide_ms) * slide_ms
    copies = -(-size_ms // slide_ms)
    covered = panes.withColumn("__ws", F.explode(F.array(*[(last_start - i * slide_ms).cast("bigint") for i in range(copies)]))).where(
        F.col("__ws") + size_ms >= F.col("__p") + pane
    )
    g = covered.groupBy("__ws", *keys).agg(*[F.sum(k).alias(k) for k in sums])
    return g.select(ms_to_ntz(F.col("__ws")).alias("window_start"), ms_to_ntz(F.col("__ws") + size_ms).alias("window_end"), *keys, *sums)


def with_cumulate_windows(df: DataFrame, ms: Column, step_ms: int, size_ms: int) -> DataFrame:
    """Cumulating windows: a shared start every ``size_ms``; ends grow by
    ``step_ms``; a row belongs to every window whose end is after it."""
    if size_ms % step_ms != 0:
        raise ValueError("cumulating window size must be a whole multiple of the step")
    base = F.floor(ms / size_ms) * size_ms
    ends = F.filter(F.sequence(base + step_ms, base + size_ms, F.lit(step_ms).cast("bigint")), lambda e: e > ms)
    return (
        df.withColumn("__base", base.cast("bigint"))
        .withColumn("__end", F.explode(ends))
        .withColumn("window_start", ms_to_ntz(F.col("__base")))
        .withColumn("window_end", ms_to_ntz(F.col("__end")))
        .drop("__base", "__end")
    )


def with_segments(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    time_ms: Column,
    gap_ms: int,
    *,
    closed_gap: bool,
    chunk_ms: int,
    name: str = "segment",
) -> DataFrame:
    """Number the runs of activity per key: a new run starts where the time
    since the key's previous row exceeds ``gap_ms`` (or reaches it, with
    ``closed_gap``). Sessions and idle expiry are both runs.

    Two skew-safe prefix scans: the previous row's time, then a running
    count of run starts.
    """
    d = with_chunks(df.withColumn("__t", time_ms), keys, order, chunk_by=time_ms, chunk_ms=chunk_ms)
    d = prefix_scan(
        d, keys, order, [Running("__prev", "max", F.col("__t")), Running("__pos", "count", F.lit(1))],
        chunk_by=F.col("__t"), chunk_ms=chunk_ms, frame=BEFORE,
    )
    gap = F.col("__t") - F.col("__prev")
    starts = F.col("__prev").isNull() | ((gap >= gap_ms) if closed_gap else (gap > gap_ms))
    d = d.withColumn("__start", starts.cast("int"))
    # Rows tied on every order column keep the first scan's order.
    d = prefix_scan(d, keys, [*order, F.col("__pos")], [Running(name, "sum", F.col("__start"))], chunk_by=F.col("__t"), chunk_ms=chunk_ms, frame=INCLUSIVE)
    return without_chunks(d).drop("__prev", "__pos")


def session_agg(df: DataFrame, keys: list[str], time: Column, gap: int, *, to_timestamp: Callable[[Column], Column] = ms_to_ntz) -> DataFrame:
    """Sessions per key closed by more than ``gap`` of inactivity: start =
    first time, end = last time + gap, n = rows. Rows exactly one gap apart
    stay together, as in Spark's ``session_window``. Times are whole numbers
    that ``to_timestamp`` understands.

    Rows within one slot of length ``gap`` always share a session, so they are
    counted per slot before anything is shuffled. What is left of a key then
    grows with the time it spans, not with its rows, however hot it is.
    """
    whole = time.cast("bigint")
    slots = df.groupBy(*keys, (whole - F.pmod(whole, F.lit(gap))).alias("__slot")).agg(F.min(whole).alias("__first"), F.max(whole).alias("__last"), F.count(F.lit(1)).alias("__n"))
    in_time = Window.partitionBy(*keys).orderBy("__slot")
    idle = F.col("__first") - F.lag("__last").over(in_time)
    opened = slots.withColumn("__opens", F.when(idle <= gap, 0).otherwise(1))
    runs = opened.withColumn("__sid", F.sum("__opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(*keys, "__sid").agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"), F.sum("__n").alias("n")).select(
        *keys, to_timestamp(F.col("__first")).alias("session_start"), to_timestamp(F.col("__last") + gap).alias("session_end"), "n"
    )


def count_windows(df: DataFrame, keys: list[str], order: list[Column], n: int, value: Column, *, chunk_by: Column, chunk_ms: int) -> DataFrame:
    """Sum ``value`` over each consecutive run of ``n`` rows per key; an
    incomplete last run gives nothing. Row positions come from a skew-safe
    prefix count, so a key holding half the rows is still spread out."""
    numbered = prefix_scan(df, keys, order, [Running("__rn", "count", F.lit(1))], chunk_by=chunk_by, chunk_ms=chunk_ms)
    return (
        numbered.withColumn("window_no", F.floor((F.col("__rn") - 1) / n).cast("bigint") + 1)
        .groupBy(*keys, "window_no")
        .agg(F.sum(value.cast("bigint")).alias("total_gold"), F.count(F.lit(1)).alias("__size"))
        .where(F.col("__size") == n)
        .drop("__size")
    )
