"""Joins: window, interval, co-group, as-of change-log, lookup with default
and address-range joins. None forces a broadcast: Spark sends a side to every
task only where its size in bytes allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.times import ms_to_ntz
from tributary.operators.running import Running, prefix_scan


def window_start_ms(ms: Column, size_ms: int) -> Column:
    return (F.floor(ms / size_ms) * size_ms).cast("bigint")


def tumbling_window_join(left: DataFrame, right: DataFrame, keys: list[str], left_ms: str, right_ms: str, size_ms: int, how: str = "inner") -> DataFrame:
    """Join rows with equal keys whose times fall in the same tumbling
    window: an equi-join on ``keys`` plus the window start, so each window
    and key meets only its own rows. Adds ``window_start``."""
    lw = left.withColumn("__ws", window_start_ms(F.col(left_ms), size_ms))
    rw = right.withColumn("__ws", window_start_ms(F.col(right_ms), size_ms))
    joined = lw.join(rw, [*keys, "__ws"], how)
    return joined.withColumn("window_start", ms_to_ntz(F.col("__ws"))).drop("__ws")


def window_cogroup_sizes(left: DataFrame, right: DataFrame, keys: list[str], left_ms: str, right_ms: str, size_ms: int, left_name: str, right_name: str) -> DataFrame:
    """For every key and window present on either side, the number of rows
    of each side (one may be 0): a tagged union and one aggregate, instead of
    gathering both sides' rows per group."""
    lt = left.select(*keys, window_start_ms(F.col(left_ms), size_ms).alias("__ws"), F.lit(1).alias("__l"), F.lit(0).alias("__r"))
    rt = right.select(*keys, window_start_ms(F.col(right_ms), size_ms).alias("__ws"), F.lit(0).alias("__l"), F.lit(1).alias("__r"))
    return (
        lt.unionByName(rt)
        .groupBy(*keys, "__ws")
        .agg(F.sum("__l").cast("bigint").alias(left_name), F.sum("__r").cast("bigint").alias(right_name))
        .withColumn("window_start", ms_to_ntz(F.col("__ws")))
        .drop("__ws")
    )


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ms: str, right_ms: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``left + lower <= right < left + upper``.

    The key equality drives a hash or sort-merge join; the time bounds are
    a residual condition on each key's candidate pairs.
    """
    cond = [left[k] == right[k] for k in keys] + [
        right[right_ms] >= left[left_ms] + lower_ms,
        right[right_ms] < left[left_ms] + upper_ms,
    ]
    return left.join(right, cond, "inner")


def changelog_intervals(changes: DataFrame, key: str, time_ms: str, seq: str, op: str, value: str) -> DataFrame:
    """Turn a change log (insert/update/delete per key) into validity
    intervals ``[from_ms, to_ms)`` with the value in force; a delete gives a
    NULL value. Only the change log is windowed, never the facts."""
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.col(time_ms), F.col(seq))
    is_delete = F.upper(F.trim(F.col(op))) == "DELETE"
    return changes.select(
        F.col(key),
        F.col(time_ms).alias("from_ms"),
        F.lead(F.col(time_ms)).over(w).alias("to_ms"),
        F.when(is_delete, F.lit(None).cast("string")).otherwise(F.col(value)).alias("value"),
    ).where(F.col("to_ms").isNull() | (F.col("to_ms") > F.col("from_ms")))


def asof_changelog_join(facts: DataFrame, changes: DataFrame, key: str, fact_ms: str, *, change_ms: str, change_seq: str, op: str, value: str, out: str, bucket_ms: int = 86_400_000) -> DataFrame:
    """Attach to each fact the value its key had at the fact's time.

    Closed intervals are cut into day buckets so their join is an
    equi-join on ``(key, bucket)`` plus a range test, which keeps a hot
    key's facts spread over many join keys; each key's open (latest)
    interval is a plain equi-join on the key. A fact whose key was never set,
    or was deleted, gets NULL.
    """
    iv = changelog_intervals(changes, key, change_ms, change_seq, op, value)
    closed = iv.where(F.col("to_ms").isNotNull()).withColumn(
        "__b", F.explode(F.sequence(F.floor(F.col("from_ms") / bucket_ms), F.floor((F.col("to_ms") - 1) / bucket_ms)))
    )
    closed = closed.select(F.col(key).alias("__ck"), "__b", F.col("from_ms").alias("__cf"), F.col("to_ms").alias("__ct"), F.col("value").alias("__cv"))
    open_ = iv.where(F.col("to_ms").isNull()).select(F.col(key).alias("__ok"), F.col("from_ms").alias("__of"), F.col("value").alias("__ov"))
    f = facts.withColumn("__b", F.floor(F.col(fact_ms) / bucket_ms))
    j = f.join(closed, (f[key] == closed["__ck"]) & (f["__b"] == closed["__b"]) & (f[fact_ms] >= closed["__cf"]) & (f[fact_ms] < closed["__ct"]), "left")
    j = j.join(open_, (j[key] == open_["__ok"]) & (j[fact_ms] >= open_["__of"]), "left")
    found = F.when(F.col("__ck").isNotNull(), F.col("__cv")).otherwise(F.col("__ov"))
    return j.select(*[f[c] for c in facts.columns], found.alias(out))


def last_event_join(facts: DataFrame, events: DataFrame, key: str, time_ms: str, value: str, *, chunk_ms: int) -> DataFrame:
    """Attach to each fact the ``value`` of its key's latest event at or before
    the fact's time, however long ago; of events at the same time the smallest
    value counts. Both tables may grow without bound.

    Events and facts are put in one order per key and the last event is carried
    forward by a chunked scan, so neither a busy key nor a key whose last event
    lies far back needs one task. Facts without a key or an earlier event get NULL.
    """
    latest = events.where(F.col(key).isNotNull()).groupBy(key, time_ms).agg(F.min(value).alias(value))
    facts_in = facts.select(key, time_ms, F.lit(True).alias("__is_fact"), F.struct(*facts.columns).alias("__fact"))
    both = facts_in.unionByName(
        latest.select(key, time_ms, F.lit(False).alias("__is_fact"), F.struct(time_ms, value).alias("__event")), allowMissingColumns=True
    )
    carried = prefix_scan(both, [key], [F.col(time_ms), F.col("__is_fact")], [Running("__last", "max", F.col("__event"))], chunk_by=F.col(time_ms), chunk_ms=chunk_ms)
    return carried.where("__is_fact").select("__fact.*", F.col("__last").getField(value).alias(value))


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, value: str, out: str, default: str | None = None) -> DataFrame:
    """Left join to a dimension reduced to one row per key; ``default`` when
    the key is missing (a NULL value of an existing row stays NULL)."""
    d = dim.groupBy(key).agg(F.first(value).alias("__v"), F.lit(True).alias("__hit"))
    joined = facts.join(d, key, "left")
    res = F.when(F.col("__hit").isNull(), F.lit(default)).otherwise(F.col("__v")) if default is not None else F.col("__v")
    return joined.withColumn(out, res).drop("__v", "__hit")


def range_lookup(facts: DataFrame, number: Column, ranges: DataFrame, lo: str, hi: str, value: str, out: str, bucket_bits: int = 16) -> DataFrame:
    """Map a number to the value of the inclusive range ``[lo, hi]`` holding it.

    A bare range predicate would plan as a nested loop. Ranges are cut into
    buckets of ``2**bucket_bits`` numbers and joined on the bucket, then the
    range test picks the one match. Ranges must not overlap.
    """
    r = ranges.select(F.col(lo).alias("__lo"), F.col(hi).alias("__hi"), F.col(value).alias("__val"))
    r = r.withColumn("__b", F.explode(F.sequence(F.shiftright(F.col("__lo"), bucket_bits), F.shiftright(F.col("__hi"), bucket_bits))))
    f = facts.withColumn("__num", number).withColumn("__b", F.shiftright(F.col("__num"), bucket_bits))
    cond = [f["__b"] == r["__b"], f["__num"] >= r["__lo"], f["__num"] <= r["__hi"]]
    return f.join(r, cond, "left").select(*[f[c] for c in facts.columns], r["__val"].alias(out))
