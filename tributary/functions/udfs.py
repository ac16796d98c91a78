"""User-defined functions callable from SQL.

Scalar and table functions are registered as SQL functions, which Catalyst
inlines into the plan, so they run inside whole-stage codegen. The one
Python function (address-to-province with a side file) is an Arrow-batched
iterator UDF that loads its file once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def register_concat(spark: SparkSession, name: str = "concat_parts") -> None:
    """``name(sep, a, b)`` = a + sep + b, writing a missing part as 'null'."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(sep STRING, a STRING, b STRING) RETURNS STRING "
        "RETURN concat(coalesce(a, 'null'), sep, coalesce(b, 'null'))"
    )


# Position, counted from the end, of the last non-empty piece of array p.
_LAST_NON_EMPTY = "array_position(transform(reverse(p), x -> x != ''), true)"


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> None:
    """Table function ``name(line, pattern)`` -> rows ``(piece_no, piece)``.

    Splits like Java's ``String.split``: trailing empty pieces are dropped,
    leading and inner ones kept; a line without the pattern is one piece.
    Use it laterally: ``FROM t, LATERAL split_pieces(t.line, ' , ')``.
    """
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING, pattern STRING)
        RETURNS TABLE (piece_no INT, piece STRING)
        RETURN SELECT pos + 1, col FROM (
          SELECT posexplode(CASE WHEN is_empty THEN array('')
                 ELSE slice(p, 1, CASE WHEN {_LAST_NON_EMPTY} = 0 THEN 0 ELSE size(p) - {_LAST_NON_EMPTY} + 1 END) END)
          FROM (SELECT split(line, pattern, -1) AS p, line = '' AS is_empty))"""
    )


def average(col: Column) -> Column:
    """Mean as sum over count of non-NULL values.

    Written as a pair of partial aggregates (accumulate sum and count per
    task, merge, then divide) rather than a Python grouped-aggregate UDF,
    which would ship every value of a group to one worker.
    """
    return F.sum(col).cast("double") / F.count(col)


def _load_ranges(files: list[str]):
    import numpy as np

    from tributary.sources.rules import FIRST_NUMBER_FIELD, LAST_NUMBER_FIELD, PROVINCE_FIELD

    los, his, names = [], [], []
    for path in files:
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                f = line.rstrip("\n").split("|")
                if len(f) <= PROVINCE_FIELD:
                    continue
                try:
                    lo, hi = int(f[FIRST_NUMBER_FIELD]), int(f[LAST_NUMBER_FIELD])
                except ValueError:
                    continue
                los.append(lo)
                his.append(hi)
                names.append(f[PROVINCE_FIELD])
    order = np.argsort(np.array(los, dtype=np.int64), kind="stable")
    return (np.array(los, dtype=np.int64)[order], np.array(his, dtype=np.int64)[order], np.array(names, dtype=object)[order])


def _ip_numbers(ips: pd.Series):
    import numpy as np

    parts = ips.str.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", na=False)
    out = np.full(len(ips), -1, dtype=np.int64)
    if parts.any():
        split = ips[parts].str.split(".", expand=True)
        nums = split.apply(pd.to_numeric, errors="coerce")
        ok = (nums <= 255).all(axis=1) & nums.notna().all(axis=1)
        val = nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]
        idx = np.flatnonzero(parts.to_numpy())
        good = ok.to_numpy()
        out[idx[good]] = val.to_numpy()[good].astype(np.int64)
    return out


def register_ip_location(spark: SparkSession, rules_path: str, name: str = "ip_location") -> None:
    """Ship the rules file to every task and register ``name(ip)`` giving
    the province of the inclusive range holding the address, NULL on a miss
    or a malformed address. The file is parsed once per task; lookups are a
    vectorised binary search over each Arrow batch. ``rules_path`` may also be
    a folder: its files are shipped one by one, as a cluster takes no local folders."""
    from tributary.session import ship_package
    from tributary.tables import data_files

    ship_package(spark)
    import numpy as np

    files = data_files(spark, rules_path)
    for file in files:
        spark.sparkContext.addFile(file)
    file_names = [os.path.basename(file) for file in files]

    @F.pandas_udf("string")
    def ip_location(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from pyspark import SparkFiles

        lo, hi, names = _load_ranges([SparkFiles.get(name) for name in file_names])
        for ips in batches:
            nums = _ip_numbers(ips)
            pos = np.searchsorted(lo, nums, side="right") - 1
            hit = (nums >= 0) & (pos >= 0)
            safe = np.clip(pos, 0, max(len(lo) - 1, 0))
            if len(lo):
                hit &= nums <= hi[safe]
            res = np.where(hit, names[safe] if len(lo) else None, None)
            yield pd.Series(res, dtype=object)

    spark.udf.register(name, ip_location)
