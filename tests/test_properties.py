"""Properties: chunked running results do not depend on chunk width,
partitioning or ties, and equal a plain sequential computation."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.running import Running, prefix_scan

# made-up rows: (key or None, time, value); ids make the order total
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(min_value=0, max_value=50), st.integers(min_value=-5, max_value=9)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, chunk=st.integers(min_value=1, max_value=60), parts=st.integers(min_value=1, max_value=5))
def test_prefix_scan_equals_sequential(spark, rows, chunk, parts):
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long").repartition(parts)
    out = prefix_scan(
        df, ["k"], [F.col("t"), F.col("id")],
        [Running("s", "sum", F.col("v")), Running("m", "max", F.col("v")), Running("c", "count", F.lit(1)), Running("f", "first", F.col("id"))],
        chunk_by=F.col("t"), chunk_ms=chunk,
    )
    got = {r.id: (r.s, r.m, r.c, r.f) for r in out.collect()}
    pdf = pd.DataFrame(data, columns=["id", "k", "t", "v"]).sort_values(["t", "id"])
    pdf["kk"] = pdf["k"].fillna("\x00null")
    g = pdf.groupby("kk", sort=False)
    pdf["s"], pdf["m"], pdf["c"] = g["v"].cumsum(), g["v"].cummax(), g.cumcount() + 1
    pdf["f"] = g["id"].transform("first")
    want = {int(r.id): (int(r.s), int(r.m), int(r.c), int(r.f)) for r in pdf.itertuples()}
    assert got == want
