"""Connected components of a distributed graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import materialize


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the least node of each neighbourhood.

    ``edges`` (a, b) has a > b. With ``larger_only`` every node sends its
    least neighbour to its larger neighbours; otherwise to itself and its
    smaller ones. Joins carry the large neighbourhoods, so that adaptive
    execution can split them.
    """
    if larger_only:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        sent = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        sent = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return sent.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes (``node``, ``root``) of the links (``a``, ``b``), both long; the root
    is the least node of the component. Nodes without links are left out."""
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
        before = state
        edges = materialize(_linked_to_least(_linked_to_least(edges, True), False), "links")
