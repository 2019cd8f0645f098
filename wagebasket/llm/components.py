"""Connected components of a graph by alternating large-star and small-star steps.

Every step is one aggregation and one join over the edges, so no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.staging import stage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around: the larger ones, or the others."""
    pairs = edges.select("u", "v")
    if large:
        pairs = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = pairs.join(least, "u")
    if large:
        tied = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    return tied.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b: long) reaches, as (node, component).

    Repeated edges and loops are harmless; nodes that only have loops, and null nodes, are left out. An
    empty table gives an empty one.
    """
    edges = stage(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "component-edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
        state = now
        edges = stage(_star(_star(edges, True), False), "component-edges")
