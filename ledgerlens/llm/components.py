"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node sends its larger neighbours, then its smaller
ones, to the smallest node it knows. Each step is a grouped minimum and a join, so a node with very
many neighbours is combined before the shuffle and can be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import materialize


def _star(edges: DataFrame) -> DataFrame:
    """Edges (high, low) with every node's larger, then smaller neighbours moved to its minimum."""
    both = edges.union(edges.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    moved = (both.where("near > node").join(least, "node")
             .select(F.col("near").alias("high"), F.least("least", "node").alias("low")).distinct())
    least = moved.groupBy("high").agg(F.min("low").alias("least"))
    return (moved.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has two columns of one orderable type; direction and repetition don't matter, and rows
    with a null or with equal ends link nothing. Nodes without edges aren't listed.
    """
    a, b = edges.columns
    state = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state, mark = materialize(state, "components"), None
    while True:
        now = state.agg(F.count("*").alias("edges"), F.sum(F.xxhash64("high", "low") % 1_000_003).alias("sum"),
                        F.bit_xor(F.xxhash64("high", "low")).alias("xor")).first()
        if now == mark or not now["edges"]:
            break
        mark, state = now, materialize(_star(state), "components")
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        state.select("low", "low").distinct())
