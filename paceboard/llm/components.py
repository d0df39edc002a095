"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceboard.llm.storage import Workspace


def connected_components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Each round points the larger
    neighbours of a node at its smallest neighbour, then does the same with the
    smaller ones, until every component is a star around its smallest node. A
    node's neighbours are only ever aggregated, never gathered, and each round is
    written out, so a lost executor repeats one round at most.
    """
    state = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = space.save(state, f"{name}-0")
    mark = None
    for turn in range(1, 100):
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).unionByName(joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        after = space.save(small.distinct(), f"{name}-{turn}")
        found = after.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first()
        space.drop(f"{name}-{turn - 1}")
        state = after
        if found == mark:
            break
        mark = found
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
