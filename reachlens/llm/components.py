"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (u, v); root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  A node's
    neighbours are never gathered in one place, only their minimum is, and each
    step's edges are written to shared storage.
    """
    current, before = stored(edges.filter("u <> v").distinct(), "edges"), None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
        smallest = _to_smallest(down)
        smaller = smallest.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v"))
        )
        current = stored(smaller.filter("u <> v").distinct(), "edges")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with m, the smallest of u and all its neighbours v."""
    lowest = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # stored, so that the join can split a node with very many neighbours
    return edges.join(stored(lowest, "smallest-neighbours"), "u")
