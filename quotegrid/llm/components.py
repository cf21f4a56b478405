"""Connected components of a graph that is given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    The component is its smallest node, which is left out itself.  Edges are
    re-hung in alternating large-star and small-star steps: every node's
    neighbours move to the smallest node it knows.  Both steps are joins and
    map-side combined minima, so a node with very many neighbours stays
    spread over tasks; the number of steps grows with the logarithm of the
    longest path.  Each step is cut off with a checkpoint.
    """
    node, component = F.greatest(left, right), F.least(left, right)
    stars = edges.select(node.alias("node"), component.alias("component"))
    stars = stars.filter("node <> component").distinct().checkpoint()
    before, now = None, _fingerprint(stars)
    while now[0] and now != before:
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        least = least.withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").filter("component > node")
        larger = larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        rehung = larger.join(least, "node").select(
            F.when(F.col("component") == F.col("least"), F.col("node")).otherwise(F.col("component")).alias("node"),
            F.col("least").alias("component"),
        )
        own = least.select("node", F.col("least").alias("component"))
        stars = rehung.union(own).distinct().checkpoint()
        before, now = now, _fingerprint(stars)
    return stars
