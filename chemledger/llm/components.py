"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.staging import staged


def _lowest(edges: DataFrame) -> DataFrame:
    """For each ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest one around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = _lowest(down)
    moved = down.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("low").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    The component is its smallest node. Each round is written to the shared
    folder. The rounds end when the links no longer change, which takes about as
    many as the logarithm of the longest chain. No links give no rows.
    """
    edges = links.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u != v")
    state = None
    while True:
        edges = staged(small_star(large_star(edges)).where("u != v").distinct(), "component-links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
