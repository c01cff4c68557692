"""Connected components of a large graph by alternating stars.

Every round points each node's larger neighbours at its smallest one, first
for larger and then for smaller neighbours, until all nodes of a component
point at its smallest.  Only minima are aggregated, so a node with very many
neighbours never meets them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.io import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node
    in ``links``, pairs ``a`` and ``b`` of whole numbers in any order.

    Repeated links, links with a null end and links to itself add nothing; a
    node with no other link has no row.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.where(links["a"].isNotNull() & links["b"].isNotNull() & (F.col("a") != F.col("b"))).distinct())
    state = _state(edges)
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        state, before = _state(edges), state
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest of it and its neighbours."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
