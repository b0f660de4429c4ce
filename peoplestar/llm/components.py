"""Connected components of a graph whose edges and nodes fill many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import stored


def _to_least(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` that ``keep`` selects to the least of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    linked = edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked, least


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for each node of the edges ``a, b``; a component is named by its least node.

    Alternates two steps until no edge changes: each node links its larger neighbours,
    then itself and its smaller ones, to the least node around it. The number of edges
    never grows, so a node with very many neighbours costs no more than its edges. Each
    round is written to the shared folder.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = state(edges)
    while before[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger, _ = _to_least(both, "b > a")
        smaller, least = _to_least(larger.where("a != b").distinct(), "b != least")
        edges = stored(smaller.unionAll(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "components")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
