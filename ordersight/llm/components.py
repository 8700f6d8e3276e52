"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a``, ``b``, bigint).

    Returns ``node`` and ``component`` for every node that isn't the smallest of
    its own component. Loops, repeated edges and edges with a null end are
    ignored; an empty table gives an empty result.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then its smaller ones. The number of
    passes grows with the logarithm of the node count, edges never multiply, and
    a node with very many neighbours is met by joins that Spark can split.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(pairs.distinct(), "component_edges")
    before = _signature(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = _least_neighbour(larger.distinct())
        linked = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = stored(
            linked.unionByName(smaller.select("a", F.col("least").alias("b"))).distinct(), "component_edges"
        )
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
