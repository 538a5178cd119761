"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrends.llm.corpus import attach
from placetrends.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least_neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``), where a
    component is named by its smallest node. Loops, repeated edges and edges
    with a null end change nothing; isolated nodes don't appear.

    Alternates two steps until nothing changes: link every larger neighbour of a
    node, then every smaller one, to the node's least neighbour. The number of
    edges never grows and the rounds grow with the logarithm of the path length.
    Each round is a written table.
    """
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).unionByName(
                edges.select(F.least("a", "b").alias("node"), F.least("a", "b").alias("component"))).distinct()
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = attach(both, _least_neighbour(both), ["a"], "inner").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = materialize(larger.where("a <> b").distinct(), "edges")
        smaller = attach(down, _least_neighbour(down), ["a"], "inner")
        linked = smaller.select("a", F.col("least").alias("b")).unionByName(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = materialize(linked.where("a <> b").distinct(), "edges")
