"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of edges (a, b) with the smallest node it can reach: columns node, root.

    Alternates the large-star and small-star steps until the edges no longer
    change. Each step takes a minimum per node with partial aggregation and
    joins it back, so a node with very many neighbours never lands whole in
    one task, and each round is written to the shared folder. Self-loops and
    NULL ends are ignored; without edges the result is empty.
    """
    current = stored(_tidy(edges.select("a", "b")), "edges")
    before = _fingerprint(current)
    while before[0]:
        current = stored(_small_star(_large_star(current)), "edges")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the least node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return _tidy(both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return _tidy(edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
