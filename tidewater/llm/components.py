"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import store


def _star(edges: DataFrame) -> DataFrame:
    """Link every node ``a`` and its neighbours ``b`` to the smallest node among them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(lowest, "a")


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node in ``edges`` (a, b: long); a component's id is its least node.

    Each round keeps at most one row per edge and shrinks the graph towards stars; the number of
    rounds grows with the logarithm of the longest path. Edges stay on the cluster throughout.
    Nulls and self-links are ignored; an empty table gives an empty result.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "edges")
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _star(large)
        linked = store(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(small.select("a", F.col("m").alias("b"))).where("a != b").distinct(), "edges")
        # Stars only: no node is both a member and a centre, and every member has one centre.
        centres = linked.select(F.col("b").alias("a")).distinct()
        stars = (linked.join(centres, "a", "left_semi").isEmpty()
                 and linked.groupBy("a").count().where("count > 1").isEmpty())
        edges = linked
        if stars:
            break
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
