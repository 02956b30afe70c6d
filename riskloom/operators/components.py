"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import cut_lineage


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` those above the node are moved, else those below it and the node itself.
    """
    ends = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        ends = ends.where("b < a")
    least = ends.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    moved = ends.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b: bigint) can reach: node, component.

    Large-star and small-star steps alternate until every node hangs directly on the smallest of
    its component; the number of steps grows with the logarithm of the size of a component.  Edges
    with a null end and loops are left out, so a node without another edge is not in the result.
    Each step is written to the checkpoint folder.
    """
    state = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    summary = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before, now = None, state.agg(*summary).first()
    while now != before:
        state = cut_lineage(_to_smallest(_to_smallest(state, True), False))
        before, now = now, state.agg(*summary).first()
    return (state.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(state.select("b", "b").distinct()))
