"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; root is its component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each step only
    aggregates a minimum per node and joins it back, so a node with very many
    neighbours never has them gathered in one place.  The edges are checkpointed
    after every round.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def hand_over(pairs: DataFrame) -> DataFrame:
        """Each (node, neighbour) pair becomes (neighbour, smallest of node and neighbours)."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        return pairs.join(least, "node")

    edges = clean(edges).checkpoint()
    state = None
    for _ in range(rounds):
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                    .union(edges.select("b", F.col("b").alias("root")).distinct()))
        state = now
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        large = clean(hand_over(both).where("other > node")
                      .select(F.col("other").alias("a"), F.col("least").alias("b")))
        down = large.select(F.col("a").alias("node"), F.col("b").alias("other"))
        small = hand_over(down)
        edges = clean(small.select(F.col("other").alias("a"), F.col("least").alias("b"))
                      .union(small.select("node", "least"))).checkpoint()
    raise RuntimeError(f"components did not settle in {rounds} rounds")
