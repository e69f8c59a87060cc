"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livecast.llm.stored import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``edges`` (columns ``a`` and ``b``, long).

    In each round every node joins its best-connected neighbour, or stays if
    it is better connected itself, and the groups become the nodes of the next
    round. Ties fall to a hash that changes with the round, so long chains
    shrink by a constant factor too, and the rounds grow with the logarithm of
    the graph.
    """
    edges = checkpointed(edges.where("a <> b").distinct())
    result, turn = None, 0
    while result is None or edges.limit(1).count():
        both = edges.union(edges.select("b", "a"))
        degree = both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("degree"))
        tie = F.xxhash64(F.lit(turn), "b").alias("tie")
        ranked = degree.select("b", F.struct("degree", tie, F.col("b").alias("node")).alias("rank"))
        best = (
            both.join(ranked, "b").select("a", "rank")
            .union(ranked.select("b", "rank"))
            .groupBy("a").agg(F.max("rank").alias("rank"))
        )
        joined = checkpointed(best.select("a", F.col("rank.node").alias("to")))
        edges = checkpointed(
            edges.join(joined.withColumnRenamed("to", "_a"), "a")
            .join(joined.select(F.col("a").alias("b"), F.col("to").alias("_b")), "b")
            .where("_a <> _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct()
        )
        if result is None:
            result = joined.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            result = result.join(joined, F.col("root") == F.col("a"), "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        turn += 1
    return checkpointed(result)
