"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.session import reliable_checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("high", "low").unionByName(
        links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("_low")).select(
        F.col("high").alias("_node"), F.least("high", "_low").alias("_least"))
    return (both.join(least, F.col("high") == F.col("_node")).where("low > high")
            .select(F.col("low").alias("high"), F.col("_least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("_least")).withColumnRenamed(
        "high", "_node")
    moved = (links.join(least, F.col("high") == F.col("_node")).where("low > _least")
             .select(F.col("low").alias("high"), F.col("_least").alias("low")))
    return moved.unionByName(least.select(F.col("_node").alias("high"),
                                          F.col("_least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``: the smallest node that it is connected to.

    ``a`` and ``b`` are long columns; nodes without a link to another node have no row.
    Large-star and small-star steps alternate until every node is linked to its component
    alone.  A hub's links are spread over tasks by the joins, never gathered.
    """
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    links = reliable_checkpoint(links.where(F.col(a) != F.col(b)).select(high, low).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = reliable_checkpoint(_small_star(_large_star(links)))
