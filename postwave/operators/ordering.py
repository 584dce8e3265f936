"""Ordering and output shaping: global rankings, few-file outputs and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_desc(df: DataFrame, col: str, *tie_breakers: str) -> DataFrame:
    """Global descending sort on ``col``; ``tie_breakers`` (ascending) fix the order of ties."""
    return df.orderBy(F.desc(col), *[F.asc(c) for c in tie_breakers])


def limit_partitions(df: DataFrame, n: int = 2) -> DataFrame:
    """At most ``n`` partitions without a shuffle (so a small result lands in few files)."""
    return df.coalesce(n)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows; after a sort Spark plans this as a top-k, not a full sort."""
    return df.limit(n)


def cluster_for_write(df: DataFrame, col: str) -> DataFrame:
    """Rows of each value of ``col`` in few tasks, sorted, before a partitioned write.

    Spark splits a value that is too large for one task.
    """
    return df.hint("rebalance", F.col(col)).sortWithinPartitions(col)
