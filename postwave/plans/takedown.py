"""Rewriting the lake without posts that their authors have deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators.communities import DELETED
from postwave.schemas import LAKE_SCHEMA
from postwave.sources.lake import LAKE_SCAN_SQL


def remaining_posts(lake: DataFrame) -> DataFrame:
    """The rows of all posts that no row shows as deleted.

    A post is known by its URL.  One row with a deleted author withdraws all of its rows, also
    those that still name the author.  A row without URL goes only if its own author is deleted.
    """
    gone = F.col("USER_NAME").eqNullSafe(DELETED)
    withdrawn = lake.where(gone & F.col("URL").isNotNull()).select("URL").distinct()
    return lake.where(~gone).join(withdrawn, "URL", "left_anti").select(lake.columns)


def rewrite_without_deleted(spark: SparkSession, lake: DataFrame, folder: str,
                            compression: str = "zstd") -> DataFrame:
    """Write the remaining rows to the new lake ``folder`` and read it back."""
    remaining_posts(lake).write.option("compression", compression).parquet(folder)
    return spark.read.schema(LAKE_SCHEMA).parquet(folder)


# Expected-result SQL (DuckDB) of the remaining rows.
LAKE_TAKEDOWN_SQL = f"""
SELECT * FROM ({LAKE_SCAN_SQL}) WHERE USER_NAME IS DISTINCT FROM '{DELETED}' AND
  (URL IS NULL OR URL NOT IN (SELECT URL FROM ({LAKE_SCAN_SQL})
                              WHERE USER_NAME = '{DELETED}' AND URL IS NOT NULL))
"""
