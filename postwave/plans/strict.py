"""The hourly ingest in strict mode: a run ends at its first bad listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators.listings import DUCK_LISTINGS_SQL
from postwave.plans.ingest import guarded_belonging, hourly_ingest
from postwave.schemas import SEARCH_DAG
from postwave.session import reliable_checkpoint
from postwave.sources.listings import SEARCH_RUN_ITEMS_SQL, search_run_items


class BadListing(ValueError):
    """A strict run met a listing that cannot be published."""


def strict_ingest(spark: SparkSession, listings: DataFrame, dag_runs: DataFrame,
                  target: str) -> DataFrame:
    """Publish each run's listings up to its first bad one; report per run where it ended.

    A run takes its listings by the place of their keyword in its list, then fetch time, then
    id.  ``outcome`` is complete, stopped (at a null body) or failed (at anything else).
    """
    items = search_run_items(dag_runs).groupBy("run_id", "keyword").agg(F.min("pos").alias("item"))
    checked = reliable_checkpoint(
        guarded_belonging(listings, dag_runs).join(items, ["run_id", "keyword"])
        .select("run_id", "listing_id", "reason", "child_count",
                F.struct("item", "fetched_at", "listing_id").alias("place")))
    ends = checked.where("reason is not null").groupBy("run_id").agg(
        F.min("place").alias("end"), F.min_by("reason", "place").alias("reason"))
    before = (checked.drop("reason").join(ends, "run_id", "left")
              .where("end is null or place < end"))
    hourly_ingest(spark, listings.join(before.select("listing_id"), "listing_id", "left_semi"),
                  dag_runs, target)

    counts = before.groupBy("run_id").agg(F.count(F.lit(1)).alias("listings"),
                                          F.sum("child_count").alias("records"))
    return (dag_runs.where(F.col("dag_id") == SEARCH_DAG).select("run_id")
            .join(ends, "run_id", "left").join(counts, "run_id", "left").select(
                "run_id",
                F.when(F.col("reason").isNull(), "complete")
                .when(F.col("reason") == "null_body", "stopped").otherwise("failed")
                .alias("outcome"),
                F.col("end.listing_id").alias("bad_listing_id"), "reason",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("listings", "records")]))


def strict_run(spark: SparkSession, listings: DataFrame, dag_runs: DataFrame, run_id: int,
               target: str) -> None:
    """Ingest one run in strict mode; raise ``BadListing`` if it ends at a bad listing.

    What the run published before that listing stays.
    """
    for run in strict_ingest(spark, listings.where(F.col("run_id") == run_id),
                             dag_runs.where(F.col("run_id") == run_id), target).collect():
        if run.reason is not None:
            raise BadListing(f"run {run_id} ended at listing {run.bad_listing_id}: {run.reason}")


# Expected-result SQL (DuckDB) of the strict ingest's report.
STRICT_INGEST_SQL = f"""
WITH items AS (SELECT run_id, keyword, min(pos) AS item FROM ({SEARCH_RUN_ITEMS_SQL}) GROUP BY ALL),
placed AS (
  SELECT l.run_id, l.listing_id, l.reason, l.children,
         row_number() OVER (PARTITION BY l.run_id
                            ORDER BY i.item, l.fetched_at, l.listing_id) AS n
  FROM ({DUCK_LISTINGS_SQL}) l JOIN items i ON l.run_id = i.run_id AND l.keyword = i.keyword),
ends AS (SELECT run_id, min(n) AS n FROM placed WHERE reason IS NOT NULL GROUP BY run_id)
SELECT r.run_id,
       CASE WHEN b.reason IS NULL THEN 'complete' WHEN b.reason = 'null_body' THEN 'stopped'
            ELSE 'failed' END AS outcome,
       b.listing_id AS bad_listing_id, b.reason, count(p.n) AS listings,
       CAST(coalesce(sum(len(p.children)), 0) AS BIGINT) AS records
FROM dag_runs r LEFT JOIN ends e ON e.run_id = r.run_id
LEFT JOIN placed b ON b.run_id = e.run_id AND b.n = e.n
LEFT JOIN placed p ON p.run_id = r.run_id AND (e.n IS NULL OR p.n < e.n)
WHERE r.dag_id = '{SEARCH_DAG}' GROUP BY ALL
"""
