"""The hourly ingest as one distributed plan over all runs and listings.

For every search run the keyword items are expanded, the run's saved
listings for those items are checked, rejected listings are quarantined with
their reason, and every post of a valid listing is published as a topic
record into one folder per topic.  Records and quarantine come out of one
pass over the parsed listings and are written as one dataset.  The reports
(per topic, per run, per keyword item) aggregate the same checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.times import utc_text
from postwave.functions.variants import read_typed
from postwave.operators.listings import (DUCK_LISTINGS_SQL, POST_PROJECT_ROWS_SQL,
                                         message_json, project_checked, with_guard)
from postwave.operators.messages import (MSG, POSITION, enrich_columns, enrich_for_storage,
                                         with_parsed_value)
from postwave.schemas import LAKE_NAMES, MESSAGE_COLUMNS, SEARCH_DAG
from postwave.sources.listings import (CHILDREN, SEARCH_RUN_ITEMS_SQL, belonging_listings,
                                       parse_listings, search_run_items)
from postwave.streaming.runner import BATCH

RECORD_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])
TOPIC_FOLDER = "topic_folder"


def guarded_belonging(listings: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Belonging listings, parsed and checked, with their child counts."""
    guarded = with_guard(parse_listings(belonging_listings(listings, dag_runs)))
    return guarded.withColumn("child_count", F.size(CHILDREN))


KIND = "kind"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField(TOPIC_FOLDER, T.StringType())])
    return spark.read.schema(schema).parquet(folder).drop(TOPIC_FOLDER)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected listings with their reason (``topic`` is the listing's keyword)."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(folder)


def publish_rows(guarded: DataFrame) -> DataFrame:
    """Records of valid listings and quarantine rows of rejected ones, tagged by ``kind``."""
    rows = project_checked(guarded, "run_id", "keyword", "fetched_at")
    valid = F.col("valid")
    return rows.select(
        F.when(valid, "records").otherwise("quarantine").alias(KIND),
        F.when(valid, F.col("keyword")).alias(TOPIC_FOLDER),
        "listing_id", "pos", F.col("keyword").alias("topic"),
        F.when(valid, F.lit("data")).alias("key"), F.when(valid, message_json()).alias("value"),
        "run_id", "fetched_at", "reason")


def clustered_by_topic(rows: DataFrame) -> DataFrame:
    """Published rows gathered by kind and topic, so that a topic is written in few files.

    Spark splits a topic that is too large for one task.
    """
    return (rows.hint("rebalance", F.col(KIND), F.col(TOPIC_FOLDER))
            .sortWithinPartitions(KIND, TOPIC_FOLDER, "listing_id", "pos"))


@dataclass
class IngestOutput:
    records: str
    quarantine: str


def hourly_ingest(spark: SparkSession, listings: DataFrame, dag_runs: DataFrame,
                  target: str) -> IngestOutput:
    """Check and flatten every belonging listing and publish its posts under ``target``.

    One pass over the parsed listings writes one dataset: records under
    ``<target>/kind=records/topic_folder=<topic>`` and rejected listings,
    with their reason, under ``<target>/kind=quarantine``.  The exact topic
    stays a data column; the folder name is only a layout, since partition
    values lose '' and leading zeros on the way back.
    """
    out = clustered_by_topic(publish_rows(guarded_belonging(listings, dag_runs)))
    (out.write.mode("append").option("compression", "zstd")
     .partitionBy(KIND, TOPIC_FOLDER).parquet(target))
    return IngestOutput(f"{target}/{KIND}=records", f"{target}/{KIND}=quarantine")


def publish_report(records: DataFrame) -> DataFrame:
    """Published records per exact topic."""
    return records.groupBy("topic").agg(F.count(F.lit(1)).alias("published"))


def ingest_run_report(listings: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Per search run: items listed, listings fetched, valid, rejected and records published."""
    runs = dag_runs.filter(F.col("dag_id") == SEARCH_DAG).select("run_id")
    items = search_run_items(dag_runs).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("keywords"))
    checked = guarded_belonging(listings, dag_runs).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_listings"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected_listings"),
        F.sum(F.when(F.col("valid"), F.col("child_count")).otherwise(0)).alias("records"))
    out = runs.join(items, "run_id", "left").join(checked, "run_id", "left")
    counts = ["keywords", "listings", "valid_listings", "rejected_listings", "records"]
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in counts])


def keyword_fetch_status(listings: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Per keyword item of each search run: its listings, how many are valid, and a status."""
    items = search_run_items(dag_runs)
    checked = guarded_belonging(listings, dag_runs).groupBy("run_id", "keyword").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"))
    out = items.join(checked, ["run_id", "keyword"], "left").select(
        "run_id", "pos", "keyword",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"))
    status = (F.when(F.col("valid") >= 1, "published")
              .when(F.col("listings") >= 1, "rejected").otherwise("missing"))
    return out.withColumn("status", status)


def land_listings(spark: SparkSession, listings: DataFrame, dag_runs: DataFrame,
                  target: str, compression: str = "zstd") -> str:
    """Land the posts of valid belonging listings as lake Parquet in one batch.

    One pass writes one dataset: lake rows, with their listing id and
    position for lineage, under ``<target>/kind=lake`` and rejected listings
    under ``<target>/kind=quarantine``.  Returns the lake folder.
    """
    rows = project_checked(guarded_belonging(listings, dag_runs), "run_id", "keyword",
                           "fetched_at")
    valid = F.col("valid")
    lake = [F.when(valid, c).alias(n) for c, n in zip(
        enrich_columns(F.col("keyword"), F.col("fetched_at")), LAKE_NAMES)]
    out = rows.select(F.when(valid, "lake").otherwise("quarantine").alias(KIND),
                      "listing_id", "pos", *lake, "run_id",
                      F.col("keyword").alias("keyword"), "fetched_at", "reason")
    (out.write.mode("append").option("compression", compression)
     .partitionBy(KIND).parquet(target))
    return f"{target}/{KIND}=lake"


def land_topic_records(records: DataFrame, load_time: F.Column, target: str,
                       compression: str = "zstd") -> str:
    """Land all decodable topic records once as lake Parquet under ``target``.

    One pass writes one dataset as batch 0: lake rows, keyed by topic,
    partition and offset, under ``<target>/kind=lake`` and undecodable
    records, with their reason, under ``<target>/kind=quarantine`` (the
    layout the streaming loader uses too).  Returns the lake folder.
    """
    out = landing_rows(records, load_time).withColumn(BATCH, F.lit(0).cast("bigint"))
    (out.write.mode("append").option("compression", compression)
     .partitionBy(KIND, BATCH).parquet(target))
    return f"{target}/{KIND}=lake"


def landing_rows(records: DataFrame, load_time: F.Column, *keep: str) -> DataFrame:
    """Lake rows of decodable records and quarantine rows of the others, tagged by ``kind``.

    ``keep`` names columns of ``records`` that every row takes along.
    """
    parsed = with_parsed_value(records)
    fields = [(n, f"variant_get({MSG}, '$.{n}')", t.simpleString()) for n, t in MESSAGE_COLUMNS]
    typed = read_typed(parsed, fields, [*POSITION, *keep, "reason"])
    decodable = F.col("reason").isNull()
    stored = enrich_for_storage(typed, load_time, *keep, "reason")
    lake = [F.when(decodable, F.col(n)).alias(n) for n in LAKE_NAMES]
    return stored.select(F.when(decodable, "lake").otherwise("quarantine").alias(KIND),
                         "source_topic", "source_partition", "source_offset", *lake, *keep, "reason")


# Expected-result SQL (DuckDB) of the ingest: belonging listings, their records and reports.
_DUCK_BELONGING = f"""
SELECT l.* FROM ({DUCK_LISTINGS_SQL}) l
WHERE EXISTS (SELECT 1 FROM ({SEARCH_RUN_ITEMS_SQL}) i
              WHERE i.run_id = l.run_id AND i.keyword = l.keyword)
"""
PUBLISH_REPORT_SQL = f"""
SELECT keyword AS topic, CAST(sum(len(children)) AS BIGINT) AS published
FROM ({_DUCK_BELONGING}) WHERE reason IS NULL GROUP BY keyword HAVING sum(len(children)) > 0
"""
INGEST_RUN_REPORT_SQL = f"""
WITH items AS (SELECT run_id, count(*) AS keywords FROM ({SEARCH_RUN_ITEMS_SQL}) GROUP BY run_id),
checked AS (
  SELECT run_id, count(*) AS listings, count(*) FILTER (WHERE reason IS NULL) AS valid_listings,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_listings,
         coalesce(sum(len(children)) FILTER (WHERE reason IS NULL), 0) AS records
  FROM ({_DUCK_BELONGING}) GROUP BY run_id)
SELECT r.run_id, CAST(coalesce(i.keywords, 0) AS BIGINT) AS keywords,
       CAST(coalesce(c.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(c.valid_listings, 0) AS BIGINT) AS valid_listings,
       CAST(coalesce(c.rejected_listings, 0) AS BIGINT) AS rejected_listings,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records
FROM dag_runs r LEFT JOIN items i USING (run_id) LEFT JOIN checked c USING (run_id)
WHERE r.dag_id = '{SEARCH_DAG}'
"""
KEYWORD_FETCH_STATUS_SQL = f"""
WITH checked AS (
  SELECT run_id, keyword, count(*) AS listings, count(*) FILTER (WHERE reason IS NULL) AS valid
  FROM ({_DUCK_BELONGING}) GROUP BY run_id, keyword)
SELECT i.run_id, i.pos, i.keyword, CAST(coalesce(c.listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(c.valid, 0) AS BIGINT) AS valid,
       CASE WHEN coalesce(c.valid, 0) >= 1 THEN 'published'
            WHEN coalesce(c.listings, 0) >= 1 THEN 'rejected' ELSE 'missing' END AS status
FROM ({SEARCH_RUN_ITEMS_SQL}) i LEFT JOIN checked c USING (run_id, keyword)
"""
LISTINGS_TO_LAKE_SQL = f"""
SELECT listing_id, pos,
       keyword || '_' || strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS filename,
       CAST(SCORE AS FLOAT) AS SCORE, SUBREDDIT,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS ETL_DATE, TITLE, TEXT,
       SUBREDDIT_TYPE, TRY_CAST(SUBREDDIT_SUBSCRIBER_COUNT AS INTEGER) AS SUBREDDIT_SUBSCRIBER_COUNT,
       URL, CAST(TRY_CAST(trunc(TS) AS BIGINT) AS VARCHAR) AS TS, CAST(VOTE_RATIO AS FLOAT) AS VOTE_RATIO,
       keyword AS TOPIC, USER_NAME, CAST(WLS AS FLOAT) AS WLS
FROM ({POST_PROJECT_ROWS_SQL}) p
WHERE EXISTS (SELECT 1 FROM ({SEARCH_RUN_ITEMS_SQL}) i
              WHERE i.run_id = p.run_id AND i.keyword = p.keyword)
"""


def quarantine_report(listings: DataFrame) -> DataFrame:
    """Rejected listings per UTC fetch day and reason, for watching the fetcher's health."""
    checked = with_guard(parse_listings(listings))
    rejected = checked.select(utc_text("fetched_at", "yyyy-MM-dd").alias("day"), "reason",
                              F.col("valid"))
    return (rejected.groupBy("day", "reason")
            .agg(F.count(F.when(~F.col("valid"), 1)).alias("listings"))
            .filter(F.col("listings") > 0))


# Expected-result SQL (DuckDB) of the quarantine report.
QUARANTINE_REPORT_SQL = f"""
SELECT strftime(timezone('UTC', fetched_at), '%Y-%m-%d') AS day, reason, count(*) AS listings
FROM ({DUCK_LISTINGS_SQL}) WHERE reason IS NOT NULL GROUP BY ALL
"""
