"""Summary refreshes that read only newly loaded posts.

A refresh stores sums and counts of the posts it reads: per load day and author, and per topic.
The five summaries of the whole lake follow from what all refreshes stored, so a refresh never
goes back to posts that an earlier one covered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.times import day_bucket
from postwave.operators.stats import (AVG_SCORE_PER_TOPIC_SQL, DUCKDB_DAY, POSTS_PER_AUTHOR_SQL,
                                      POSTS_PER_DAY_AUTHOR_SQL, POSTS_PER_DAY_SQL,
                                      POSTS_PER_TOPIC_SQL)
from postwave.plans.refresh import GID_DAY_AUTHOR, GID_TOPIC, split_summaries
from postwave.schemas import DAILY_TABLE, SUMMARY_TABLES
from postwave.sources.lake import LAKE_SCAN_SQL

SUMS_SCHEMA = ("USER_NAME string, day string, TOPIC string, n bigint, score_sum double, "
               "scores bigint, gid bigint, refresh int")
APPENDED_SCHEMA = T.StructType([
    T.StructField("refresh", T.IntegerType()), T.StructField("table_name", T.StringType()),
    T.StructField("date", T.TimestampType()), T.StructField("USER_NAME", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("count", T.IntegerType()),
    T.StructField("AVG_SCORE", T.DoubleType())])


def partial_sums(posts: DataFrame) -> DataFrame:
    """Rows per load day and author, and rows and scores per topic, from one scan."""
    slim = posts.select("USER_NAME", day_bucket("ETL_DATE").alias("day"), "TOPIC",
                        F.col("SCORE").cast("double").alias("SCORE"))
    return (slim.groupingSets([["day", "USER_NAME"], ["TOPIC"]], "USER_NAME", "day", "TOPIC")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("SCORE").alias("score_sum"),
                 F.count("SCORE").alias("scores"), F.grouping_id().alias("gid")))


def summaries_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The five summary tables' rows over everything that ``sums`` covers."""
    authors = (sums.where(F.col("gid") == GID_DAY_AUTHOR)
               .groupingSets([["USER_NAME"], ["day"], ["day", "USER_NAME"]], "USER_NAME", "day")
               # With the topic as the last column left out, the ids are those of a full refresh.
               .agg(F.sum("n").alias("n"), (F.grouping_id() * 2 + 1).alias("gid")))
    topics = (sums.where(F.col("gid") == GID_TOPIC).groupBy("TOPIC")
              .agg(F.sum("n").alias("n"),
                   F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_score"))
              .withColumn("gid", F.lit(GID_TOPIC)))
    return split_summaries(authors.unionByName(topics, allowMissingColumns=True))


def _as_appended(name: str, rows: DataFrame) -> DataFrame:
    if name == DAILY_TABLE.name:
        rows = rows.withColumn("date", F.timestamp_seconds(F.unix_date("date") * F.lit(86400)))
    return rows.select(F.lit(name).alias("table_name"), *[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in APPENDED_SCHEMA.fields[2:]])


def _store(rows: DataFrame, number: int, folder: str, *partitions: str) -> None:
    (rows.withColumn("refresh", F.lit(number)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "refresh").parquet(folder))


def refresh(spark: SparkSession, new_posts: DataFrame, root: str, number: int) -> None:
    """Append the five summaries of all posts so far, reading only ``new_posts``.

    ``new_posts`` are those that no earlier refresh was given.  Refreshes are numbered from 1;
    one that is run again replaces what it had stored.
    """
    _store(partial_sums(new_posts), number, f"{root}/sums")
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums").where(F.col("refresh") <= number)
    summaries = summaries_from_sums(sums)
    rows = [_as_appended(s.name, summaries[s.name]) for s in SUMMARY_TABLES]
    _store(reduce(DataFrame.unionByName, rows), number, f"{root}/summaries", "table_name")


def appended_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row that refreshes appended to the summary tables."""
    return spark.read.schema(APPENDED_SCHEMA).parquet(f"{root}/summaries").select(
        *APPENDED_SCHEMA.names)


def _summaries_sql(refresh_number: int, lake_sql: str) -> str:
    """DuckDB: what one refresh appends when it covers the posts of ``lake_sql``."""
    def over(sql: str) -> str:
        return sql.replace(LAKE_SCAN_SQL, lake_sql)

    day = "CAST(date AS TIMESTAMP)"
    parts = [("most_write_user_withpartitions", over(POSTS_PER_AUTHOR_SQL), "NULL", "USER_NAME",
              "NULL", "count", "NULL"),
             ("daily_message_withpartitions", over(POSTS_PER_DAY_SQL), day, "NULL", "NULL",
              "count", "NULL"),
             ("most_subscriber_per_day_withpartitions", over(POSTS_PER_DAY_AUTHOR_SQL), day,
              "USER_NAME", "NULL", "count", "NULL"),
             ("topic_count", over(POSTS_PER_TOPIC_SQL), "NULL", "NULL", "topic", "count", "NULL"),
             ("avg_score_per_topic", over(AVG_SCORE_PER_TOPIC_SQL), "NULL", "NULL", "topic", "NULL",
              "AVG_SCORE")]
    return " UNION ALL ".join(
        f"SELECT {refresh_number} AS refresh, '{name}' AS table_name, CAST({date} AS TIMESTAMP) AS "
        f"date, CAST({user} AS VARCHAR) AS USER_NAME, CAST({topic} AS VARCHAR) AS topic, "
        f"CAST({count} AS INTEGER) AS count, CAST({score} AS DOUBLE) AS AVG_SCORE FROM ({sql})"
        for name, sql, date, user, topic, count, score in parts)


# Expected-result SQL (DuckDB): a refresh before the latest load day, then one over everything.
_EARLIER_SQL = f"""
SELECT * FROM ({LAKE_SCAN_SQL}) WHERE {DUCKDB_DAY} IS NULL
   OR {DUCKDB_DAY} < (SELECT max({DUCKDB_DAY}) FROM ({LAKE_SCAN_SQL}))
"""
INCREMENTAL_STATS_REFRESH_SQL = (
    f"{_summaries_sql(1, _EARLIER_SQL)} UNION ALL {_summaries_sql(2, LAKE_SCAN_SQL)}")
