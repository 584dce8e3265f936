"""Words that a topic suddenly talks about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.text import terms
from postwave.functions.times import day_bucket
from postwave.operators.search import DUCK_TERMS
from postwave.operators.stats import DUCKDB_DAY
from postwave.sources.lake import LAKE_SCAN_SQL

DAYS_BEFORE, TERMS_KEPT = 7, 10


def trending_terms(lake: DataFrame, kept: int = TERMS_KEPT) -> DataFrame:
    """Per topic and load day, the terms whose posts grew most against the week before.

    ``trend`` compares the day's posts that hold a term with the daily mean of the seven days
    before, one post added to each.  Ties go by more posts, then by term.  The lake's first
    seven days have no full week before them and are left out.
    """
    dated = lake.where(F.col("URL").isNotNull()).select(
        day_bucket("ETL_DATE").cast("date").alias("date"), F.col("TOPIC").alias("topic"), "URL",
        "TITLE", "TEXT").where("date is not null")
    begin = dated.agg(F.min("date")).first()[0]
    # A post's versions of a day are gathered before they are cut into terms, so that tasks hold
    # texts and counts, but no row per post and term.
    versions = dated.groupBy("date", "topic", "URL").agg(
        F.collect_set(F.struct("TITLE", "TEXT")).alias("versions"))
    held = versions.select("date", "topic", F.explode(F.array_distinct(F.flatten(F.transform(
        "versions", lambda v: F.concat(terms(v["TITLE"]), terms(v["TEXT"])))))).alias("term"))
    daily = held.groupBy("date", "topic", "term").agg(F.count(F.lit(1)).alias("posts"))
    week = (Window.partitionBy("topic", "term").orderBy(F.unix_date("date"))
            .rangeBetween(-DAYS_BEFORE, -1))
    seen = daily.withColumn("before", F.coalesce(F.sum("posts").over(week), F.lit(0)))
    trend = F.lit(DAYS_BEFORE) * (F.col("posts") + 1) / (F.col("before") + DAYS_BEFORE)
    order = Window.partitionBy("date", "topic").orderBy(F.desc("trend"), F.desc("posts"), "term")
    return (seen.where(F.col("date") >= F.date_add(F.lit(begin).cast("date"), DAYS_BEFORE))
            .withColumn("trend", trend).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= kept)
            .select("date", "topic", "rank", "term", "posts", "before", "trend"))


# Expected-result SQL (DuckDB) of the trending terms.
TRENDING_TERMS_SQL = f"""
WITH dated AS (
  SELECT DISTINCT CAST({DUCKDB_DAY} AS DATE) AS date, TOPIC AS topic, URL, TITLE, TEXT
  FROM ({LAKE_SCAN_SQL}) WHERE URL IS NOT NULL AND {DUCKDB_DAY} IS NOT NULL
), held AS (
  SELECT DISTINCT date, topic, URL, lower(unnest(list_concat(
    {DUCK_TERMS.format(c='TITLE')}, {DUCK_TERMS.format(c='TEXT')}))) AS term FROM dated
), daily AS (SELECT date, topic, term, count(*) AS posts FROM held GROUP BY ALL),
seen AS (
  SELECT *, coalesce(CAST(sum(posts) OVER (PARTITION BY topic, term ORDER BY date RANGE BETWEEN
    INTERVAL {DAYS_BEFORE} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS BIGINT), 0) AS before
  FROM daily
), ranked AS (
  SELECT *, {DAYS_BEFORE} * (posts + 1) / (before + {DAYS_BEFORE}) AS trend,
         row_number() OVER (PARTITION BY date, topic ORDER BY trend DESC, posts DESC, term) AS rank
  FROM seen WHERE date >= (SELECT min(date) FROM dated) + {DAYS_BEFORE}
)
SELECT date, topic, CAST(rank AS INTEGER) AS rank, term, posts, before, trend
FROM ranked WHERE rank <= {TERMS_KEPT}
"""
