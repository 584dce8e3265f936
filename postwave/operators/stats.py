"""Summaries of the lake: posts per author, day, day and author, and topic.

All are single-level aggregations.  Spark plans each as a partial (map-side)
aggregation followed by a final one, so a hot key such as one topic holding a
tenth of all rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.times import LOAD_TIME_PATTERN, day_bucket
from postwave.operators.ordering import order_desc
from postwave.sources.lake import LAKE_SCAN_SQL

# Relative standard error asked of the distinct-count sketches.
APPROX_RSD = 0.02


def known_authors(lake: DataFrame) -> DataFrame:
    """Rows that have an author; '' and '[deleted]' are authors."""
    return lake.filter(F.col("USER_NAME").isNotNull())


def with_day(lake: DataFrame, source: str = "ETL_DATE", name: str = "date") -> DataFrame:
    return lake.withColumn(name, day_bucket(source))


def posts_per_author(lake: DataFrame) -> DataFrame:
    """Rows per non-null author, highest count first."""
    return order_desc(known_authors(lake).groupBy("USER_NAME").count(), "count")


def count_by_day(lake: DataFrame, *keys: str) -> DataFrame:
    """Rows per load day (and ``keys``), combined inside each task before the shuffle."""
    return lake.groupBy(day_bucket("ETL_DATE").alias("date"), *keys).count()


def posts_per_day(lake: DataFrame) -> DataFrame:
    """Rows per load day (UTC, from ETL_DATE); unparseable times form the null day."""
    return count_by_day(lake)


def posts_per_day_author(lake: DataFrame) -> DataFrame:
    """Rows per load day and author; null day and null author are groups of their own."""
    return count_by_day(lake, "USER_NAME")


def posts_per_topic(lake: DataFrame) -> DataFrame:
    """Rows per exact topic; the output column is spelled 'topic'."""
    return lake.groupBy(F.col("TOPIC").alias("topic")).count()


def avg_score_per_topic(lake: DataFrame) -> DataFrame:
    """Unrounded mean of the non-null scores of each topic."""
    return lake.groupBy(F.col("TOPIC").alias("topic")).agg(
        F.avg("SCORE").alias("AVG_SCORE"))


def top_authors(lake: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most prolific known authors, ties broken by name in code-point order."""
    order = [F.desc("count"), F.asc("USER_NAME")]
    top = known_authors(lake).groupBy("USER_NAME").count().orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "USER_NAME", "count")


def distinct_posts_per_topic(lake: DataFrame) -> DataFrame:
    """Distinct non-null URLs and all rows, per topic."""
    return lake.groupBy(F.col("TOPIC").alias("topic")).agg(
        F.count_distinct("URL").alias("posts"), F.count(F.lit(1)).alias("sightings"))


def approx_distinct_posts_per_topic(lake: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per topic, for lakes too big to count exactly."""
    return lake.groupBy(F.col("TOPIC").alias("topic")).agg(
        F.approx_count_distinct("URL", rsd).cast("double").alias("posts_estimate"))


# log2 of the HLL sketch size: 2^12 buckets give a relative standard error of about 1.6%.
HLL_LG_K = 12


def approx_distinct_authors_per_day(lake: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of distinct non-null authors per load day.

    Each task builds one sketch per day, so no author list is ever gathered in one place.
    """
    per_day = lake.groupBy(day_bucket("ETL_DATE").alias("date")).agg(
        F.hll_sketch_agg("USER_NAME", lg_k).alias("sketch"))
    return per_day.select("date", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
                          .cast("double").alias("authors_estimate"))


def sighting_dedup(lake: DataFrame) -> DataFrame:
    """One row per (TOPIC, URL, USER_NAME, TS) as stored, with its number of sightings."""
    return lake.groupBy("TOPIC", "URL", "USER_NAME", "TS").agg(
        F.count(F.lit(1)).alias("sightings"))


def lake_exact_repeats(lake: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all columns (null equals null), with their size."""
    return (lake.groupBy(*lake.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def _duckdb_day(e: str) -> str:
    """DuckDB expression for the UTC load day of text ``e`` (expected-result SQL only)."""
    t = f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"
    p = "'" + LOAD_TIME_PATTERN + "'"

    def g(i: int) -> str:
        return f"regexp_extract({t}, {p}, {i})"

    local = (f"{g(1)} || ' ' || CASE WHEN {g(2)} = '' THEN '00:00' ELSE {g(2)} END"
             f" || CASE WHEN {g(3)} = '' THEN ':00' ELSE {g(3)} END")
    off = (f"CASE WHEN {g(5)} = '' THEN 0 WHEN CAST({g(6)} AS INTEGER) <= 23 AND "
           f"CAST({g(7)} AS INTEGER) <= 59 THEN (CASE WHEN {g(5)} = '-' THEN -1 ELSE 1 END) * "
           f"(CAST({g(6)} AS INTEGER) * 3600 + CAST({g(7)} AS INTEGER) * 60) END")
    secs = f"(epoch(try_strptime({local}, '%Y-%m-%d %H:%M:%S')) - {off})"
    return (f"CASE WHEN regexp_full_match({t}, {p}) THEN strftime(DATE '1970-01-01' + "
            f"CAST(floor({secs} / 86400) AS INTEGER), '%Y-%m-%d') END")


DUCKDB_DAY = _duckdb_day("ETL_DATE")

# Expected-result SQL (DuckDB) of the lake summaries.
LAKE_SCAN_ROWS_SQL = LAKE_SCAN_SQL
KNOWN_AUTHORS_SQL = f"SELECT * FROM ({LAKE_SCAN_SQL}) WHERE USER_NAME IS NOT NULL"
DAY_BUCKET_SQL = (f"SELECT DISTINCT ETL_DATE AS etl_date, {DUCKDB_DAY} AS day "
                  f"FROM ({LAKE_SCAN_SQL})")
POSTS_PER_AUTHOR_SQL = (f"SELECT USER_NAME, count(*) AS count FROM ({LAKE_SCAN_SQL}) "
                        f"WHERE USER_NAME IS NOT NULL GROUP BY USER_NAME")
POSTS_PER_DAY_SQL = (f"SELECT {DUCKDB_DAY} AS date, count(*) AS count "
                     f"FROM ({LAKE_SCAN_SQL}) GROUP BY 1")
POSTS_PER_DAY_AUTHOR_SQL = (f"SELECT {DUCKDB_DAY} AS date, USER_NAME, count(*) AS count "
                            f"FROM ({LAKE_SCAN_SQL}) GROUP BY 1, 2")
POSTS_PER_TOPIC_SQL = f"SELECT TOPIC AS topic, count(*) AS count FROM ({LAKE_SCAN_SQL}) GROUP BY 1"
AVG_SCORE_PER_TOPIC_SQL = (f"SELECT TOPIC AS topic, avg(CAST(SCORE AS DOUBLE)) AS AVG_SCORE "
                           f"FROM ({LAKE_SCAN_SQL}) GROUP BY 1")
TOP_AUTHORS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY count DESC, USER_NAME) AS INTEGER) AS rank, "
                   f"USER_NAME, count FROM ({POSTS_PER_AUTHOR_SQL}) "
                   f"ORDER BY count DESC, USER_NAME LIMIT 20")
DISTINCT_POSTS_PER_TOPIC_SQL = (f"SELECT TOPIC AS topic, count(DISTINCT URL) AS posts, "
                                f"count(*) AS sightings FROM ({LAKE_SCAN_SQL}) GROUP BY 1")
SIGHTING_DEDUP_SQL = (f"SELECT TOPIC, URL, USER_NAME, TS, count(*) AS sightings "
                      f"FROM ({LAKE_SCAN_SQL}) GROUP BY ALL")
LAKE_EXACT_REPEATS_SQL = (f"SELECT *, count(*) AS copies FROM ({LAKE_SCAN_SQL}) "
                          f"GROUP BY ALL HAVING count(*) >= 2")


def post_day(ts_text: str = "TS") -> F.Column:
    """UTC creation day (DATE) of a post from its epoch-seconds text; null when not a number."""
    secs = F.col(ts_text).try_cast("double")
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).try_cast("int"))


def load_delay_report(lake: DataFrame) -> DataFrame:
    """Rows per topic and load delay: whole days from a post's creation to its load day.

    The delay is null when the creation time or the load time is missing or
    not a time.
    """
    delay = F.datediff(day_bucket("ETL_DATE").cast("date"), post_day("TS"))
    return (lake.groupBy(F.col("TOPIC").alias("topic"), delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("rows")))


# Expected-result SQL (DuckDB) of the load delay report.
LOAD_DELAY_REPORT_SQL = f"""
SELECT TOPIC AS topic,
       CAST(date_diff('day', DATE '1970-01-01' + CAST(floor(TRY_CAST(TS AS DOUBLE) / 86400) AS INTEGER),
                      CAST({DUCKDB_DAY} AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS rows
FROM ({LAKE_SCAN_SQL}) GROUP BY ALL
"""


def community_growth(lake: DataFrame) -> DataFrame:
    """Subscribers of each community on each load day, growth since it was last seen, and rank.

    The largest count of a day stands for it.  Equal counts share a rank; a community's first
    day has no growth.
    """
    size = F.col("SUBREDDIT_SUBSCRIBER_COUNT")
    daily = (lake.where(F.col("SUBREDDIT").isNotNull() & size.isNotNull())
             .groupBy(day_bucket("ETL_DATE").cast("date").alias("date"), "SUBREDDIT")
             .agg(F.max(size).alias("subscribers")).where("date is not null"))
    before = F.lag("subscribers").over(Window.partitionBy("SUBREDDIT").orderBy("date"))
    return daily.select(
        "date", "SUBREDDIT", "subscribers",
        (F.col("subscribers").cast("bigint") - before).alias("growth"),
        F.rank().over(Window.partitionBy("date").orderBy(F.desc("subscribers"))).alias("rank"))


# Expected-result SQL (DuckDB) of the community growth and of the lake rebuilt by day.
COMMUNITY_GROWTH_SQL = f"""
WITH daily AS (
  SELECT CAST({_duckdb_day('ETL_DATE')} AS DATE) AS date, SUBREDDIT,
         max(SUBREDDIT_SUBSCRIBER_COUNT) AS subscribers
  FROM ({LAKE_SCAN_SQL}) WHERE SUBREDDIT IS NOT NULL AND SUBREDDIT_SUBSCRIBER_COUNT IS NOT NULL
  GROUP BY ALL)
SELECT date, SUBREDDIT, subscribers,
       CAST(subscribers AS BIGINT)
         - lag(subscribers) OVER (PARTITION BY SUBREDDIT ORDER BY date) AS growth,
       CAST(rank() OVER (PARTITION BY date ORDER BY subscribers DESC) AS INTEGER) AS rank
FROM daily WHERE date IS NOT NULL
"""
LAKE_BY_DAY_SQL = f"""
SELECT DISTINCT *, CAST({_duckdb_day('ETL_DATE')} AS DATE) AS date FROM ({LAKE_SCAN_SQL})
"""
