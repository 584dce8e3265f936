"""Plan shape: pushdown, pruning, partial aggregation and top-k strategies."""

from __future__ import annotations

import re

from postwave import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_author_filter_is_pushed_to_the_scan(spark, odd):
    text = plan(jobs.known_authors(spark, odd))
    assert "PushedFilters: [IsNotNull(USER_NAME)]" in text


def test_topic_count_reads_one_column(spark, odd):
    text = plan(jobs.posts_per_topic(spark, odd))
    assert "ReadSchema: struct<TOPIC:string>" in text
    assert text.count("HashAggregate") >= 2


def test_top_authors_uses_take_ordered(spark, odd):
    assert "TakeOrderedAndProject" in plan(jobs.top_authors(spark, odd))


def test_keyword_newest_limits_groups_before_the_shuffle(spark, odd):
    text = plan(jobs.keyword_newest(spark, odd))
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_refresh_scans_the_lake_once(spark, odd):
    from postwave.plans.refresh import summary_groups
    text = plan(summary_groups(jobs.lake_scan(spark, odd)))
    assert text.count("FileScan parquet") == 2
    assert "Expand" in text


def test_hot_topic_and_author_stay_exact(spark):
    # Made-up lake: one topic and one author hold a third of all rows.
    from pyspark.sql import functions as F

    from postwave.operators import stats
    from postwave.schemas import LAKE_NAMES, LAKE_SCHEMA
    n = 3000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("t"), (F.col("id") % 50).cast("string"))).alias("TOPIC"),
        F.when(F.col("id") % 3 == 0, F.lit("bot")).otherwise(
            F.concat(F.lit("u"), (F.col("id") % 97).cast("string"))).alias("USER_NAME"),
        F.concat(F.lit("https://example.org/"), (F.col("id") % 700).cast("string")).alias("URL"),
        F.lit("2024-11-01 10:00:00").alias("ETL_DATE"),
        (F.col("id") % 7).cast("float").alias("SCORE"))
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in LAKE_SCHEMA
            if f.name not in base.columns]
    lake = base.select(*base.columns, *fill).select(*LAKE_NAMES).repartition(8)
    topics = {r.topic: r["count"] for r in stats.posts_per_topic(lake).collect()}
    assert topics["hot"] == n // 3 and sum(topics.values()) == n
    authors = {r.USER_NAME: r["count"] for r in stats.posts_per_author(lake).collect()}
    assert authors["bot"] == n // 3
    distinct = {r.topic: r.posts for r in stats.distinct_posts_per_topic(lake).collect()}
    assert distinct["hot"] == len({i % 700 for i in range(0, n, 3)})
    # Distinct URLs are shuffled on (topic, URL), so the hot topic spreads over tasks.
    text = plan(stats.distinct_posts_per_topic(lake))
    assert re.search(r"hashpartitioning\(TOPIC#\d+, URL#\d+", text)


def exchanges(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan(df)))


def test_request_log_shuffles_no_row_per_request_and_post(spark, odd):
    assert not [e for e in exchanges(jobs.search_request_log(spark, odd)) if "request_id" in e and "url" in e]


def test_search_shuffles_no_row_per_request_and_post(spark, odd):
    assert not [e for e in exchanges(jobs.post_search(spark, odd)) if "request_id" in e and "url" in e]


def test_stored_index_is_read_without_a_shuffle(spark, odd):
    assert exchanges(jobs.search_index_load(spark, odd)) == []


def test_trending_terms_shuffle_no_row_per_post_and_term(spark, odd):
    assert not [e for e in exchanges(jobs.trending_terms(spark, odd)) if "URL" in e and "term" in e]


def test_search_index_shuffles_posts_once(spark, odd):
    from postwave.operators.search import search_index
    assert exchanges(search_index(jobs.lake(spark, odd))) == ["URL"]
