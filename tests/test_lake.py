"""Lake scan and lake summaries against DuckDB SQL, hand-written rows and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from postwave import jobs
from postwave.operators import stats
from postwave.schemas import LAKE_NAMES, LAKE_SCHEMA
from postwave.sources.lake import lake_scan

ORACLE = {
    "lake_scan": stats.LAKE_SCAN_ROWS_SQL,
    "known_authors": stats.KNOWN_AUTHORS_SQL,
    "day_bucket": stats.DAY_BUCKET_SQL,
    "posts_per_author": stats.POSTS_PER_AUTHOR_SQL,
    "posts_per_day": stats.POSTS_PER_DAY_SQL,
    "posts_per_day_author": stats.POSTS_PER_DAY_AUTHOR_SQL,
    "posts_per_topic": stats.POSTS_PER_TOPIC_SQL,
    "avg_score_per_topic": stats.AVG_SCORE_PER_TOPIC_SQL,
    "top_authors": stats.TOP_AUTHORS_SQL,
    "distinct_posts_per_topic": stats.DISTINCT_POSTS_PER_TOPIC_SQL,
    "sighting_dedup": stats.SIGHTING_DEDUP_SQL,
    "lake_exact_repeats": stats.LAKE_EXACT_REPEATS_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_against_sql_on_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), ORACLE[name], digits=4)


@pytest.mark.parametrize("name", ["posts_per_day", "posts_per_author", "avg_score_per_topic"])
def test_against_sql_at_sf001(spark, sf01, name):
    assert_same(getattr(jobs, name)(spark, sf01), duck(sf01), ORACLE[name], digits=4)


def test_lake_scan_schema_and_row_count(spark, odd):
    df = jobs.lake_scan(spark, odd)
    assert df.schema == LAKE_SCHEMA
    con = duck(odd)
    n = con.execute("SELECT (SELECT count(*) FROM lake_posts) + "
                    "(SELECT count(*) FROM lake_posts_legacy)").fetchone()[0]
    assert df.count() == n


def test_summary_laws(spark, odd):
    lake = jobs.lake_scan(spark, odd)
    n = lake.count()
    known = lake.filter(F.col("USER_NAME").isNotNull()).count()

    def total(df):
        return df.agg(F.sum("count")).first()[0]

    assert total(stats.posts_per_day(lake)) == n
    assert total(stats.posts_per_day_author(lake)) == n
    assert total(stats.posts_per_topic(lake)) == n
    assert total(stats.posts_per_author(lake)) == known
    assert stats.sighting_dedup(lake).agg(F.sum("sightings")).first()[0] == n
    by_day = {r.date: r["count"] for r in stats.posts_per_day(lake).collect()}
    summed = (stats.posts_per_day_author(lake).groupBy("date").agg(F.sum("count").alias("c"))
              .collect())
    assert {r.date: r.c for r in summed} == by_day
    dist = stats.distinct_posts_per_topic(lake).collect()
    assert all(r.posts <= r.sightings for r in dist)


def test_posts_per_author_is_ordered(spark, odd):
    counts = [r["count"] for r in jobs.posts_per_author(spark, odd).collect()]
    assert counts == sorted(counts, reverse=True)


def _hand_lake(spark):
    rows = [
        ("ann", "cars", "2024-10-21 23:59:59", 10.0),
        ("ann", "cars", "2024-10-22 00:00:00", None),
        ("bo", "cars", "2024-10-22 08:00:00", -4.0),
        ("bo", "cars", "2024-10-22 08:00:00", -4.0),
        (None, "travel", "2024-10-22 09:00:00", 3.0),
        ("[deleted]", None, None, 0.0),
        ("ann", "news", "junk", None),
    ]
    base = spark.createDataFrame(rows, "USER_NAME string, TOPIC string, ETL_DATE string, "
                                       "SCORE float")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in LAKE_SCHEMA
            if f.name not in base.columns]
    return base.select(*base.columns, *fill).select(*LAKE_NAMES)


def test_hand_written_aggregates(spark):
    lake = _hand_lake(spark)

    def as_map(df, *keys):
        return {tuple(r[c] for c in keys): r["count"] for r in df.collect()}

    assert as_map(stats.posts_per_author(lake), "USER_NAME") == {
        ("ann",): 3, ("bo",): 2, ("[deleted]",): 1}
    assert as_map(stats.posts_per_day(lake), "date") == {
        ("2024-10-21",): 1, ("2024-10-22",): 4, (None,): 2}
    assert as_map(stats.posts_per_day_author(lake), "date", "USER_NAME") == {
        ("2024-10-21", "ann"): 1, ("2024-10-22", "ann"): 1, ("2024-10-22", "bo"): 2,
        ("2024-10-22", None): 1, (None, "ann"): 1, (None, "[deleted]"): 1}
    assert as_map(stats.posts_per_topic(lake), "topic") == {
        ("cars",): 4, ("travel",): 1, ("news",): 1, (None,): 1}
    avg = {r.topic: r.AVG_SCORE for r in stats.avg_score_per_topic(lake).collect()}
    assert avg["cars"] == pytest.approx(2 / 3) and avg["travel"] == 3.0
    assert avg["news"] is None and avg[None] == 0.0


def test_lake_conform_reports_losses(spark, odd):
    rep = {(r.source, r.column_name): r for r in jobs.lake_conform(spark, odd).collect()}
    assert rep[("lake_posts", "SCORE")].file_type == "double"
    assert rep[("lake_posts", "SCORE")].declared_type == "float"
    assert rep[("lake_posts", "NSFW")].declared_type is None
    assert rep[("lake_posts", "NSFW")].lost is None
    assert ("lake_posts_legacy", "TS_UTC") not in rep
    assert rep[("lake_posts_legacy", "SCORE")].file_type == "float"
    for r in rep.values():
        if r.declared_type is not None:
            assert r.lost == r.non_null_in - r.non_null_out >= 0


def test_conform_report_counts_absent_declared_column(spark, tmp_path):
    from postwave.sources.lake import lake_conform_report
    path = str(tmp_path / "folder")
    spark.createDataFrame([("a", 1.0)], "URL string, SCORE double").write.parquet(path)
    rep = {r.column_name: r for r in lake_conform_report(spark, {"one": path}).collect()}
    assert rep["WLS"].file_type is None and rep["WLS"].non_null_in == 0
    assert rep["WLS"].declared_type == "float" and rep["WLS"].lost == 0
    assert len(rep) == 14


def test_conform_nulls_out_of_range_integers(spark):
    from postwave.sources.lake import lake_conform
    df = spark.createDataFrame([(2**40, 1.5, "x"), (7, None, None)],
                               "SUBREDDIT_SUBSCRIBER_COUNT bigint, SCORE double, TS string")
    out = lake_conform(df).collect()
    assert out[0].SUBREDDIT_SUBSCRIBER_COUNT is None and out[1].SUBREDDIT_SUBSCRIBER_COUNT == 7
    assert out[0].SCORE == 1.5 and out[0].TS == "x" and out[0].URL is None


def test_approximate_counts_within_error(spark, odd):
    exact = {r.topic: r.posts for r in jobs.distinct_posts_per_topic(spark, odd).collect()}
    est = {r.topic: r.posts_estimate for r in
           jobs.approx_distinct_posts_per_topic(spark, odd).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.15 * v
    lake = jobs.lake_scan(spark, odd)
    exact_a = {r.date: r.n for r in lake.groupBy(stats.day_bucket("ETL_DATE").alias("date"))
               .agg(F.count_distinct("USER_NAME").alias("n")).collect()}
    est_a = {r.date: r.authors_estimate for r in
             jobs.approx_distinct_authors_per_day(spark, odd).collect()}
    assert set(est_a) == set(exact_a)
    for k, v in exact_a.items():
        assert abs(est_a[k] - v) <= 0.15 * v


def test_exact_repeats_law(spark, odd):
    lake = jobs.lake_scan(spark, odd)
    reps = stats.lake_exact_repeats(lake)
    removed = reps.agg(F.sum("copies")).first()[0] - reps.count()
    assert removed == lake.count() - lake.distinct().count()


@pytest.mark.parametrize("first", ["float", "double"])
def test_files_that_disagree_on_a_type(spark, tmp_path, first):
    folder = str(tmp_path / "lake")
    second = "double" if first == "float" else "float"
    for score, dtype, count in ((1.5, first, "int"), (2.5, second, "bigint")):
        spark.range(1).select(
            F.lit(score).cast(dtype).alias("SCORE"), F.lit("a").alias("USER_NAME"),
            F.lit(7).cast(count).alias("SUBREDDIT_SUBSCRIBER_COUNT")
        ).write.mode("append").parquet(folder)
    got = lake_scan(spark, [folder])
    assert got.columns == LAKE_NAMES
    assert sorted((r.SCORE, r.USER_NAME, r.SUBREDDIT_SUBSCRIBER_COUNT, r.URL)
                  for r in got.collect()) == [(1.5, "a", 7, None), (2.5, "a", 7, None)]


def test_files_that_lack_columns(spark, tmp_path):
    folder = str(tmp_path / "lake")
    for columns in (["URL"], ["URL", "SCORE", "WLS"], ["WLS", "SUBREDDIT_SUBSCRIBER_COUNT"]):
        types = {"SCORE": "float", "WLS": "double", "SUBREDDIT_SUBSCRIBER_COUNT": "int"}
        spark.range(1).select(*[F.lit("3").cast(types.get(c, "string")).alias(c) for c in columns]
                              ).write.mode("append").parquet(folder)
    got = lake_scan(spark, [folder]).agg(
        F.count("URL"), F.count("SCORE"), F.sum("WLS"), F.sum("SUBREDDIT_SUBSCRIBER_COUNT")).first()
    assert tuple(got) == (2, 1, 6.0, 3)
