"""Results kept between runs: the search index, partial sums, daily sketches and author counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from postwave import jobs
from postwave.functions.times import day_bucket
from postwave.operators.activity import active_by_period, daily_sketches
from postwave.operators.messages import message_decode
from postwave.operators.search import post_search, search_index
from postwave.plans import incremental, search_store
from postwave.session import shared_root
from postwave.sources.lake import lake_folders
from postwave.streaming.leaders import count_authors, leading_authors, merge_counts
from postwave.streaming.runner import file_stream
from postwave.streaming.leaders import leading_authors_until_done
from test_search import _lake
from test_streaming import release, rows, schema_of, split_into_files


@pytest.mark.parametrize("name,sql", [
    ("search_index_update", search_store.SEARCH_INDEX_UPDATE_SQL),
    ("incremental_stats_refresh", incremental.INCREMENTAL_STATS_REFRESH_SQL)])
def test_against_sql(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), duck(odd), sql, digits=5)


def test_index_tells_null_titles_from_null_texts(spark):
    # Made-up post: seen once with only a title and once with only a text.
    lake = _lake(spark, [("u1", "apple", None), ("u1", None, "apple")])
    assert [tuple(r) for r in search_index(lake).collect()] == [("apple", "u1", 1)]


def test_search_reads_only_the_buckets_of_its_terms(spark, tmp_path):
    words = [f"word{i}" for i in range(300)]
    lake = _lake(spark, [(f"u{i}", w, f"{w} all") for i, w in enumerate(words)])
    folder = str(tmp_path / "index")
    search_store.store_segment(search_index(lake), folder, 0)
    asked = spark.createDataFrame([("word7",), ("all",), ("unheard",)], "term string")
    wanted = {f"bucket={r[0]}" for r in asked.select(search_store.term_bucket()).collect()}
    # Made-up damage: whatever reads a file of any other bucket fails.
    for at, _, files in os.walk(folder):
        if os.path.basename(at).startswith("bucket=") and os.path.basename(at) not in wanted:
            for name in files:
                with open(os.path.join(at, name), "wb") as file:
                    file.write(b"no parquet")
    request = spark.createDataFrame([(1, "Word7 all", None)], "request_id bigint, query string, k int")
    found = post_search(request, search_store.read_index(spark, folder, asked))
    assert [tuple(r) for r in found.collect()] == [(1, 1, "u7", 3)]
    with pytest.raises(Exception):
        search_store.read_index(spark, folder).collect()


def test_index_update_equals_a_rebuild_and_repeats_change_nothing(spark, tmp_path):
    old = _lake(spark, [("u1", "red red", "x"), ("u2", "green", None)])
    new = _lake(spark, [("u1", "red", "blue"), ("u3", "green", "green")])
    folder = str(tmp_path / "index")
    search_store.store_segment(search_index(old), folder, 0)
    updated = rows(search_store.update_index(spark, new, folder, 1))
    assert updated == rows(spark.createDataFrame(
        [("red", "u1", 2, 2), ("x", "u1", 1, 1), ("blue", "u1", 1, None), ("green", "u2", 1, 1),
         ("green", "u3", 2, None)], "term string, url string, tf bigint, tf_before bigint"))
    assert rows(search_store.read_index(spark, folder)) == rows(search_index(old.union(new)))
    for segment in (1, 2):
        again = search_store.update_index(spark, new, folder, segment)
        assert [r[:3] for r in rows(again)] == [r[:3] for r in updated]


def test_index_update_holds_no_entries_before_it_shuffles_them(spark, tmp_path):
    posts = _lake(spark, [("u1", "apple pear", None)])
    plan = search_store.update_index(spark, posts, str(tmp_path), 1)._jdf.queryExecution()
    merged, *read = plan.executedPlan().toString().split("Exchange")
    assert "HashAggregate" in merged and len(read) == 1 and "Aggregate" not in read[0]


def test_index_is_built_once_for_a_state_of_the_lake(spark, odd):
    posts, paths = jobs.lake(spark, odd), lake_folders(odd)
    first = search_store.lake_index(spark, posts, paths)
    assert search_store.lake_index(spark, posts, paths) == first
    assert first.startswith(shared_root(spark))


def test_second_refresh_reads_only_new_posts(spark, odd, tmp_path):
    posts, root = jobs.lake(spark, odd), str(tmp_path / "refresh")
    newest = jobs.newest_day(posts)
    incremental.refresh(spark, posts.where(~newest), root, 1)
    incremental.refresh(spark, posts.where(newest), root, 2)
    # A refresh that runs again replaces its own rows.
    incremental.refresh(spark, posts.where(newest), root, 2)
    incremental.refresh(spark, posts, f"{root}-full", 1)

    def appended(folder, number):
        return rows(incremental.appended_rows(spark, folder).where(F.col("refresh") == number)
                    .drop("refresh").withColumn("AVG_SCORE", F.round("AVG_SCORE", 6)))
    assert appended(root, 2) == appended(f"{root}-full", 1)


def test_activity_estimates_are_close_to_exact_counts(spark, sf01):
    posts = jobs.lake(spark, sf01)
    got = {(r.date, r.topic): r for r in active_by_period(daily_sketches(posts)).collect()}
    days = (posts.withColumn("date", day_bucket("ETL_DATE").cast("date")).where("date is not null")
            .groupBy("date", "TOPIC").agg(F.collect_set("USER_NAME").alias("authors"),
                                          F.collect_set("URL").alias("posts")).collect())
    by_topic = {}
    for r in days:
        by_topic.setdefault(r.TOPIC, []).append(r)
    assert set(got) == {(r.date, r.TOPIC) for r in days}
    for topic in sorted(by_topic, key=str)[:12]:
        for r in by_topic[topic]:
            for length in (7, 30):
                near = [d for d in by_topic[topic] if 0 <= (r.date - d.date).days < length]
                for name in ("authors", "posts"):
                    exact = len(set().union(*(d[name] for d in near)))
                    estimate = got[r.date, topic][f"{name}_{length}d"]
                    assert abs(estimate - exact) <= 0.15 * exact


def exact_shares(messages):
    counts = messages.where("USER_NAME is not null").groupBy("topic", "USER_NAME").count().collect()
    totals = {}
    for r in counts:
        totals[r.topic] = totals.get(r.topic, 0) + r["count"]
    return {(r.topic, r.USER_NAME): (r["count"], totals[r.topic]) for r in counts}


def check_leaders(found, shares):
    got = {(r.topic, r.USER_NAME): r["count"] for r in found}
    for author, (count, total) in shares.items():
        assert author in got or count < 0.01 * total
        if author in got:
            assert count >= 0.009 * total and abs(got[author] - count) <= 0.001 * total
    assert set(got) <= set(shares)


def test_leading_authors_survive_a_restart(spark, odd, tmp_path):
    src = f"{odd}/topic_records.parquet"
    staged = split_into_files(src, str(tmp_path / "in"), 4)
    stream = file_stream(spark, str(tmp_path / "in"), schema_of(spark, src), "*.parquet", 1)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for part in (staged[:2], [], staged[2:]):
        release(part)
        found = leading_authors_until_done(spark, stream, target, ckpt).collect()
    check_leaders(found, exact_shares(message_decode(spark.read.parquet(src))))


def test_leading_authors_state_stays_small(spark):
    # Made-up messages: 60,000 authors who write once, one who writes late, and one throughout.
    everyone = spark.range(60_000).select(
        F.lit("t").alias("topic"), F.when(F.col("id") % 50 == 0, "often").when(
            (F.col("id") >= 50_000) & (F.col("id") % 12 == 1), "late").otherwise(
            F.concat(F.lit("a"), F.col("id"))).alias("USER_NAME"), "id")
    state = spark.createDataFrame([], "topic string, USER_NAME string, n bigint, missed double")
    for start in range(0, 60_000, 12_000):
        batch = everyone.where(F.col("id").between(start, start + 11_999))
        state = spark.createDataFrame(merge_counts(state, count_authors(batch)).collect(), state.schema)
        assert state.count() < 100
    check_leaders(leading_authors(state).collect(), exact_shares(everyone))
