"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads its tables from ``data_dir`` (``<data_dir>/<table>.parquet``),
runs on Spark and returns its result as a DataFrame.  Jobs that write tables,
topic folders or streams write into a fresh folder under the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.times import day_bucket as bucket
from postwave.operators import activity, communities, documents, fetches
from postwave.operators import keyword_review as review
from postwave.operators import listings as listing_ops
from postwave.operators import messages as message_ops
from postwave.operators import newest, recovery, search, stats, trends
from postwave.plans import (incremental, ingest, landing, refresh, search_store, staging, strict,
                            tables, takedown)
from postwave.schemas import LAKE_NAMES, TOPIC_TABLE
from postwave.session import fresh_folder, reliable_checkpoint
from postwave.sources import listings as listing_src
from postwave.sources.lake import LAKE_FOLDERS, lake_conform_report, lake_folders, rebuild_by_day
from postwave.sources.lake import lake_scan as scan_lake
from postwave.sources.tables import read_table, table_path
from postwave.streaming.ingest import listing_ingest_until_done
from postwave.streaming.lake import posts_per_day_until_done
from postwave.streaming.leaders import leading_authors_until_done
from postwave.streaming.runner import file_stream
from postwave.streaming.topics import (first_sightings_until_done, land_topics_until_done,
                                       landed_rows, topic_counts_until_done)

# Load time stamped on posts landed from topics by the batch and stream loaders.
LOAD_TIME = dt.datetime(2024, 12, 9, 0, 0, 0, tzinfo=dt.timezone.utc)


def lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake: both lake folders read with their own types and conformed."""
    return scan_lake(spark, lake_folders(data_dir))


def newest_day(posts: DataFrame) -> F.Column:
    """Whether a row was loaded on the latest load day of ``posts``; false without a load day."""
    latest = posts.agg(F.max(bucket("ETL_DATE"))).first()[0]
    return F.coalesce(bucket("ETL_DATE") == latest, F.lit(False))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake row, conformed to the 14 declared lake columns."""
    return lake(spark, data_dir)


def lake_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder and column, what conforming to the declared types loses."""
    return lake_conform_report(spark, {n: table_path(data_dir, n) for n in LAKE_FOLDERS})


def known_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows that have an author."""
    return stats.known_authors(lake(spark, data_dir))


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct load-time string with its UTC day."""
    return (lake(spark, data_dir).select("ETL_DATE").distinct()
            .select(F.col("ETL_DATE").alias("etl_date"), bucket("ETL_DATE").alias("day")))


def posts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per known author, highest count first."""
    return stats.posts_per_author(lake(spark, data_dir))


def posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC load day, with unparseable load times as the null day."""
    return stats.posts_per_day(lake(spark, data_dir))


def posts_per_day_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load day and author, null day and null author kept as groups."""
    return stats.posts_per_day_author(lake(spark, data_dir))


def posts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact topic."""
    return stats.posts_per_topic(lake(spark, data_dir))


def avg_score_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null score per topic."""
    return stats.avg_score_per_topic(lake(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most prolific known authors, ties broken by name."""
    return stats.top_authors(lake(spark, data_dir))


def distinct_posts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs and all sightings per topic."""
    return stats.distinct_posts_per_topic(lake(spark, data_dir))


def approx_distinct_posts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct URLs per topic."""
    return stats.approx_distinct_posts_per_topic(lake(spark, data_dir))


def approx_distinct_authors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct authors per load day."""
    return stats.approx_distinct_authors_per_day(lake(spark, data_dir))


def approx_active_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of each topic's authors and posts in the week and month up to each load day."""
    folder = fresh_folder(spark, "daily-sketches")
    activity.daily_sketches(lake(spark, data_dir)).write.parquet(folder)
    return activity.active_by_period(spark.read.parquet(folder))


def sighting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (TOPIC, URL, USER_NAME, TS) with its number of sightings."""
    return stats.sighting_dedup(lake(spark, data_dir))


def lake_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical lake rows, with their number of copies."""
    return stats.lake_exact_repeats(lake(spark, data_dir))


def load_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per topic and days between a post's creation and its load."""
    return stats.load_delay_report(lake(spark, data_dir))


def community_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities ranked by subscribers on each load day, with their growth."""
    return stats.community_growth(lake(spark, data_dir))


def lake_rebuild_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake without exact repeats, stored by load day; the new folder read back."""
    return rebuild_by_day(spark, lake(spark, data_dir), fresh_folder(spark, "lake-by-day"))


def lake_takedown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake rewritten without posts that their authors have deleted; the new folder read back."""
    return takedown.rewrite_without_deleted(spark, lake(spark, data_dir),
                                            fresh_folder(spark, "lake-takedown"))


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of communities that share authors, with their similarity."""
    return communities.community_overlap(lake(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms of each topic and load day that grew most against the week before."""
    return trends.trending_terms(lake(spark, data_dir))


def load_time_literal() -> F.Column:
    return F.lit(LOAD_TIME).cast("timestamp")


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dag_runs")


def keyword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per keyword item of every run."""
    return listing_src.keyword_list(_runs(spark, data_dir))


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved response: whether it has the listing shape, and its post count."""
    return listing_src.listing_scan(_listings(spark, data_dir))


def listing_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved response: valid, or the reason it is rejected."""
    return listing_ops.listing_guard(_listings(spark, data_dir))


def listing_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per child of every listing with a children array."""
    return listing_ops.listing_explode(_listings(spark, data_dir))


def post_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-field message of every post of every valid listing."""
    return listing_ops.post_project(_listings(spark, data_dir))


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title and text of every listed post."""
    return listing_ops.text_clean_rows(_listings(spark, data_dir))


def numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and vote ratio of every listed post as doubles."""
    return listing_ops.numeric_cast_rows(_listings(spark, data_dir))


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every projected post as a topic record with a JSON message."""
    return listing_ops.message_encode(_listings(spark, data_dir))


def keyword_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest matching posts per configured keyword."""
    return newest.keyword_newest(_listings(spark, data_dir), _runs(spark, data_dir))


def keyword_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community: whether a keyword follows it, its posts, and posts elsewhere naming it."""
    return review.keyword_review(_listings(spark, data_dir), _runs(spark, data_dir))


def quarantine_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good posts of rejected listings that no valid listing holds."""
    return recovery.quarantine_recover(_listings(spark, data_dir))


def fetch_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: posts that are new since the keyword's last one, and probable gaps."""
    return fetches.fetch_gap_report(_listings(spark, data_dir))


def post_score_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's score in every listing that holds it, with its growth since the last one."""
    return fetches.post_score_growth(_listings(spark, data_dir))


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly ingest into a fresh folder and return the published records."""
    out = ingest.hourly_ingest(spark, _listings(spark, data_dir), _runs(spark, data_dir),
                               fresh_folder(spark, "hourly-ingest"))
    return ingest.read_topic_records(spark, out.records)


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest with every run ending at its first bad listing; where and why each ended."""
    return strict.strict_ingest(spark, _listings(spark, data_dir), _runs(spark, data_dir),
                                fresh_folder(spark, "strict-ingest"))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published per topic by the hourly ingest."""
    return ingest.publish_report(hourly_ingest(spark, data_dir))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search run: items, listings, valid, rejected and records."""
    return ingest.ingest_run_report(_listings(spark, data_dir), _runs(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected listings per fetch day and reason."""
    return ingest.quarantine_report(_listings(spark, data_dir))


def keyword_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword item of each search run: listings, valid ones and a status."""
    return ingest.keyword_fetch_status(_listings(spark, data_dir), _runs(spark, data_dir))


def listings_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid belonging listings as lake Parquet and return the folder read back."""
    folder = ingest.land_listings(spark, _listings(spark, data_dir), _runs(spark, data_dir),
                                  fresh_folder(spark, "listings-to-lake"))
    return spark.read.parquet(folder).select("listing_id", "pos", *LAKE_NAMES)


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable topic records with their 13 typed message fields."""
    return message_ops.message_decode(_topics(spark, data_dir))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot be decoded, with the reason."""
    return message_ops.message_quarantine(_topics(spark, data_dir))


def post_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records as lake rows stamped with topic, load time and batch name."""
    return message_ops.post_enrich(message_decode(spark, data_dir), load_time_literal())


def _index_folder(spark: SparkSession, data_dir: str) -> str:
    return search_store.lake_index(spark, lake(spark, data_dir), lake_folders(data_dir))


def search_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored term table of the lake, built if none fits the lake's files; read back."""
    return search_store.read_index(spark, _index_folder(spark, data_dir), segment=0)


def search_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index of all earlier posts brought up to date with the newest load day's."""
    posts, folder = lake(spark, data_dir), fresh_folder(spark, "search-index-update")
    newest = newest_day(posts)
    search_store.store_segment(search.search_index(posts.where(~newest)), folder, 0)
    return search_store.update_index(spark, posts.where(newest), folder, 1)


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: posts holding it and its total frequency."""
    return search.term_document_frequency(search_index_load(spark, data_dir))


def _asked_index(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    return search_store.read_index(spark, _index_folder(spark, data_dir),
                                   search.asked_terms(requests), segment=0)


def post_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each search request answered with its ranked top-k posts."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.post_search(requests, _asked_index(spark, data_dir, requests))


def search_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched post stored as one current document; the store read back."""
    folder = fresh_folder(spark, "search-documents")
    documents.current_documents(_listings(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def search_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search request: whether it has terms, and its matches before the cut to k."""
    requests = read_table(spark, data_dir, "search_requests")
    return search.search_request_log(requests, _asked_index(spark, data_dir, requests))


def _store(spark: SparkSession, purpose: str) -> refresh.SummaryStore:
    root = fresh_folder(spark, purpose)
    return refresh.SummaryStore(spark, root, "posts_" + root.rsplit("-", 1)[-1][:12])


def daily_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the five summary tables into fresh tables; rows and totals per table."""
    return refresh.daily_stats_refresh(spark, lake(spark, data_dir), _store(spark, "refresh"))


def incremental_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refreshes, the second from the newest load day and stored sums; all rows appended."""
    posts, root = lake(spark, data_dir), fresh_folder(spark, "incremental-refresh")
    newest = newest_day(posts)
    incremental.refresh(spark, posts.where(~newest), root, 1)
    incremental.refresh(spark, posts.where(newest), root, 2)
    return incremental.appended_rows(spark, root)


def summary_tables_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run's five summaries appended to plain summary tables; all their rows read back."""
    root = fresh_folder(spark, "summary-tables")
    groups = reliable_checkpoint(refresh.summary_groups(lake(spark, data_dir)))
    return tables.append_summaries(spark, refresh.split_summaries(groups), root,
                                   "summaries_" + root.rsplit("-", 1)[-1][:12])


def latest_refresh_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two refreshes, then the topic table as written by the latest one only."""
    store = _store(spark, "latest-refresh")
    posts = lake(spark, data_dir)
    refresh.daily_stats_refresh(spark, posts, store)
    refresh.daily_stats_refresh(spark, posts, store)
    return refresh.latest_refresh(store, TOPIC_TABLE)


def _staged(spark: SparkSession, data_dir: str, through: int):
    rows = reliable_checkpoint(staging.daily_rows(lake(spark, data_dir)))
    return staging.stage(spark, rows, fresh_folder(spark, "daily-staging"), through)


def daily_table_branch_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows visible through main, the branch and the tag after each staging step."""
    rows = reliable_checkpoint(staging.daily_rows(lake(spark, data_dir)))
    return staging.staging_report(spark, rows, fresh_folder(spark, "daily-staging"))


def branch_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table read through a branch made at main's head."""
    return _staged(spark, data_dir, 2).read("development")


def branch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows through main and the branch after appending to the branch only."""
    table = _staged(spark, data_dir, 3)
    return (table.read("main").select(F.lit("main").alias("ref"), "date", "count")
            .unionByName(table.read("development")
                         .select(F.lit("development").alias("ref"), "date", "count")))


def branch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table read through the branch after main moved on."""
    return _staged(spark, data_dir, 5).read("development")


def branch_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's refs after the branch is dropped."""
    return _staged(spark, data_dir, 6).refs_frame()


def tag_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's refs after main is tagged."""
    return _staged(spark, data_dir, 4).refs_frame()


def tag_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table read through the tag."""
    return _staged(spark, data_dir, 5).read("1_REPORT")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that have been main's head, in commit order."""
    return _staged(spark, data_dir, 5).history()


def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot on any branch, with parent, operation and summary."""
    return _staged(spark, data_dir, 5).snapshots()


def snapshot_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table read as of snapshots 1, 2 and 3."""
    table = _staged(spark, data_dir, 5)
    frames = [table.read_snapshot(i).select(F.lit(i).cast("bigint").alias("as_of"), "date", "count")
              for i in (1, 2, 3)]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def _table_stream(spark: SparkSession, data_dir: str, name: str):
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    # The pattern matches a table stored as one file as well as a folder of part files.
    return file_stream(spark, f"{table_path(data_dir, name)}*", schema)


def listing_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest as a stream over the saved listings; the published records when it is done."""
    root = fresh_folder(spark, "listing-stream")
    return listing_ingest_until_done(spark, _table_stream(spark, data_dir, "listings"),
                                     _runs(spark, data_dir), f"{root}/out", f"{root}/checkpoint")


def topic_lake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records landed in the lake by a stream; the landed folder read back."""
    root = fresh_folder(spark, "topic-lake-stream")
    return land_topics_until_done(spark, _table_stream(spark, data_dir, "topic_records"),
                                  load_time_literal(), f"{root}/out", f"{root}/checkpoint")


def lake_land_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All decodable topic records landed once as lake Parquet; the folder read back."""
    target = fresh_folder(spark, "lake-land")
    ingest.land_topic_records(_topics(spark, data_dir), load_time_literal(), target)
    return landed_rows(spark, target)


def lake_land_restart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stored per landing batch after a landing that stopped midway and went on.

    The first run ends in the middle of the records' time span, usually within a batch.
    """
    records, target = _topics(spark, data_dir), fresh_folder(spark, "lake-land-restart")
    middle = records.agg(F.timestamp_micros(F.floor(
        (F.unix_micros(F.min("timestamp")) + F.unix_micros(F.max("timestamp"))) / 2))).first()[0]
    if middle is not None:
        landing.land_missing(spark, records, load_time_literal(), target, until=F.lit(middle))
    landing.land_missing(spark, records, load_time_literal(), target)
    return landing.landing_report(records, landing.stored_records(spark, target))


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records per topic, counted by a stream over the records."""
    root = fresh_folder(spark, "topic-counts")
    return topic_counts_until_done(spark, _table_stream(spark, data_dir, "topic_records"),
                                   f"{root}/out", f"{root}/checkpoint")


def stream_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per load day, counted by a stream over both lake folders."""
    root = fresh_folder(spark, "posts-per-day")
    streams = [_table_stream(spark, data_dir, n) for n in LAKE_FOLDERS]
    return posts_per_day_until_done(spark, streams, f"{root}/out", f"{root}/checkpoint")


def stream_sighting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sightings of each post in the topic stream, repeats within six hours dropped."""
    root = fresh_folder(spark, "sighting-dedup")
    return first_sightings_until_done(spark, _table_stream(spark, data_dir, "topic_records"),
                                      f"{root}/out", f"{root}/checkpoint")


def stream_leading_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors of at least a hundredth of a topic's messages, spotted by a stream over them."""
    root = fresh_folder(spark, "leading-authors")
    return leading_authors_until_done(spark, _table_stream(spark, data_dir, "topic_records"),
                                      f"{root}/out", f"{root}/checkpoint")
