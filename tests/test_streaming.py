"""Streaming jobs equal their batch results and survive a restart on the same checkpoint."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postwave import jobs
from postwave.operators.messages import message_decode
from postwave.operators.stats import posts_per_day
from postwave.sources.lake import lake_scan
from postwave.streaming.ingest import listing_ingest_until_done, quarantined_listings
from postwave.streaming.lake import posts_per_day_until_done
from postwave.streaming.runner import file_stream
from postwave.streaming.topics import (first_sightings_until_done, land_topics_until_done,
                                       topic_counts_until_done)


def split_into_files(src: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, kept aside until released."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet.staged")
        pq.write_table(table.slice(i * step, step), path)
        staged.append(path)
    return staged


def release(paths: list[str]) -> None:
    for p in paths:
        os.rename(p, p[: -len(".staged")])


def schema_of(spark, path):
    return spark.read.parquet(path).schema


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_listing_stream_restart_equals_batch(spark, odd, tmp_path):
    src = f"{odd}/listings.parquet"
    staged = split_into_files(src, str(tmp_path / "in"), 5)
    runs = spark.read.parquet(f"{odd}/dag_runs.parquet")
    stream = file_stream(spark, str(tmp_path / "in"), schema_of(spark, src),
                         "*.parquet", max_files_per_trigger=1)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    release(staged[:2])
    first = listing_ingest_until_done(spark, stream, runs, target, ckpt).count()
    release(staged[2:])
    again = listing_ingest_until_done(spark, stream, runs, target, ckpt)
    batch = jobs.hourly_ingest(spark, odd)
    assert first <= again.count() == batch.count()
    assert rows(again) == rows(batch)
    assert again.select("listing_id", "pos").distinct().count() == again.count()
    quarantine = quarantined_listings(spark, target)
    assert quarantine.count() == jobs.ingest_run_report(spark, odd).agg(
        F.sum("rejected_listings")).first()[0]


def test_listing_stream_writes_few_files(spark, odd, tmp_path):
    release(split_into_files(f"{odd}/listings.parquet", str(tmp_path / "in"), 12))
    stream = file_stream(spark, str(tmp_path / "in"), schema_of(spark, f"{odd}/listings.parquet"))
    runs, out = spark.read.parquet(f"{odd}/dag_runs.parquet"), tmp_path / "out"
    listing_ingest_until_done(spark, stream, runs, str(out), str(tmp_path / "checkpoint"))
    topics = list((out / "kind=records").iterdir())
    assert topics and all(len(list(t.rglob("*.parquet"))) == 1 for t in topics)


def test_topic_landing_restart_equals_batch(spark, odd, tmp_path):
    src = f"{odd}/topic_records.parquet"
    staged = split_into_files(src, str(tmp_path / "in"), 4)
    stream = file_stream(spark, str(tmp_path / "in"), schema_of(spark, src), "*.parquet", 1)
    load = jobs.load_time_literal()
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    release(staged[:1])
    land_topics_until_done(spark, stream, load, target, ckpt)
    release(staged[1:])
    landed = land_topics_until_done(spark, stream, load, target, ckpt)
    batch = jobs.post_enrich(spark, odd)
    assert rows(landed) == rows(batch)
    files = [f for _, _, fs in os.walk(f"{target}/kind=lake") for f in fs if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)


def test_running_counts_survive_restart(spark, odd, tmp_path):
    src = f"{odd}/topic_records.parquet"
    staged = split_into_files(src, str(tmp_path / "in"), 3)
    stream = file_stream(spark, str(tmp_path / "in"), schema_of(spark, src), "*.parquet", 1)
    target, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    release(staged[:1])
    topic_counts_until_done(spark, stream, target, ckpt)
    release(staged[1:])
    counts = topic_counts_until_done(spark, stream, target, ckpt)
    batch = message_decode(spark.read.parquet(src)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("count"))
    assert rows(counts) == rows(batch)


def test_stream_posts_per_day_equals_batch(spark, odd, tmp_path):
    streams, paths = [], []
    for name in ("lake_posts", "lake_posts_legacy"):
        src = f"{odd}/{name}.parquet"
        folder = str(tmp_path / name)
        release(split_into_files(src, folder, 3))
        streams.append(file_stream(spark, folder, schema_of(spark, src), "*.parquet", 1))
        paths.append(src)
    got = posts_per_day_until_done(spark, streams, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert rows(got) == rows(posts_per_day(lake_scan(spark, paths)))


def made_up_sightings(path: str) -> None:
    """Made-up topic records of one post seen in four sessions, one late, and of another post."""
    msg = '{"TS": 1, "URL": "u1", "USER_NAME": "a"}'
    other = '{"TS": 2, "URL": "u2", "USER_NAME": "b"}'
    times = ["2024-11-03 13:00", "2024-11-01 07:00", "2024-11-01 11:59", "2024-11-01 17:58",
             "2024-11-01 07:00", "2024-11-01 06:30", "2024-11-01 23:58", "2024-11-02 11:00"]
    frame = pd.DataFrame({
        "topic": "t", "partition": 0, "offset": range(8), "key": "data",
        "value": [msg, msg, msg, msg, other, msg, msg, msg],
        "timestamp": [pd.Timestamp(t, tz="UTC") for t in times]}).astype({"partition": "int32"})
    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), path, coerce_timestamps="us")


def test_first_sightings_do_not_depend_on_batches(spark, tmp_path):
    src = str(tmp_path / "all.parquet")
    made_up_sightings(src)
    found = []
    for parts in (1, 3, 8):
        folder = str(tmp_path / f"in{parts}")
        release(split_into_files(src, folder, parts))
        stream = file_stream(spark, folder, schema_of(spark, src), "*.parquet", 1)
        found.append(rows(first_sightings_until_done(
            spark, stream, str(tmp_path / f"out{parts}"), str(tmp_path / f"ck{parts}"))
            .select("offset", "sightings")))
    # The session from 06:30 goes on until 17:58; exactly six hours later a new one begins.
    assert found[0] == found[1] == found[2] == [(0, 1), (4, 1), (5, 4), (6, 1), (7, 1)]


def test_no_kept_sighting_follows_another_within_six_hours(spark, odd, tmp_path):
    src = f"{odd}/topic_records.parquet"
    release(split_into_files(src, str(tmp_path / "in"), 5))
    stream = file_stream(spark, str(tmp_path / "in"), schema_of(spark, src), "*.parquet", 1)
    kept = first_sightings_until_done(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    seen = {}
    for r in message_decode(spark.read.parquet(src)).collect():
        seen.setdefault((r.topic, r.URL, r.USER_NAME, r.TS), []).append(r.timestamp)
    want = {}
    for post, times in seen.items():
        times.sort()
        starts = [t for t, last in zip(times, [None, *times])
                  if last is None or (t - last).total_seconds() >= 6 * 3600]
        want[post] = starts
    got = {}
    for r in kept.orderBy("timestamp").collect():
        got.setdefault((r.topic, r.URL, r.USER_NAME, r.TS), []).append(r.timestamp)
    assert got == want
