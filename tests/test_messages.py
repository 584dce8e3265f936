"""Topic message decoding, quarantine, enrichment and batch landing."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import plain
from postwave import jobs
from postwave.operators.messages import message_decode, message_quarantine
from postwave.schemas import LAKE_NAMES, TOPIC_RECORD_SCHEMA


def _value(v):
    if v is None or (not isinstance(v, (str, bool)) and pd.isna(v)):
        return None
    return v


def test_decode_and_quarantine_match_plain(spark, odd):
    records = pd.read_parquet(f"{odd}/topic_records.parquet")
    want_rows, want_bad = {}, {}
    for r in records.itertuples():
        row, reason = plain.decode_value(r.value)
        key = (r.topic, r.partition, r.offset)
        if reason:
            want_bad[key] = reason
        else:
            want_rows[key] = row
    got = {(r.topic, r.partition, r.offset): {k: _value(r[k]) for k in plain.MESSAGE}
           for r in jobs.message_decode(spark, odd).collect()}
    assert got == want_rows
    bad = {(r.topic, r.partition, r.offset): r.reason
           for r in jobs.message_quarantine(spark, odd).collect()}
    assert bad == want_bad
    assert len(got) + len(bad) == len(records)


def test_decode_hand_written_values(spark):
    # Made-up messages: key case, extra keys, typed strings and broken JSON.
    rows = [("t", 0, 0, "data", '{"TS": "12.5", "ts": 1, "WLS": "7", "NSFW": "true", "X": 1}', None),
            ("t", 0, 1, "data", '{"SCORE": 1e2, "WLS": 2.0, "TITLE": 5, "URL": "u\\u00e9"}', None),
            ("t", 0, 2, None, None, None),
            ("t", 0, 3, "data", '{"TS": 1', None),
            ("t", 0, 4, "data", ' [1, 2]', None),
            ("t", 0, 5, "data", ' "text"', None)]
    df = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    got = {r.offset: r for r in message_decode(df).collect()}
    assert set(got) == {0, 1}
    assert got[0].TS == 12.5 and got[0].WLS == 7 and got[0].NSFW is None
    assert got[1].SCORE == 100.0 and got[1].WLS == 2 and got[1].TITLE is None
    assert got[1].URL == "ué"
    bad = {r.offset: r.reason for r in message_quarantine(df).collect()}
    assert bad == {2: "null_value", 3: "not_json", 4: "not_object", 5: "not_object"}


def test_post_enrich_and_landing_agree(spark, odd):
    enriched = jobs.post_enrich(spark, odd)
    assert enriched.columns == ["topic", "partition", "offset"] + LAKE_NAMES
    rows = enriched.collect()
    for r in rows[:200]:
        assert r.TOPIC == r.topic and r.ETL_DATE == "2024-12-09 00:00:00"
        assert r.filename == f"{r.topic}_2024-12-09"
        assert r.TS is None or r.TS.lstrip("-").isdigit()
    landed = jobs.lake_land_batch(spark, odd)
    def types(df):
        return [(f.name, f.dataType) for f in df.schema]

    assert types(landed) == types(enriched)
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("name", ["lake_land_batch", "post_enrich", "topic_lake_stream"])
def test_landed_posts_can_be_written_and_read(spark, tmp_path, name):
    # Made-up messages: one post and one broken record.
    records = spark.createDataFrame([("t", 0, 0, "data", '{"TITLE": "a", "TS": 5}', None),
                                     ("t", 0, 1, "data", '{"TITLE"', None)], TOPIC_RECORD_SCHEMA)
    records = records.withColumn("timestamp", F.lit("2024-12-01 00:00:00").cast("timestamp"))
    records.write.parquet(f"{tmp_path}/topic_records.parquet")
    spark.conf.set("spark.sql.caseSensitive", "false")
    posts = getattr(jobs, name)(spark, str(tmp_path))
    posts.write.parquet(f"{tmp_path}/posts")
    (row,) = spark.read.parquet(f"{tmp_path}/posts").collect()
    assert (row["topic"], row["TOPIC"], row["TITLE"], row["TS"]) == ("t", "t", "a", "5")
