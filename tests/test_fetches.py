"""Gaps between fetches: ties in fetch time, full pages, and days apart."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postwave.operators.fetches import fetch_gap_report, post_score_growth
from postwave.schemas import LISTING_SCHEMA, REQUIRED_CHILD_KEYS


def listing(i, keyword, at, ids, score=1):
    """A made-up listing row that holds posts of the given ids."""
    post = {**dict.fromkeys(REQUIRED_CHILD_KEYS), "title": "t", "selftext": "", "score": score,
            "upvote_ratio": 1}
    body = json.dumps({"data": {"children": [{"data": {**post, "id": x}} for x in ids]}})
    return (i, 1, keyword, at, 200, body)


def test_gaps_and_growth(spark):
    page = [f"p{i}" for i in range(100)]
    made_up = [
        listing(5, "a", "2024-11-01 10:00", page, 3),
        # Fetched at the same time: the ids decide that 6 follows 5.
        listing(6, "a", "2024-11-01 10:00", [f"q{i}" for i in range(100)]),
        listing(7, "a", "2024-11-01 11:00", ["q1", "q1", "new"]),
        listing(8, "a", "2024-11-04 00:00", [f"r{i}" for i in range(99)] + ["r1"]),
        listing(9, "a", "2024-11-05 00:00", []), listing(10, "a", "2024-11-05 01:00", [None, 7]),
        listing(11, "b", "2024-11-05 02:00", page, "8")]
    frame = spark.createDataFrame(
        [r[:3] + (None,) + r[4:] for r in made_up], LISTING_SCHEMA).drop("fetched_at").join(
        spark.createDataFrame([(r[0], r[3]) for r in made_up], "listing_id bigint, at string"),
        "listing_id").withColumn("fetched_at", F.to_timestamp("at")).drop("at")
    got = {r.listing_id: tuple(r)[2:] for r in fetch_gap_report(frame).collect()}
    assert got == {5: (None, 100, 100, False), 6: (5, 100, 100, True), 7: (6, 2, 1, False),
                   8: (7, 99, 99, True), 11: (None, 100, 100, False)}
    grown = {(r.post_id, r.listing_id): (r.SCORE, r.growth, r.hours)
             for r in post_score_growth(frame).collect()}
    assert grown["p3", 11] == (8.0, 5.0, 88.0) and grown["p3", 5] == (3.0, None, None)
    assert grown["q1", 7] == (1.0, 0.0, 1.0)
