"""The keyword review on hand-written posts and keyword lists."""

from __future__ import annotations

import json

from postwave.operators.keyword_review import keyword_review
from postwave.schemas import REQUIRED_CHILD_KEYS, SEARCH_DAG



def post(i, community, title, text=""):
    """A made-up post."""
    return {"data": {**dict.fromkeys(REQUIRED_CHILD_KEYS), "id": i, "subreddit": community,
                     "title": title, "selftext": text, "score": 1, "upvote_ratio": 1}}


def frames(spark, pages, runs):
    rows = [(i, at, json.dumps({"data": {"children": page}})) for i, at, page in pages]
    listings = spark.createDataFrame(rows, "listing_id bigint, at string, body string").selectExpr(
        "listing_id", "'k' as keyword", "cast(at as timestamp) as fetched_at", "body")
    made = spark.createDataFrame(
        runs, "run_id bigint, dag_id string, at string, default_names string").selectExpr(
        "run_id", "dag_id", "cast(at as timestamp) as logical_ts", "default_names")
    return listings, made


def test_posts_and_mentions(spark):
    old, new = "2024-11-01 10:00", "2024-11-02 10:00"
    pages = [
        (1, old, [post("a", "Gone", "r/before")]),
        (2, new, [post("a", "Home", "see r/Other, R/other and r/home!"),
                  post("a", "Later", "the second place of one post"),
                  post("b", None, "r/r/Deep /r/x_1/", "your/own xr/no _r/no r/ r/-"),
                  post(None, "NoId", "r/noid"), post("c", "other", "r/öl r/abcé")])]
    runs = [(1, SEARCH_DAG, old, "old"), (2, SEARCH_DAG, new, " Home,home, unused ,,"),
            (3, SEARCH_DAG, "2024-11-03", None), (4, "another", "2024-11-04", "wrong")]
    got = {r.community: tuple(r)[1:] for r in keyword_review(*frames(spark, pages, runs)).collect()}
    assert got == {
        "home": (True, 1, 0), "other": (False, 1, 1), "unused": (True, 0, 0), "r": (False, 0, 1),
        "deep": (False, 0, 1), "x_1": (False, 0, 1), "abc": (False, 0, 1)}


def test_without_posts_or_keywords(spark):
    listings, runs = frames(spark, [(1, "2024-11-01", [post("a", "home", "t")])],
                            [(1, SEARCH_DAG, "2024-11-01", "home")])
    assert [tuple(r) for r in keyword_review(listings.limit(0), runs).collect()] == [
        ("home", True, 0, 0)]
    assert [tuple(r) for r in keyword_review(listings, runs.limit(0)).collect()] == [
        ("home", False, 1, 0)]
