"""Listing checks, flattening, encoding and the hourly ingest against plain Python."""

from __future__ import annotations

import json

import pandas as pd
import pytest

import plain
from oracle import duck
from pyspark.sql import functions as F

from postwave import jobs
from postwave.operators import listings as ops
from postwave.schemas import LISTING_SCHEMA
from postwave.plans import strict
from postwave.session import fresh_folder
from postwave.sources import listings as src


def frame(path: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{path}/{name}.parquet")


def _value(v):
    if v is None or (not isinstance(v, (str, bool)) and pd.isna(v)):
        return None
    return v


def test_keyword_list_matches_plain_and_sql(spark, odd):
    runs = frame(odd, "dag_runs")
    got = {(r.run_id, r.pos): r.keyword for r in jobs.keyword_list(spark, odd).collect()}
    assert got == {(r, p): k for r, p, k, _ in plain.keyword_items(runs)}
    sql = duck(odd).execute(src.KEYWORD_LIST_SQL).fetchall()
    assert {(r, p): k for r, p, k in sql} == got


def test_keyword_list_edge_items(spark):
    # Made-up runs: a leading space, a repeat, trailing and empty items, an empty list.
    rows = [(1, "post_search", None, " a,B,a,", "x"), (2, "post_search", None, "", "x"),
            (3, "post_statistics", None, None, None), (4, "post_search", None, ",,", "x"),
            (5, "post_search", None, None, "d1,d2")]
    runs = spark.createDataFrame(rows, "run_id bigint, dag_id string, logical_ts timestamp, "
                                       "conf_names string, default_names string")
    got = {}
    for r in src.keyword_list(runs).collect():
        got.setdefault(r.run_id, []).append((r.pos, r.keyword))
    assert got == {1: [(0, " a"), (1, "B"), (2, "a"), (3, "")], 2: [(0, "")],
                   4: [(0, ""), (1, ""), (2, "")], 5: [(0, "d1"), (1, "d2")]}


# Made-up listing bodies covering every rejection rule and the accepted oddities.
CHILD = {"id": "p1", "created": 1729555200.0, "created_utc": 1729555200.0,
         "title": "see /r/cars\nnow", "selftext": "a\r\nb", "over_18": False,
         "upvote_ratio": 0.5, "score": 3, "url": "https://example.org/p1", "author": None,
         "wls": None, "subreddit": "cars", "subreddit_type": "public",
         "subreddit_subscribers": 10}


def body(*children):
    return json.dumps({"kind": "Listing", "data": {"children": [
        {"kind": "t3", "data": c} for c in children]}})


def without(key):
    return {k: v for k, v in CHILD.items() if k != key}


PAYLOADS = [
    (1, None, "no_response"),
    (2, "null", "null_body"),
    (3, '{"message": "Too Many Requests", "error": 429}', "no_children"),
    (4, "<html><body>upstream unavailable</body></html>", "not_json"),
    (5, body(CHILD)[:40], "not_json"),
    (6, '{"data": {"children": []}}', None),
    (7, body(without("wls")), "bad_child"),
    (8, body({**CHILD, "title": None}), "bad_child"),
    (9, body({**CHILD, "score": None}), "bad_child"),
    (10, body({**CHILD, "score": "12"}), None),
    (11, body({**CHILD, "score": "12x"}), "bad_child"),
    (12, body(CHILD, {**CHILD, "upvote_ratio": True}), "bad_child"),
    (13, '{"data": {"children": [1]}}', "bad_child"),
    (14, '{"data": {"children": {"a": 1}}}', "no_children"),
    (15, body({**CHILD, "title": 5}), "bad_child"),
    (16, body({**CHILD, "author": None, "extra": [1, 2]}), None),
]


@pytest.fixture()
def payloads(spark):
    rows = [(i, 7, f"kw{i}", None, 200, b) for i, b, _ in PAYLOADS]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_guard_reasons_on_hand_written_payloads(payloads):
    got = {r.listing_id: (r.valid, r.reason) for r in ops.listing_guard(payloads).collect()}
    for i, b, reason in PAYLOADS:
        assert got[i] == (reason is None, reason), i
        assert plain.guard_reason(b) == reason, i


def test_project_and_numeric_cast_on_hand_written_payloads(payloads):
    rows = {r.listing_id: r for r in ops.post_project(payloads).collect()}
    assert set(rows) == {10, 16}
    assert rows[10].SCORE == 12.0 and rows[10].TITLE == "see /cars now"
    assert rows[10].TEXT == "a\r b" and rows[10].USER_NAME is None and rows[10].WLS is None
    casts = {(r.listing_id, r.pos): (r.SCORE, r.VOTE_RATIO)
             for r in ops.numeric_cast_rows(payloads).collect()}
    assert casts[(11, 0)] == (None, 0.5)
    assert casts[(12, 1)] == (3.0, None)


@pytest.mark.parametrize("where", ["odd", "sf01"])
def test_guard_scan_explode_match_plain(spark, request, where):
    path = request.getfixturevalue(where)
    lst = frame(path, "listings")
    guard = {r.listing_id: r.reason for r in jobs.listing_guard(spark, path).collect()}
    assert guard == {r.listing_id: plain.guard_reason(r.body) for r in lst.itertuples()}
    scan = {r.listing_id: (r.parsed, r.child_count) for r in jobs.listing_scan(spark, path).collect()}
    want = {}
    for r in lst.itertuples():
        ch = plain.children(r.body)
        want[r.listing_id] = (ch is not None, None if ch is None else len(ch))
    assert scan == want
    exploded = jobs.listing_explode(spark, path).groupBy("listing_id").count().collect()
    assert {r.listing_id: r["count"] for r in exploded} == {
        k: v[1] for k, v in want.items() if v[0] and v[1] > 0}


def test_post_project_and_encode_round_trip(spark, odd):
    lst = frame(odd, "listings")
    want = {}
    for r in lst.itertuples():
        if plain.guard_reason(r.body) is None:
            for i, c in enumerate(plain.children(r.body)):
                want[(r.listing_id, i)] = plain.project(c["data"])
    got = {(r.listing_id, r.pos): {k: _value(r[k]) for k in plain.MESSAGE}
           for r in jobs.post_project(spark, odd).collect()}
    assert got == want
    encoded = jobs.message_encode(spark, odd).collect()
    assert len(encoded) == len(want)
    for r in encoded:
        assert r.key == "data"
        decoded = json.loads(r.value)
        assert list(decoded) == plain.MESSAGE
        assert plain.decode_value(r.value)[0] == want[(r.listing_id, r.pos)]


def test_text_clean_rows_match_plain(spark, odd):
    lst = frame(odd, "listings")
    want = {}
    for r in lst.itertuples():
        for i, c in enumerate(plain.children(r.body) or []):
            d = c.get("data") if isinstance(c, dict) else None
            d = d if isinstance(d, dict) else {}
            want[(r.listing_id, i)] = (plain.clean(d.get("title")), plain.clean(d.get("selftext")))
    got = {(r.listing_id, r.pos): (r.TITLE, r.TEXT) for r in jobs.text_clean(spark, odd).collect()}
    assert got == want


def test_hourly_ingest_matches_plain(spark, odd):
    want = plain.ingest_records(frame(odd, "listings"), frame(odd, "dag_runs"))
    got = jobs.hourly_ingest(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        topic, message = want[(r.listing_id, r.pos)]
        assert r.topic == topic and r.key == "data"
        assert plain.decode_value(r.value)[0] == message
    report = {r.topic: r.published for r in jobs.publish_report(spark, odd).collect()}
    expected = {}
    for topic, _ in want.values():
        expected[topic] = expected.get(topic, 0) + 1
    assert report == expected


def test_run_report_and_fetch_status_laws(spark, odd):
    runs = frame(odd, "dag_runs")
    report = jobs.ingest_run_report(spark, odd).collect()
    assert len(report) == int((runs.dag_id == "post_search").sum())
    assert all(r.valid_listings + r.rejected_listings == r.listings for r in report)
    want = plain.ingest_records(frame(odd, "listings"), runs)
    assert sum(r.records for r in report) == len(want)
    items = {(r, p) for r, p, _, dag in plain.keyword_items(runs) if dag == "post_search"}
    status = jobs.keyword_fetch_status(spark, odd).collect()
    assert {(r.run_id, r.pos) for r in status} == items
    for r in status:
        assert r.status == ("published" if r.valid else "rejected" if r.listings else "missing")


def test_listings_to_lake(spark, odd):
    lake = jobs.listings_to_lake(spark, odd)
    want = plain.ingest_records(frame(odd, "listings"), frame(odd, "dag_runs"))
    rows = lake.collect()
    assert len(rows) == len(want)
    fetched = {r.listing_id: r.fetched_at for r in frame(odd, "listings").itertuples()}
    for r in rows:
        topic, m = want[(r.listing_id, r.pos)]
        day = pd.Timestamp(fetched[r.listing_id]).tz_convert("UTC")
        assert r.TOPIC == topic and r.filename == f"{topic}_{day:%Y-%m-%d}"
        assert r.ETL_DATE == f"{day:%Y-%m-%d %H:%M:%S}"
        assert r.TS == (None if m["TS"] is None else str(int(m["TS"])))
        assert r.TITLE == m["TITLE"] and r.USER_NAME == m["USER_NAME"]


def test_keyword_newest_matches_brute_force(spark, odd):
    lst, runs = frame(odd, "listings"), frame(odd, "dag_runs")
    search = runs[runs.dag_id == "post_search"].sort_values(["logical_ts", "run_id"]).iloc[-1]
    keywords = sorted(set(plain.split_items(search.default_names)))
    posts = {}
    for r in lst.itertuples():
        if plain.guard_reason(r.body) is None:
            for c in plain.children(r.body):
                d = c["data"]
                pid = plain.to_string(d.get("id"))
                key = (r.fetched_at, r.listing_id)
                if pid not in posts or posts[pid][0] < key:
                    cu = float(d["created_utc"]) if plain.is_number(d["created_utc"]) else None
                    posts[pid] = (key, cu, plain.to_string(d["url"]),
                                  plain.to_string(d["subreddit"]), d["title"], d["selftext"])
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = set()
    for k in keywords:
        fk = k.translate(fold)
        hits = [(pid, cu, url, sub) for pid, (_, cu, url, sub, ti, st) in posts.items()
                if (sub or "\0").translate(fold) == fk or "r/" + fk in ti.translate(fold)
                or "r/" + fk in st.translate(fold)]
        hits.sort(key=lambda x: (x[1] is None, -(x[1] or 0), x[2] is None, x[2] or "",
                                 x[0] is None, x[0] or ""))
        want |= {(k, i + 1, *h) for i, h in enumerate(hits[:100])}
    got = {(r.keyword, r.rank, r.post_id, r.created_utc, r.url, r.subreddit)
           for r in jobs.keyword_newest(spark, odd).collect()}
    assert got == want


def test_keyword_newest_mentions_are_found_anywhere(spark):
    # Made-up posts: a mention glued to other text, an upper-case mention, and a near miss.
    posts = [("a", "xxR/BIKESyy", ""), ("b", "", "see r/bikes"), ("c", "r/bike", ""),
             ("d", "rr//bikes", "")]
    children = [{"kind": "t3", "data": {**CHILD, "id": pid, "title": t, "selftext": s,
                                        "subreddit": "other", "created_utc": 100.0 + i}}
                for i, (pid, t, s) in enumerate(posts)]
    listing = json.dumps({"data": {"children": children}})
    lst = spark.createDataFrame([(1, 1, "bikes", None, 200, listing)], LISTING_SCHEMA)
    runs = spark.createDataFrame([(1, "post_search", None, None, "bikes,Bikes")],
                                 "run_id bigint, dag_id string, logical_ts timestamp, "
                                 "conf_names string, default_names string")
    from postwave.operators.newest import keyword_newest
    got = sorted((r.keyword, r.rank, r.post_id) for r in keyword_newest(lst, runs).collect())
    assert got == [("Bikes", 1, "b"), ("Bikes", 2, "a"), ("bikes", 1, "b"), ("bikes", 2, "a")]


def test_ingest_belonging_rules(spark, tmp_path):
    # Made-up runs and listings: a repeated item, a case variant, a listing of
    # another run, a statistics run and an empty item.
    runs = spark.createDataFrame(
        [(1, "post_search", None, "cars,cars, Bikes,", "x"),
         (2, "post_statistics", None, None, None),
         (3, "post_search", None, None, "tea")],
        "run_id bigint, dag_id string, logical_ts timestamp, conf_names string, "
        "default_names string")
    listings = spark.createDataFrame([
        (10, 1, "cars", None, 200, body(CHILD, CHILD)),
        (11, 1, "Cars", None, 200, body(CHILD)),
        (12, 1, " Bikes", None, 200, body(CHILD)),
        (13, 1, "", None, 200, body(CHILD)),
        (14, 2, "cars", None, 200, body(CHILD)),
        (15, 1, "tea", None, 200, body(CHILD)),
        (16, 3, "tea", None, 200, "null"),
        (17, 1, "cars", None, 200, body(CHILD)),
    ], LISTING_SCHEMA)
    from postwave.plans import ingest
    out = ingest.hourly_ingest(spark, listings, runs, str(tmp_path / "ingest"))
    records = ingest.read_topic_records(spark, out.records).collect()
    assert sorted((r.listing_id, r.pos, r.topic) for r in records) == [
        (10, 0, "cars"), (10, 1, "cars"), (12, 0, " Bikes"), (13, 0, ""), (17, 0, "cars")]
    quarantined = ingest.read_quarantine(spark, out.quarantine).collect()
    assert [(r.listing_id, r.reason) for r in quarantined] == [(16, "null_body")]
    report = {r.topic: r.published for r in ingest.publish_report(
        ingest.read_topic_records(spark, out.records)).collect()}
    assert report == {"cars": 3, " Bikes": 1, "": 1}
    runs_report = {r.run_id: tuple(r)[1:] for r in ingest.ingest_run_report(listings, runs).collect()}
    assert runs_report == {1: (4, 4, 4, 0, 5), 3: (1, 1, 0, 1, 0)}
    status = sorted(tuple(r) for r in ingest.keyword_fetch_status(listings, runs).collect())
    assert status == [(1, 0, "cars", 2, 2, "published"), (1, 1, "cars", 2, 2, "published"),
                      (1, 2, " Bikes", 1, 1, "published"), (1, 3, "", 1, 1, "published"),
                      (3, 0, "tea", 1, 0, "rejected")]


def test_quarantine_report_counts_reasons(payloads):
    from postwave.plans.ingest import quarantine_report
    got = {(r.day, r.reason): r.listings for r in quarantine_report(payloads).collect()}
    want = {}
    for _, _, reason in PAYLOADS:
        if reason:
            want[(None, reason)] = want.get((None, reason), 0) + 1
    assert got == want


def test_strict_run_raises_and_keeps_what_it_published(spark):
    # Made-up run: its first keyword has a listing without posts, its second a null body.
    listings = spark.createDataFrame(
        [(1, 5, "b", "null"), (2, 5, "a", '{"data": {"children": []}}')],
        "listing_id bigint, run_id bigint, keyword string, body string").withColumn(
        "fetched_at", F.current_timestamp())
    runs = spark.createDataFrame(
        [(5, "post_search", "a,b", None)],
        "run_id bigint, dag_id string, conf_names string, default_names string")
    report = strict.strict_ingest(spark, listings, runs, fresh_folder(spark, "test-strict"))
    assert [tuple(r) for r in report.collect()] == [(5, "stopped", 1, "null_body", 1, 0)]
    with pytest.raises(strict.BadListing, match="listing 1: null_body"):
        strict.strict_run(spark, listings, runs, 5, fresh_folder(spark, "test-strict"))
    strict.strict_run(spark, listings.where("keyword = 'a'"), runs, 5,
                      fresh_folder(spark, "test-strict"))
