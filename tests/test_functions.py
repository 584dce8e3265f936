"""Scalar functions on hand-written rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import plain
from postwave.functions import variants as V
from postwave.functions.text import ascii_lower, terms, text_clean
from postwave.functions.times import day_bucket, epoch_text, utc_text


@pytest.mark.parametrize("text,cleaned", [
    ("see /r/cars", "see /cars"),
    ("a\r\nb", "a\r b"),
    ("//rr", "/r"),
    ("https://rss.example.org/r/x", "https:/ss.example.org/x"),
    ("/R", "/R"),
    ("/\nr", "/ r"),
    ("", ""),
    (None, None),
])
def test_text_clean(spark, text, cleaned):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(text_clean("s")).first()[0] == cleaned


def test_text_clean_drops_returns_if_asked(spark):
    df = spark.createDataFrame([("a\r\nb/\rr",)], "s string")
    assert df.select(text_clean("s", drop_returns=True)).first()[0] == "a b"


def test_text_clean_laws(spark):
    texts = ["x/r\n/r/r", "//r//r\n\n", "no match", "/r" * 5, "ünï/r\ncödé 🔥/r"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for (t,), (c,) in zip([(t,) for t in texts], df.select(text_clean("s")).collect()):
        assert "\n" not in c
        assert c == plain.clean(t)
        assert (len(t) - len(c)) % 2 == 0


LOAD_TIMES = [
    "2024-10-22 08:00:00", "2024-10-21 23:59:59", "2024-11-02T01:30:00.000+03:00",
    "2024-11-02T22:30:00-03:00", "2024-10-14T14:54:06Z", "2024-11-28", "  2024-11-28 01:02  ",
    "2024-02-30 10:00:00", "2024-10-10 24:00:00", "0000-00-00 00:00:00", "N/A", "", "yesterday",
    "2024-10-10T10:10:10.123456", "2024-10-10 10:10:10+25:00", "2024-13-01", None,
    "2024-1-010 10:10:10", "2024-10-10 1:10:100", "2024/10/10 10:10:10", "2024-10-10 10:10:60",
    "+024-10-10 10:10:10", "2024-10-10 10:10:1Z", " 2024-10-10 10:10:1",
    "2024-10-10 10:10   ", "2024-10-10         ", "2024-10-10 10:10Z  ", "2024-10-10 10:10.12",
]


def test_day_bucket_matches_plain_rules(spark):
    df = spark.createDataFrame([(t,) for t in LOAD_TIMES], "e string")
    got = [r[0] for r in df.select(day_bucket("e")).collect()]
    assert got == [plain.day_of(t) for t in LOAD_TIMES]
    assert got[2] == "2024-11-01"
    assert got[3] == "2024-11-03"


def test_day_bucket_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-11-02T01:30:00.000+03:00",), ("2024-11-02 00:30:00",)],
                               "e string")
    before = [r[0] for r in df.select(day_bucket("e")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [r[0] for r in df.select(day_bucket("e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == ["2024-11-01", "2024-11-02"]


def test_utc_text_and_epoch_text(spark):
    df = spark.createDataFrame([(1729555200.0,), (1.7295552e9,), (-1.5,), (None,)], "t double")
    got = [r[0] for r in df.select(epoch_text("t")).collect()]
    assert got == ["1729555200", "1729555200", "-1", None]
    ts = spark.sql("SELECT TIMESTAMP '2024-12-09 00:00:00' AS t")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        text = ts.select(utc_text("t", "yyyy-MM-dd HH:mm:ss")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2024-12-09 00:00:00"


def test_ascii_lower_and_terms(spark):
    df = spark.createDataFrame([("R/HomeLab İx", "Ünïcödé_x, 42nd; a-b 🔥")], "a string, b string")
    row = df.select(ascii_lower("a"), terms("b")).first()
    assert row[0] == "r/homelab İx"
    assert row[1] == plain.terms_of("Ünïcödé_x, 42nd; a-b 🔥")


JSON_VALUES = ['12', '"12"', '" -1.5e3 "', '"12a"', 'true', 'null', '1.5', '12.0', '"inf"',
               '{"x": 1}', '[1]', '"NaN"', '9223372036854775808', '" 7 "', '"1.0"']


def test_variant_reads_match_json_rules(spark):
    import json
    df = spark.createDataFrame([(v,) for v in JSON_VALUES], "j string").withColumn(
        "v", F.expr("parse_json(j)"))
    rows = df.select(F.expr(V.as_double("v")), F.expr(V.as_bigint("v")),
                     F.expr(V.as_string("v")), F.expr(V.as_boolean("v")),
                     F.expr(V.is_numeric_like("v"))).collect()
    for text, (d, b, s, t, numeric) in zip(JSON_VALUES, rows):
        x = json.loads(text)
        assert d == plain.to_double(x), text
        assert b == plain.to_bigint(x), text
        assert s == plain.to_string(x), text
        assert t == plain.to_bool(x), text
        assert numeric == (plain.to_double(x) is not None), text


def test_json_with_anything_after_the_value_is_not_json(spark):
    # Texts made up for the test.
    cases = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a": 1} trailing': False,
             '{"a": 1} {"b": 2}': False, '{"a": 1}, 2': False, "null x": False, "null": True,
             '{"a": 1, "a": 2}': True, "": False, '1, "~end~"': False}
    df = V.with_parsed_json(spark.createDataFrame(list(cases.items()), "body string, ok boolean"),
                          "body", "parsed")
    assert df.where("(parsed is not null) != ok").count() == 0


def test_large_times_and_clock_changes_keep_their_value(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            utc_text(F.timestamp_seconds(F.lit(1730615400)), "yyyy-MM-dd HH:mm").alias("t"),
            epoch_text(F.lit(1e20)).alias("large"), epoch_text(F.lit(-2.7)).alias("cut")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2024-11-03 06:30", "100000000000000000000", "-2")
