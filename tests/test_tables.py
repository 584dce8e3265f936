"""Plain catalog tables and output shaping operators."""

from __future__ import annotations

import pytest

from postwave import jobs
from postwave.operators import ordering
from postwave.operators.stats import posts_per_day
from postwave.plans import tables
from postwave.schemas import DAILY_TABLE, TOPIC_TABLE
from postwave.session import fresh_folder


def test_append_by_name_and_position(spark, odd):
    lake = jobs.lake_scan(spark, odd)
    tables.create_namespace(spark, "plain_tables_test")
    daily = tables.create_table(spark, "plain_tables_test", DAILY_TABLE,
                                fresh_folder(spark, "plain-daily"))
    days = posts_per_day(lake)
    tables.append_by_name(spark, days.select("count", "date"), daily)
    tables.append_by_position(spark, days.select("date", "count"), daily, DAILY_TABLE.names)
    stored = spark.table(daily)
    assert {f.name: f.dataType.simpleString() for f in stored.schema} == {
        "count": "int", "date": "date"}
    assert stored.count() == 2 * days.count()
    topics = tables.create_table(spark, "plain_tables_test", TOPIC_TABLE,
                                 fresh_folder(spark, "plain-topics"))
    tables.append_by_position(spark, lake.groupBy("TOPIC").count(), topics, TOPIC_TABLE.names)
    assert spark.table(topics).agg({"count": "sum"}).first()[0] == lake.count()


def test_int_overflow_fails_a_plain_append(spark):
    tables.create_namespace(spark, "plain_tables_test")
    name = tables.create_table(spark, "plain_tables_test", TOPIC_TABLE,
                               fresh_folder(spark, "plain-overflow"))
    rows = spark.createDataFrame([("t", 2**40)], "topic string, count bigint")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="int range"):
            tables.append_by_name(spark, rows, name)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_ordering_helpers(spark, odd):
    ranked = ordering.order_desc(jobs.posts_per_topic(spark, odd), "count", "topic")
    rows = ranked.collect()
    assert [r["count"] for r in rows] == sorted((r["count"] for r in rows), reverse=True)
    assert ordering.limit_partitions(ranked, 2).rdd.getNumPartitions() <= 2
    top = ordering.preview(ranked, 5)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in rows[:5]]
