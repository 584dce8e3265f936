"""Versioned tables: the staging scenario, ref rules, metadata and the daily refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postwave import jobs
from postwave.plans import refresh, staging
from postwave.plans.versions import VersionedTable, VersionError
from postwave.schemas import DAILY_TABLE, SUMMARY_TABLES, TOPIC_TABLE
from postwave.session import fresh_folder, reliable_checkpoint


@pytest.fixture(scope="module")
def daily(spark, odd):
    return reliable_checkpoint(staging.daily_rows(jobs.lake_scan(spark, odd)))


def test_staging_report(spark, daily):
    n = daily.count()
    report = staging.staging_report(spark, daily, fresh_folder(spark, "test-staging"))
    got = {(r.step, r.ref): r.rows for r in report.collect()}
    assert [got[(s, "main")] for s in range(1, 7)] == [n, n, n, n, 2 * n, 2 * n]
    assert [got[(s, "development")] for s in range(1, 7)] == [None, n, 2 * n, 2 * n, 2 * n, None]
    assert [got[(s, "1_REPORT")] for s in range(1, 7)] == [None, None, None, n, n, n]


def test_refs_history_snapshots_and_reads(spark, daily):
    n = daily.count()
    table = staging.stage(spark, daily, fresh_folder(spark, "test-staging"), 5)
    refs = {r.name: (r.kind, r.snapshot_id) for r in table.refs_frame().collect()}
    assert refs == {"main": ("branch", 3), "development": ("branch", 2), "1_REPORT": ("tag", 1)}
    hist = [(r.snapshot_id, r.parent_id, r.is_current_ancestor) for r in table.history().collect()]
    assert hist == [(1, None, True), (3, 1, True)]
    snaps = {r.snapshot_id: r for r in table.snapshots().collect()}
    assert {k: v.parent_id for k, v in snaps.items()} == {1: None, 2: 1, 3: 1}
    assert all(v.summary["added-records"] == str(n) for v in snaps.values())
    assert snaps[1].committed_at == dt.datetime(2024, 12, 9, 1, 0)
    assert [table.read_snapshot(i).count() for i in (1, 2, 3)] == [n, 2 * n, 2 * n]
    only_main = table.read_snapshot(3).exceptAll(table.read_snapshot(1)).exceptAll(
        table.read_snapshot(1))
    assert only_main.count() == 0
    assert sorted(map(tuple, table.read("1_REPORT").collect()), key=repr) == sorted(
        map(tuple, daily.collect()), key=repr)
    with pytest.raises(VersionError):
        table.create_branch("development")
    with pytest.raises(VersionError):
        table.create_tag("1_REPORT")
    with pytest.raises(VersionError):
        table.read("Development")
    with pytest.raises(VersionError):
        table.read_snapshot(99)
    with pytest.raises(VersionError):
        table.drop_branch("nope")
    with pytest.raises(VersionError):
        table.append(daily, "1_REPORT")
    table.drop_branch("development")
    with pytest.raises(VersionError):
        table.read("development")
    assert table.read_snapshot(2).count() == 2 * n


def test_table_reopened_from_its_folder(spark, daily):
    root = fresh_folder(spark, "test-reopen")
    staging.stage(spark, daily, root, 4)
    again = VersionedTable(spark, root, DAILY_TABLE.schema, DAILY_TABLE.partition_by)
    assert again.resolve("1_REPORT") == 1 and again.resolve("development") == 2
    assert again.read("development").count() == 2 * daily.count()


def test_unfinished_appends_and_reused_names(spark, daily):
    n = daily.count()
    table = VersionedTable(spark, fresh_folder(spark, "test-lines"), DAILY_TABLE.schema,
                           DAILY_TABLE.partition_by).create()
    assert table.read().count() == 0
    table.append(daily)
    table.create_branch("trial")
    table.write_snapshot(daily)  # never committed
    table.append(daily, "trial")
    table.append(daily)
    assert table.read().count() == table.read("trial").count() == 2 * n
    table.drop_branch("trial")
    table.create_branch("trial")
    assert table.append(daily, "trial").snapshot_id == 4
    assert table.read("trial").count() == 3 * n and table.read_snapshot(2).count() == 2 * n


def test_refresh_twice_and_latest(spark, odd):
    lake = jobs.lake_scan(spark, odd)
    n = lake.count()
    known = lake.filter(F.col("USER_NAME").isNotNull()).count()
    store = refresh.SummaryStore(spark, fresh_folder(spark, "test-refresh"), "test_refresh_ns")
    first = {r.table_name: (r.rows, r.total) for r in
             refresh.daily_stats_refresh(spark, lake, store).collect()}
    assert first["daily_message_withpartitions"][1] == n
    assert first["most_subscriber_per_day_withpartitions"][1] == n
    assert first["topic_count"][1] == n
    assert first["most_write_user_withpartitions"][1] == known
    assert first["avg_score_per_topic"][1] is None
    refresh.daily_stats_refresh(spark, lake, store)
    for spec in SUMMARY_TABLES:
        assert store.table(spec).read().count() == 2 * first[spec.name][0]
    latest = refresh.latest_refresh(store, TOPIC_TABLE)
    assert latest.agg(F.sum("count")).first()[0] == n
    table = spark.table(f"test_refresh_ns.{TOPIC_TABLE.name}")
    assert table.count() == 2 * first[TOPIC_TABLE.name][0]
    # Rows that only a branch holds never show in the catalog table.
    topics = store.table(TOPIC_TABLE)
    topics.create_branch("trial")
    topics.append(latest, "trial")
    refresh.daily_stats_refresh(spark, lake, store)
    for spec in SUMMARY_TABLES:
        shown = spark.table(f"test_refresh_ns.{spec.name}").select(*spec.names)
        assert shown.count() == 3 * first[spec.name][0]
        assert shown.exceptAll(store.table(spec).read().select(*spec.names)).isEmpty()
    assert topics.read("trial").count() == 3 * first[TOPIC_TABLE.name][0]
    types = {f.name: f.dataType.simpleString() for f in
             store.table(SUMMARY_TABLES[2]).read().schema}
    assert types == {"date": "timestamp", "USER_NAME": "string", "count": "int"}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_beyond_int_fails_the_write(spark, ansi):
    table = VersionedTable(spark, fresh_folder(spark, "test-overflow"), DAILY_TABLE.schema,
                           DAILY_TABLE.partition_by).create()
    rows = spark.createDataFrame([("2024-10-10", 2**40)], "date string, count bigint")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="int range"):
            table.append(rows.select(F.col("date").cast("date"), "count"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert table.resolve("main") is None
