"""Staging the daily summary table with a branch and a tag.

The daily post counts are appended to main, a ``development`` branch is
forked from main, appended to, main is tagged as a report, main is appended
again and the branch is dropped.  Every step is a real commit on a
versioned table, and every ref is read back after every step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.numbers import checked_int
from postwave.operators.stats import POSTS_PER_DAY_SQL, posts_per_day
from postwave.plans.versions import MAIN, VersionedTable, VersionError
from postwave.schemas import DAILY_TABLE

BRANCH = "development"
TAG = "1_REPORT"
REFS = (MAIN, BRANCH, TAG)
STEP_TIMES = {
    1: dt.datetime(2024, 12, 9, 1, 0, 0, tzinfo=dt.timezone.utc),
    3: dt.datetime(2024, 12, 9, 1, 1, 0, tzinfo=dt.timezone.utc),
    5: dt.datetime(2024, 12, 9, 1, 2, 0, tzinfo=dt.timezone.utc),
}


def daily_rows(lake: DataFrame) -> DataFrame:
    """Posts per load day typed for the daily table: date DATE, count INT (overflow fails)."""
    return posts_per_day(lake).select(F.col("date").cast("date").alias("date"),
                                      checked_int("count").alias("count"))


def daily_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, DAILY_TABLE.schema, DAILY_TABLE.partition_by).create()


def run_step(table: VersionedTable, step: int, rows: DataFrame) -> None:
    if step == 1:
        table.append(rows, MAIN, STEP_TIMES[1])
    elif step == 2:
        table.create_branch(BRANCH)
    elif step == 3:
        table.append(rows, BRANCH, STEP_TIMES[3])
    elif step == 4:
        table.create_tag(TAG)
    elif step == 5:
        table.append(rows, MAIN, STEP_TIMES[5])
    elif step == 6:
        table.drop_branch(BRANCH)


def stage(spark: SparkSession, rows: DataFrame, root: str, through: int,
          each_step: Callable[[int, VersionedTable], None] | None = None) -> VersionedTable:
    """Run steps 1..through of the staging scenario on a fresh table at ``root``."""
    table = daily_table(spark, root)
    for step in range(1, through + 1):
        run_step(table, step, rows)
        if each_step:
            each_step(step, table)
    return table


def ref_count(table: VersionedTable, ref: str) -> DataFrame:
    """One row: the number of rows read through a ref, or null when it does not exist."""
    try:
        return table.read(ref).agg(F.count(F.lit(1)).alias("rows"))
    except VersionError:
        return table.spark.range(1).select(F.lit(None).cast("bigint").alias("rows"))


def staging_report(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Rows read through each ref after each of the six steps (null when the ref is absent)."""
    counts: list[DataFrame] = []

    def read_refs(step: int, table: VersionedTable) -> None:
        counts.extend(ref_count(table, ref).select(
            F.lit(step).alias("step"), F.lit(ref).alias("ref"), "rows") for ref in REFS)

    stage(spark, rows, root, 6, read_refs)
    return reduce(DataFrame.unionByName, counts)


# Expected-result SQL (DuckDB) of the staging scenario, stated from the daily counts D.
_DAILY_ROWS_SQL = ("SELECT CAST(date AS DATE) AS date, CAST(count AS INTEGER) AS count "
                   f"FROM ({POSTS_PER_DAY_SQL})")
BRANCH_CREATE_SQL = _DAILY_ROWS_SQL
TAG_READ_SQL = _DAILY_ROWS_SQL
BRANCH_READ_SQL = f"{_DAILY_ROWS_SQL} UNION ALL {_DAILY_ROWS_SQL}"
BRANCH_APPEND_SQL = (f"SELECT 'main' AS ref, * FROM ({_DAILY_ROWS_SQL}) UNION ALL "
                     f"SELECT 'development', * FROM ({BRANCH_READ_SQL})")
SNAPSHOT_READ_SQL = (f"SELECT CAST(1 AS BIGINT) AS as_of, * FROM ({_DAILY_ROWS_SQL}) UNION ALL "
                     f"SELECT CAST(2 AS BIGINT), * FROM ({BRANCH_READ_SQL}) UNION ALL "
                     f"SELECT CAST(3 AS BIGINT), * FROM ({BRANCH_READ_SQL})")
# Rows visible per step and ref, as multiples of N (null: the ref does not exist).
DAILY_TABLE_BRANCH_TAG_SQL = f"""
SELECT CAST(v.step AS INTEGER) AS step, v.ref, CAST(v.m * d.n AS BIGINT) AS rows
FROM (VALUES (1, 'main', 1), (1, 'development', NULL), (1, '1_REPORT', NULL),
             (2, 'main', 1), (2, 'development', 1), (2, '1_REPORT', NULL),
             (3, 'main', 1), (3, 'development', 2), (3, '1_REPORT', NULL),
             (4, 'main', 1), (4, 'development', 2), (4, '1_REPORT', 1),
             (5, 'main', 2), (5, 'development', 2), (5, '1_REPORT', 1),
             (6, 'main', 2), (6, 'development', NULL), (6, '1_REPORT', 1)) v(step, ref, m),
     (SELECT count(*) AS n FROM ({_DAILY_ROWS_SQL})) d
"""
TABLE_HISTORY_SQL = """
SELECT CAST(t AS TIMESTAMP) AS made_current_at, CAST(s AS BIGINT) AS snapshot_id,
       CAST(p AS BIGINT) AS parent_id, a AS is_current_ancestor
FROM (VALUES ('2024-12-09 01:00:00', 1, NULL, true), ('2024-12-09 01:02:00', 3, 1, true)) v(t, s, p, a)
"""
TAG_CREATE_SQL = """
SELECT name, kind, CAST(s AS BIGINT) AS snapshot_id
FROM (VALUES ('main', 'branch', 1), ('development', 'branch', 2), ('1_REPORT', 'tag', 1)) v(name, kind, s)
"""
BRANCH_DROP_SQL = """
SELECT name, kind, CAST(s AS BIGINT) AS snapshot_id
FROM (VALUES ('main', 'branch', 3), ('1_REPORT', 'tag', 1)) v(name, kind, s)
"""
