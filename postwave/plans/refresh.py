"""The daily statistics refresh: one lake scan, five summaries, five appends.

The five summaries are computed by one grouping-sets aggregation over a
single scan of the lake (partial aggregation in every task, one shuffle),
and the small aggregated result is checkpointed to the shared folder so the
five appends read it instead of rescanning the lake.  Each summary table is
a versioned table registered in the session catalog; each refresh is one
snapshot on main, so earlier refreshes stay readable and the latest refresh
can be read alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.numbers import checked_int
from postwave.functions.times import day_bucket
from postwave.operators.stats import (POSTS_PER_AUTHOR_SQL, POSTS_PER_DAY_AUTHOR_SQL,
                                      POSTS_PER_DAY_SQL, POSTS_PER_TOPIC_SQL)
from postwave.plans.versions import MAIN, EventLog, VersionedTable
from postwave.schemas import (AUTHOR_TABLE, AVG_SCORE_TABLE, DAILY_TABLE, DAY_AUTHOR_TABLE,
                              SUMMARY_TABLES, TOPIC_TABLE, SummaryTable)
from postwave.session import reliable_checkpoint
from postwave.sources.tables import literal_frame

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("total", T.LongType())])

# grouping_id() of each grouping set over (USER_NAME, day, TOPIC): a bit
# is set for every column the set leaves out.
GID_AUTHOR, GID_DAY, GID_DAY_AUTHOR, GID_TOPIC = 0b011, 0b101, 0b001, 0b110


def summary_groups(lake: DataFrame) -> DataFrame:
    """All five summaries in one aggregation over one scan, tagged with their grouping set.

    Load times are mapped to their day first, so the result has a row per day and author.
    """
    slim = lake.select("USER_NAME", day_bucket("ETL_DATE").alias("day"), "TOPIC", "SCORE")
    return (slim.groupingSets([["USER_NAME"], ["day"], ["day", "USER_NAME"], ["TOPIC"]],
                              "USER_NAME", "day", "TOPIC")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("SCORE").alias("avg_score"),
                 F.grouping_id().alias("gid")))


def split_summaries(groups: DataFrame) -> dict[str, DataFrame]:
    """The five summary tables' rows, typed as declared (an int overflow fails)."""
    def part(gid: int) -> DataFrame:
        return groups.filter(F.col("gid") == gid)

    count = checked_int("n").alias("count")
    midnight = F.to_timestamp(F.concat(F.col("day"), F.lit(" 00:00:00+00:00")),
                              "yyyy-MM-dd HH:mm:ssXXX")
    return {
        AUTHOR_TABLE.name: part(GID_AUTHOR).filter(F.col("USER_NAME").isNotNull())
        .select("USER_NAME", count),
        DAILY_TABLE.name: part(GID_DAY).select(F.col("day").cast("date").alias("date"),
                                                       count),
        DAY_AUTHOR_TABLE.name: part(GID_DAY_AUTHOR).select(
            midnight.alias("date"), "USER_NAME", count),
        TOPIC_TABLE.name: part(GID_TOPIC).select(F.col("TOPIC").alias("topic"), count),
        AVG_SCORE_TABLE.name: part(GID_TOPIC).select(F.col("TOPIC").alias("topic"),
                                                     F.col("avg_score").alias("AVG_SCORE")),
    }


class SummaryStore:
    """The namespace of summary tables, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        # One event log for the namespace: a refresh commits all tables at once.
        self.log = EventLog(spark, f"{self.root}/_log")
        self._tables: dict[str, VersionedTable] = {}

    def table(self, spec: SummaryTable) -> VersionedTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = VersionedTable(
                self.spark, f"{self.root}/{spec.name}", spec.schema, spec.partition_by,
                self.log, spec.name)
        return self._tables[spec.name]

    def create(self) -> None:
        """Create the namespace and the five tables if absent."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")
        self.log.create()
        for spec in SUMMARY_TABLES:
            table = self.table(spec)
            parts = ["snapshot_id"] + ([spec.partition_by] if spec.partition_by else [])
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{self.namespace}`.`{spec.name}` "
                f"({spec.ddl_columns()}, snapshot_id BIGINT) USING parquet "
                f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{table.main_path}'")

    def register(self, spec: SummaryTable, snapshot_id: int) -> None:
        """Show main's new snapshot in the catalog table; older ones are not looked at."""
        parts = [f"snapshot_id = {snapshot_id}"]
        if spec.partition_by:
            values = self.table(spec).read_snapshot_only(snapshot_id).select(
                F.col(spec.partition_by).cast("string")).distinct().collect()
            parts = [f"{parts[0]}, `{spec.partition_by}` = " + ("null" if v is None else f"'{v}'")
                     for v, in values]
        if parts:
            self.spark.sql(f"ALTER TABLE `{self.namespace}`.`{spec.name}` ADD IF NOT EXISTS "
                           + " ".join(f"PARTITION ({p})" for p in parts))


def daily_stats_refresh(spark: SparkSession, lake: DataFrame, store: SummaryStore,
                        committed_at: dt.datetime | None = None) -> DataFrame:
    """Scan the lake once, append the five summaries, and report rows and totals per table."""
    store.create()
    groups = reliable_checkpoint(summary_groups(lake))
    summaries = split_summaries(groups)
    report, events = [], []
    for spec in SUMMARY_TABLES:
        wanted = {"total": F.sum(spec.total_column)} if spec.total_column else {}
        event, metrics = store.table(spec).write_snapshot(summaries[spec.name], MAIN,
                                                          committed_at, wanted)
        events.append(event)
        report.append((spec.name, event.added_records, metrics.get("total")))
    # One commit publishes the five snapshots together.
    store.log.commit(events)
    for spec, event in zip(SUMMARY_TABLES, events):
        store.register(spec, event.snapshot_id)
    return literal_frame(spark, report, REPORT_SCHEMA)


def latest_refresh(store: SummaryStore, spec: SummaryTable) -> DataFrame:
    """Rows written by the latest refresh of a summary table only."""
    table = store.table(spec)
    head = table.resolve(MAIN)
    if head is None:
        return table.read()
    return table.read_snapshot_only(head)


# Expected-result SQL (DuckDB): what one refresh into empty tables appends.
DAILY_STATS_REFRESH_SQL = f"""
SELECT 'most_write_user_withpartitions' AS table_name,
       (SELECT count(*) FROM ({POSTS_PER_AUTHOR_SQL})) AS rows,
       (SELECT CAST(sum(count) AS BIGINT) FROM ({POSTS_PER_AUTHOR_SQL})) AS total
UNION ALL SELECT 'daily_message_withpartitions', (SELECT count(*) FROM ({POSTS_PER_DAY_SQL})),
       (SELECT CAST(sum(count) AS BIGINT) FROM ({POSTS_PER_DAY_SQL}))
UNION ALL SELECT 'most_subscriber_per_day_withpartitions',
       (SELECT count(*) FROM ({POSTS_PER_DAY_AUTHOR_SQL})),
       (SELECT CAST(sum(count) AS BIGINT) FROM ({POSTS_PER_DAY_AUTHOR_SQL}))
UNION ALL SELECT 'topic_count', (SELECT count(*) FROM ({POSTS_PER_TOPIC_SQL})),
       (SELECT CAST(sum(count) AS BIGINT) FROM ({POSTS_PER_TOPIC_SQL}))
UNION ALL SELECT 'avg_score_per_topic', (SELECT count(*) FROM ({POSTS_PER_TOPIC_SQL})),
       CAST(NULL AS BIGINT)
"""
# Expected-result SQL (DuckDB): the topic table as written by the latest refresh alone.
LATEST_REFRESH_READ_SQL = (f"SELECT topic, CAST(count AS INTEGER) AS count "
                           f"FROM ({POSTS_PER_TOPIC_SQL})")
