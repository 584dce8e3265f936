"""Declared schemas of the lake, the post message and the summary tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 nullable lake columns in declared order, with declared types.
LAKE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("filename", T.StringType()),
    ("SCORE", T.FloatType()),
    ("SUBREDDIT", T.StringType()),
    ("ETL_DATE", T.StringType()),
    ("TITLE", T.StringType()),
    ("TEXT", T.StringType()),
    ("SUBREDDIT_TYPE", T.StringType()),
    ("SUBREDDIT_SUBSCRIBER_COUNT", T.IntegerType()),
    ("URL", T.StringType()),
    ("TS", T.StringType()),
    ("VOTE_RATIO", T.FloatType()),
    ("TOPIC", T.StringType()),
    ("USER_NAME", T.StringType()),
    ("WLS", T.FloatType()),
]
LAKE_NAMES = [name for name, _ in LAKE_COLUMNS]
LAKE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LAKE_COLUMNS])

# The flat post message published per post, in key order.
MESSAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("TS", T.DoubleType()),
    ("TS_UTC", T.DoubleType()),
    ("TITLE", T.StringType()),
    ("TEXT", T.StringType()),
    ("NSFW", T.BooleanType()),
    ("VOTE_RATIO", T.DoubleType()),
    ("SCORE", T.DoubleType()),
    ("URL", T.StringType()),
    ("USER_NAME", T.StringType()),
    ("WLS", T.LongType()),
    ("SUBREDDIT", T.StringType()),
    ("SUBREDDIT_TYPE", T.StringType()),
    ("SUBREDDIT_SUBSCRIBER_COUNT", T.LongType()),
]
MESSAGE_NAMES = [name for name, _ in MESSAGE_COLUMNS]
MESSAGE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MESSAGE_COLUMNS])

# Listing child fields every post must carry, and the message column each feeds.
CHILD_FIELDS = [
    ("created", "TS"),
    ("created_utc", "TS_UTC"),
    ("title", "TITLE"),
    ("selftext", "TEXT"),
    ("over_18", "NSFW"),
    ("upvote_ratio", "VOTE_RATIO"),
    ("score", "SCORE"),
    ("url", "URL"),
    ("author", "USER_NAME"),
    ("wls", "WLS"),
    ("subreddit", "SUBREDDIT"),
    ("subreddit_type", "SUBREDDIT_TYPE"),
    ("subreddit_subscribers", "SUBREDDIT_SUBSCRIBER_COUNT"),
]
REQUIRED_CHILD_KEYS = [field for field, _ in CHILD_FIELDS]

# Topic record layout: one message per row, as a message log stores it.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DAG_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("logical_ts", T.TimestampType()),
    T.StructField("conf_names", T.StringType()),
    T.StructField("default_names", T.StringType()),
    T.StructField("state", T.StringType()),
])

SEARCH_DAG = "post_search"
STATISTICS_DAG = "post_statistics"


class SummaryTable:
    """Name, columns and partition column of one summary table."""

    def __init__(self, name: str, columns: list[tuple[str, T.DataType]],
                 partition_by: str | None, total_column: str | None):
        self.name = name
        self.columns = columns
        self.partition_by = partition_by
        self.total_column = total_column

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    def ddl_columns(self) -> str:
        return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in self.columns)


# The five summary tables of the daily statistics job.  The author table is
# declared with an author partition; it is stored unpartitioned by default
# because one folder per author neither scales nor keeps '' apart from null.
AUTHOR_TABLE = SummaryTable(
    "most_write_user_withpartitions",
    [("USER_NAME", T.StringType()), ("count", T.IntegerType())], None, "count")
DAILY_TABLE = SummaryTable(
    "daily_message_withpartitions",
    [("date", T.DateType()), ("count", T.IntegerType())], "date", "count")
DAY_AUTHOR_TABLE = SummaryTable(
    "most_subscriber_per_day_withpartitions",
    [("date", T.TimestampType()), ("USER_NAME", T.StringType()), ("count", T.IntegerType())],
    "date", "count")
TOPIC_TABLE = SummaryTable(
    "topic_count",
    [("topic", T.StringType()), ("count", T.IntegerType())], None, "count")
AVG_SCORE_TABLE = SummaryTable(
    "avg_score_per_topic",
    [("topic", T.StringType()), ("AVG_SCORE", T.DoubleType())], None, None)

SUMMARY_TABLES = [AUTHOR_TABLE, DAILY_TABLE, DAY_AUTHOR_TABLE, TOPIC_TABLE, AVG_SCORE_TABLE]
