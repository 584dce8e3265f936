"""Topic message decoding, quarantine and enrichment into lake rows.

A message is decodable when its value is valid JSON forming an object.
Fields are read by exact key with their JSON type checked; a missing key
gives null and extra keys are ignored.  Undecodable messages are listed with
a reason so that landing skips them without failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.functions.times import epoch_text, utc_text
from postwave.schemas import LAKE_COLUMNS, MESSAGE_COLUMNS

MSG = "_msg"
POSITION = ("topic", "partition", "offset", "timestamp")


def with_parsed_value(records: DataFrame) -> DataFrame:
    """Add the parsed value and the reason it cannot be decoded (null when it can)."""
    parsed = V.with_parsed_json(records, "value", MSG)
    # Valid JSON whose first non-blank character is '{' is an object.
    is_object = F.col("value").rlike(r"^[ \t\r\n]*[{]")
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col(MSG).isNull(), "not_json")
              .when(~is_object, "not_object"))
    return parsed.withColumn("reason", reason)


def decode_fields(parsed: DataFrame, *keep: str) -> DataFrame:
    """The decodable records of ``parsed`` with the 13 typed message fields."""
    fields = [(n, f"variant_get({MSG}, '$.{n}')", t.simpleString()) for n, t in MESSAGE_COLUMNS]
    # An undecodable record explodes to no row; unlike a filter, this keeps the
    # optimizer from copying the JSON parse into a pushed-down predicate.
    decodable = parsed.select(*keep, F.explode(
        F.when(F.col("reason").isNull(), F.array(MSG))).alias(MSG))
    return V.read_typed(decodable, fields, list(keep))


def message_decode(records: DataFrame) -> DataFrame:
    return decode_fields(with_parsed_value(records), *POSITION)


def message_quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with 'null_value', 'not_json' or 'not_object'."""
    return (with_parsed_value(records).filter(F.col("reason").isNotNull())
            .select(*POSITION, "reason"))


def enrich_columns(topic: Column, load_time: Column) -> list[Column]:
    """Declared lake columns of a decoded message, with topic, load time and batch name."""
    values = {
        "filename": F.concat(topic, F.lit("_"), utc_text(load_time, "yyyy-MM-dd")),
        "ETL_DATE": utc_text(load_time, "yyyy-MM-dd HH:mm:ss"),
        "SUBREDDIT_SUBSCRIBER_COUNT": F.col("SUBREDDIT_SUBSCRIBER_COUNT").try_cast("int"),
        "TS": epoch_text("TS"),
        "TOPIC": topic,
    }
    return [values.get(n, F.col(n)).cast(t).alias(n) for n, t in LAKE_COLUMNS]


# Enriched rows keep each row's message position under names that cannot
# clash with the lake's own TOPIC column (names compare case-insensitively).
STORED_POSITION = {"topic": "source_topic", "partition": "source_partition",
                   "offset": "source_offset"}


def enrich_for_storage(decoded: DataFrame, load_time: Column, *keep: str) -> DataFrame:
    """Decoded messages as lake rows with their position in source_* columns."""
    return decoded.select(*[F.col(k).alias(v) for k, v in STORED_POSITION.items()],
                          *enrich_columns(F.col("topic"), load_time), *keep)


def with_message_position(stored: DataFrame) -> DataFrame:
    """Stored lake rows keyed as topic, partition and offset, then the lake columns.

    The rows have both ``topic`` and ``TOPIC``.  Spark writes and reads such rows only in a
    session that tells names apart by case, so the session of ``stored`` does from now on.
    """
    stored.sparkSession.conf.set("spark.sql.caseSensitive", "true")
    return stored.select(*[F.col(v).alias(k) for k, v in STORED_POSITION.items()],
                         *[n for n, _ in LAKE_COLUMNS])


def post_enrich(decoded: DataFrame, load_time: Column) -> DataFrame:
    """Decoded messages as lake rows keyed by topic, partition and offset."""
    return with_message_position(enrich_for_storage(decoded, load_time))


# Expected-result SQL (DuckDB) of the undecodable records and of decodable records per topic.
REASON_SQL = ("CASE WHEN value IS NULL THEN 'null_value' WHEN NOT json_valid(value) "
               "THEN 'not_json' WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END")
MESSAGE_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", reason
FROM (SELECT *, {REASON_SQL} AS reason FROM topic_records) WHERE reason IS NOT NULL
"""
DECODABLE_PER_TOPIC_SQL = f"""
SELECT topic, count(*) AS count FROM topic_records WHERE ({REASON_SQL}) IS NULL GROUP BY topic
"""


def _duck_decoded() -> str:
    fields = ", ".join(f"{V.duck_json_read('value', '$.' + n, t.simpleString())} AS {n}"
                       for n, t in MESSAGE_COLUMNS)
    return (f"SELECT topic, \"partition\", \"offset\", CAST(\"timestamp\" AS TIMESTAMP) AS "
            f"\"timestamp\", {fields} FROM (SELECT * FROM topic_records WHERE ({REASON_SQL}) "
            f"IS NULL AND CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END)")


# Expected-result SQL (DuckDB) of decoding and of enrichment at the fixed load time.
MESSAGE_DECODE_SQL = _duck_decoded()
POST_ENRICH_SQL = f"""
SELECT topic, "partition", "offset", topic || '_2024-12-09' AS filename,
       CAST(SCORE AS FLOAT) AS SCORE, SUBREDDIT, '2024-12-09 00:00:00' AS ETL_DATE, TITLE, TEXT,
       SUBREDDIT_TYPE, TRY_CAST(SUBREDDIT_SUBSCRIBER_COUNT AS INTEGER) AS SUBREDDIT_SUBSCRIBER_COUNT,
       URL, CAST(TRY_CAST(trunc(TS) AS BIGINT) AS VARCHAR) AS TS,
       CAST(VOTE_RATIO AS FLOAT) AS VOTE_RATIO, topic AS TOPIC, USER_NAME,
       CAST(WLS AS FLOAT) AS WLS
FROM ({MESSAGE_DECODE_SQL})
"""
