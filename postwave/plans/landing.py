"""Landing topic records by day, so that a landing which stopped goes on where it ended.

A batch is the records published on one UTC day.  Every run compares the records of each batch
with what the store holds, reads only batches that lack some, and stores the missing records.
Nothing but the stored rows says how far a landing came, so it may stop at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.times import utc_text
from postwave.operators.messages import REASON_SQL, STORED_POSITION
from postwave.plans.ingest import KIND, landing_rows
from postwave.schemas import LAKE_COLUMNS

BATCH_DAY = "batch"
STORED_SCHEMA = T.StructType(
    [T.StructField("source_topic", T.StringType()),
     T.StructField("source_partition", T.IntegerType()),
     T.StructField("source_offset", T.LongType()),
     *(T.StructField(n, t) for n, t in LAKE_COLUMNS),
     T.StructField("reason", T.StringType()),
     T.StructField(KIND, T.StringType()), T.StructField(BATCH_DAY, T.StringType())])


def stored_records(spark: SparkSession, target: str) -> DataFrame:
    """Every stored row: ``kind`` lake or quarantine, its batch day and its message position."""
    return spark.read.schema(STORED_SCHEMA).parquet(target)


def with_batch_day(records: DataFrame) -> DataFrame:
    return records.withColumn(BATCH_DAY, utc_text("timestamp", "yyyy-MM-dd"))


def missing_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The records, with their batch day, whose position is not stored yet.

    Only days on which fewer rows are stored than published are compared record by record.
    """
    published = records.groupBy(BATCH_DAY).agg(F.count(F.lit(1)).alias("published"))
    held = stored.groupBy(F.col(BATCH_DAY).alias("_day")).agg(F.count(F.lit(1)).alias("held"))
    short = published.join(held, F.col(BATCH_DAY) == F.col("_day"), "left").where(
        F.coalesce("held", F.lit(0)) < F.col("published")).select(BATCH_DAY)
    positions = stored.join(short, BATCH_DAY, "left_semi").select(*STORED_POSITION.values())
    same = [F.col(c).eqNullSafe(F.col(s)) for c, s in STORED_POSITION.items()]
    return records.join(short, BATCH_DAY, "left_semi").join(positions, same, "left_anti")


def land_missing(spark: SparkSession, records: DataFrame, load_time: Column, target: str,
                 until: Column | None = None) -> None:
    """Store the records that ``target`` lacks: decodable ones as lake rows, others with a reason.

    With ``until``, the run ends there: records published from then on wait for the next run.
    """
    rows = landing_rows(with_batch_day(records), load_time, BATCH_DAY)
    # An append of no rows makes the folder, which the first run must be able to read.
    rows.limit(0).write.mode("append").partitionBy(KIND, BATCH_DAY).parquet(target)
    due = with_batch_day(records)
    if until is not None:
        due = due.where(F.col("timestamp") < until)
    missing = missing_records(due, stored_records(spark, target))
    (landing_rows(missing, load_time, BATCH_DAY).hint("rebalance", F.col(KIND), F.col(BATCH_DAY))
     .write.mode("append").option("compression", "zstd")
     .partitionBy(KIND, BATCH_DAY).parquet(target))


def landing_report(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: the records published, and the rows stored in the lake and in quarantine."""
    published = with_batch_day(records).groupBy(BATCH_DAY).agg(F.count(F.lit(1)).alias("records"))
    held = stored.groupBy(F.col(BATCH_DAY).alias("_day")).agg(
        F.count(F.when(F.col(KIND) == "lake", 1)).alias("landed"),
        F.count(F.when(F.col(KIND) == "quarantine", 1)).alias("quarantined"))
    return published.join(held, F.col(BATCH_DAY) == F.col("_day"), "left").select(
        F.col(BATCH_DAY).cast("date").alias(BATCH_DAY), "records",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("landed", "quarantined")])


# Expected-result SQL (DuckDB) of the landing report after a landing that ran to the end.
LANDING_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS batch, count(*) AS records,
       count(*) FILTER (({REASON_SQL}) IS NULL) AS landed,
       count(*) FILTER (({REASON_SQL}) IS NOT NULL) AS quarantined
FROM topic_records GROUP BY ALL
"""
