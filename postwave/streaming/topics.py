"""Topic streams: land messages in the lake, count them, and drop repeat sightings.

Topic records arrive as Parquet files of a message log.  Landing decodes and
enriches each micro-batch and writes the lake rows and the quarantined
records together, idempotently under the batch id.  The running count per topic is a
stateful streaming aggregation whose updated rows are written per batch; the
latest row per topic is the current count.  Repeat sightings are joined into
sessions of event time, in each batch and again when reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.operators.messages import (POSITION, decode_fields, with_message_position,
                                         with_parsed_value)
from postwave.plans.ingest import KIND, landing_rows
from postwave.schemas import LAKE_COLUMNS
from postwave.streaming.runner import BATCH, read_batches, run_available, write_batch

LANDED_SCHEMA = T.StructType(
    [T.StructField("source_topic", T.StringType()),
     T.StructField("source_partition", T.IntegerType()),
     T.StructField("source_offset", T.LongType())]
    + [T.StructField(n, t) for n, t in LAKE_COLUMNS])

SIGHTING = ("topic", "URL", "USER_NAME", "TS")
# A sighting less than so many hours after the one before it is a repeat.
DEDUP_HOURS = 6


def start_topic_landing(topic_stream: DataFrame, load_time: Column, target: str,
                        checkpoint: str, compression: str = "zstd"):
    """Start landing; lake rows go to ``<target>/kind=lake``, bad ones to ``<target>/kind=quarantine``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        # One write per batch: lake rows and quarantined records together.
        write_batch(landing_rows(batch, load_time), batch_id, target, (KIND,),
                    compression=compression)

    return (topic_stream.writeStream.foreachBatch(land)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def landed_rows(spark: SparkSession, target: str) -> DataFrame:
    """The landed lake folder read back, keyed by topic, partition and offset."""
    return with_message_position(read_batches(spark, f"{target}/kind=lake", LANDED_SCHEMA))


def land_topics_until_done(spark: SparkSession, topic_stream: DataFrame, load_time: Column,
                           target: str, checkpoint: str) -> DataFrame:
    run_available(start_topic_landing(topic_stream, load_time, target, checkpoint))
    return landed_rows(spark, target)


def start_running_counts(stream: DataFrame, key: Column, key_name: str, target: str,
                         checkpoint: str):
    """Running row count per key; each batch writes the keys it updated."""
    counts = stream.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias("count"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, target)

    return (counts.writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_counts(spark: SparkSession, target: str, key_name: str) -> DataFrame:
    """The latest count of every key across all written batches."""
    schema = T.StructType([T.StructField(key_name, T.StringType()),
                           T.StructField("count", T.LongType())])
    rows = read_batches(spark, target, schema)
    return rows.groupBy(key_name).agg(F.max_by("count", "batch_id").alias("count"))


def topic_counts_until_done(spark: SparkSession, topic_stream: DataFrame, target: str,
                            checkpoint: str) -> DataFrame:
    decodable = with_parsed_value(topic_stream).filter(F.col("reason").isNull())
    run_available(start_running_counts(decodable, F.col("topic"), "topic", target, checkpoint))
    return current_counts(spark, target, "topic")


def as_sessions(sightings: DataFrame) -> DataFrame:
    """Every sighting as a session of its own, which ``merge_sessions`` joins with its repeats."""
    return sightings.withColumn("last_seen", F.col("timestamp")).withColumn(
        "sightings", F.lit(1).cast("bigint"))


def merge_sessions(sessions: DataFrame, hours: float = DEDUP_HOURS) -> DataFrame:
    """Join the sessions of a post that lie less than ``hours`` apart.

    A session keeps the columns of its earliest sighting; ``last_seen`` is the time of its last
    one and ``sightings`` their number.  Merging parts first, and then what they keep, gives the
    same sessions as merging everything at once.
    """
    before = (Window.partitionBy(*SIGHTING).orderBy("timestamp", "partition", "offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.unix_micros(F.max("last_seen").over(before)) + int(hours * 3_600_000_000)
    first = F.coalesce(F.unix_micros("timestamp") >= reach, F.lit(True))
    here = Window.partitionBy(*SIGHTING).orderBy("timestamp", "partition", "offset")
    order = ["timestamp", "partition", "offset"]
    rest = [c for c in sessions.columns if c not in (*SIGHTING, *order, "last_seen", "sightings")]
    return (sessions.withColumn("_first", first.cast("int"))
            .withColumn("_session", F.sum("_first").over(here))
            .groupBy(*SIGHTING, "_session")
            .agg(F.min_by(F.struct(*order, *rest), F.struct(*order)).alias("_kept"),
                 F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"))
            .select(*SIGHTING, "_kept.*", "last_seen", "sightings").select(sessions.columns))


def first_sightings_until_done(spark: SparkSession, topic_stream: DataFrame, target: str,
                               checkpoint: str, hours: float = DEDUP_HOURS) -> DataFrame:
    """The first sighting of each post, without repeats that follow another within ``hours``.

    A post that is seen again after a longer pause counts anew.  Every batch stores its own
    sessions and reading merges them, so the result doesn't depend on how the records were
    batched, and none is dropped for being late.  No state is kept between batches.
    """
    sightings = as_sessions(decode_fields(with_parsed_value(topic_stream), *POSITION))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(merge_sessions(batch, hours), batch_id, target)

    run_available(sightings.writeStream.foreachBatch(store)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return merge_sessions(read_batches(spark, target, sightings.schema).drop(BATCH), hours)
