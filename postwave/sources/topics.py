"""Topic records from a message broker, in the record shape the jobs use.

The jobs work on records of (topic, partition, offset, key, value,
timestamp), as stored in a Parquet message log.  On a cluster with Spark's
Kafka connector the same records come straight from the broker; these
adapters only name the columns and cast the binary key and value to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = [
    F.col("topic"), F.col("partition"), F.col("offset"),
    F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    F.col("timestamp"),
]


def broker_stream(spark: SparkSession, servers: str, topic_pattern: str,
                  starting: str = "earliest") -> DataFrame:
    """Stream every topic matching ``topic_pattern`` as topic records."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribePattern", topic_pattern)
           .option("startingOffsets", starting).load())
    return raw.select(*RECORD_COLUMNS)


def broker_batch(spark: SparkSession, servers: str, topic_pattern: str) -> DataFrame:
    """All records currently held for the matching topics, read once."""
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribePattern", topic_pattern)
           .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return raw.select(*RECORD_COLUMNS)


def publish_to_broker(records: DataFrame, servers: str) -> None:
    """Append records (topic, key, value) to their topics on the broker."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
