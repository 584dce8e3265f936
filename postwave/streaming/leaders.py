"""Authors who write a large share of a topic, found in a stream without counting everyone.

The state is a lossy count.  An author stays in it while the count, together with what may have
been missed before the author was noticed, exceeds a small share of the topic's messages.
Whoever is not in it has written at most that share.  So the state of a topic stays small
however many authors write, and no estimate is off by more than the share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.operators.messages import decode_fields, with_parsed_value
from postwave.streaming.runner import BATCH, run_available, write_batch

LEAST_SHARE = 0.01
# Missed messages, as a part of the least share.
ERROR = 1 / 20
# The row without an author holds the topic's number of messages.
STATE = "topic string, USER_NAME string, n bigint, missed double"


def count_authors(messages: DataFrame) -> DataFrame:
    """Messages per topic and author, and per topic with a null author, as a state."""
    return (messages.where("USER_NAME is not null")
            .groupingSets([["topic", "USER_NAME"], ["topic"]], "topic", "USER_NAME")
            .agg(F.count(F.lit(1)).alias("n")).withColumn("missed", F.lit(None).cast("double")))


def merge_counts(state: DataFrame, new: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The state after the counts of a batch."""
    share = least_share * ERROR
    both = state.withColumn("before", F.col("n")).unionByName(new.withColumn("before", F.lit(0)))
    totals = both.where("USER_NAME is null").groupBy(F.col("topic").alias("_topic")).agg(
        F.sum("n").alias("_all"), F.sum("before").alias("_before"))
    counts = both.groupBy("topic", "USER_NAME").agg(F.sum("n").alias("n"),
                                                    F.max("missed").alias("missed"))
    missed = F.coalesce("missed", F.floor(F.col("_before") * share).cast("double"))
    return (counts.join(totals, F.col("topic").eqNullSafe(F.col("_topic")))
            .withColumn("missed", missed)
            .where(F.col("USER_NAME").isNull() | (F.col("n") + F.col("missed") > F.col("_all") * share))
            .select("topic", "USER_NAME", "n", "missed"))


def leading_authors(state: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Every author with at least ``least_share`` of a topic's messages, and the estimated number.

    None has less than nine tenths of that share.
    """
    totals = state.where("USER_NAME is null").select(F.col("topic").alias("_topic"),
                                                     F.col("n").alias("_all"))
    count = F.col("n") + F.col("missed") / 2
    return (state.where("USER_NAME is not null")
            .join(totals, F.col("topic").eqNullSafe(F.col("_topic")))
            .where(count >= F.col("_all") * (least_share * (1 - ERROR)))
            .select("topic", "USER_NAME", count.alias("count")))


def _latest_state(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The state that the last batch stored, or the last one before batch ``before``."""
    states = spark.read.schema(f"{STATE}, {BATCH} bigint").parquet(target)
    if before is not None:
        states = states.where(F.col(BATCH) < before)
    last = states.agg(F.max(BATCH)).first()[0]
    return states.where(F.col(BATCH) == F.lit(last)).drop(BATCH)


def leading_authors_until_done(spark: SparkSession, topic_stream: DataFrame, target: str,
                               checkpoint: str) -> DataFrame:
    """Count the authors of all waiting messages; return each topic's leading authors.

    A batch reads the state of the one before and stores its own, so one that runs again after a
    failure counts nothing twice.
    """
    # A write without rows makes the folder, which the first batch must be able to read.
    write_batch(spark.createDataFrame([], STATE), 0, target)
    decoded = decode_fields(with_parsed_value(topic_stream), "topic")

    def store(batch: DataFrame, batch_id: int) -> None:
        state = _latest_state(spark, target, batch_id)
        write_batch(merge_counts(state, count_authors(batch)), batch_id, target)

    run_available(decoded.writeStream.foreachBatch(store)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return leading_authors(_latest_state(spark, target))
