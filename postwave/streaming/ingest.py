"""Continuous ingest: saved listings arriving as files become topic records.

The listing stream is semi-joined with the search runs' keyword items (a
static table), checked, and flattened.  Each micro-batch is parsed once and
written, records and quarantine together, idempotently under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwave.operators.listings import with_guard
from postwave.plans.ingest import (KIND, QUARANTINE_SCHEMA, RECORD_SCHEMA, TOPIC_FOLDER,
                                   clustered_by_topic, publish_rows)
from postwave.sources.listings import parse_listings, search_run_items
from postwave.streaming.runner import read_batches, run_available, write_batch


def start_listing_ingest(listing_stream: DataFrame, dag_runs: DataFrame, target: str,
                         checkpoint: str, available_now: bool = True):
    """Start the stream; records go to ``<target>/kind=records``, rejections to ``kind=quarantine``.

    Each micro-batch is parsed once and written as one dataset under its
    batch id, so a replayed batch replaces exactly its own output.
    """
    items = search_run_items(dag_runs).select("run_id", "keyword").distinct()
    belonging = listing_stream.join(items, ["run_id", "keyword"], "left_semi")

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = publish_rows(with_guard(parse_listings(batch)))
        write_batch(clustered_by_topic(rows), batch_id, target, (KIND, TOPIC_FOLDER))

    writer = belonging.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def listing_ingest_until_done(spark: SparkSession, listing_stream: DataFrame,
                              dag_runs: DataFrame, target: str, checkpoint: str) -> DataFrame:
    run_available(start_listing_ingest(listing_stream, dag_runs, target, checkpoint))
    return published_records(spark, target)


def published_records(spark: SparkSession, target: str) -> DataFrame:
    return (read_batches(spark, f"{target}/{KIND}=records", RECORD_SCHEMA, (TOPIC_FOLDER,))
            .select(*RECORD_SCHEMA.names))


def quarantined_listings(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/{KIND}=quarantine", QUARANTINE_SCHEMA, (TOPIC_FOLDER,))
