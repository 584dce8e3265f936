"""Lake stream: keep the per-load-day post counts current as lake files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwave.functions.times import day_bucket
from postwave.sources.lake import lake_conform
from postwave.streaming.runner import run_available
from postwave.streaming.topics import current_counts, start_running_counts


def posts_per_day_until_done(spark: SparkSession, lake_streams: list[DataFrame], target: str,
                             checkpoint: str) -> DataFrame:
    """Conform each lake folder's stream, union them, and count rows per load day."""
    conformed = [lake_conform(s) for s in lake_streams]
    stream = conformed[0]
    for other in conformed[1:]:
        stream = stream.unionByName(other)
    run_available(start_running_counts(stream, day_bucket("ETL_DATE"), "date", target,
                                       checkpoint))
    return current_counts(spark, target, "date")
