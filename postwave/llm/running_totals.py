"""Exact running totals over groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(df: DataFrame, group: str, bucket: str, order: Sequence[Column | str],
                       value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``bucket`` and then ``order``.  Each bucket is summed in its own
    window and starts at the sum of the buckets before it, so a group is split over as many
    tasks as it has buckets and only one row per bucket meets in the window over buckets.
    Choose ``bucket`` so that each holds a bounded number of rows.  ``group`` and ``bucket``
    must not be null; ``df`` is read twice, so pass a materialised one.
    """
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
              .select(group, bucket,
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, bucket])
            .withColumn(total, F.col("_start") + F.col("_inside"))
            .drop("_start", "_inside"))
