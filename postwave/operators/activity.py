"""How many authors and posts a topic had in a period, from one sketch per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.times import day_bucket
from postwave.operators.stats import HLL_LG_K

PERIODS = (7, 30)
COUNTED = {"authors": "USER_NAME", "posts": "URL"}


def daily_sketches(lake: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per load day and topic, sketches of its different authors and posts.

    Sketches of any days can be merged, so the posts needn't be read again for a new period.
    Rows without a load day are left out; a null topic is a topic of its own.
    """
    days = lake.select(day_bucket("ETL_DATE").cast("date").alias("date"),
                       F.col("TOPIC").alias("topic"), *COUNTED.values())
    return days.where("date is not null").groupBy("date", "topic").agg(
        *[F.hll_sketch_agg(c, lg_k).alias(n) for n, c in COUNTED.items()])


def active_by_period(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Estimated authors and posts of each topic in the periods that end with each of its days.

    The window of a topic holds one row per day, however many posts the days have.
    """
    def estimate(sketch: str, days: int) -> Column:
        period = (Window.partitionBy("topic").orderBy(F.unix_date("date"))
                  .rangeBetween(1 - days, 0))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch).over(period)),
                          F.lit(0)).cast("double").alias(f"{sketch}_{days}d")

    return sketches.select("date", "topic", *[estimate(n, d) for n in COUNTED for d in periods])
