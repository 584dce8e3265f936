"""Communities that share authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.sources.lake import LAKE_SCAN_SQL

# The name that stands for every author who has left.
DELETED = "[deleted]"


def community_overlap(lake: DataFrame) -> DataFrame:
    """Pairs of communities with the number of authors of each and of both.

    ``similarity`` is the share of the authors of either who write in both.  Rows without an
    author or community, and those of deleted authors, are left out.
    """
    members = lake.where(F.col("SUBREDDIT").isNotNull() & (F.col("USER_NAME") != DELETED)).select(
        "SUBREDDIT", "USER_NAME").distinct()
    # One row per author lists the communities, of which there are few even for a busy author.
    places = members.groupBy("USER_NAME").agg(
        F.array_sort(F.collect_list("SUBREDDIT")).alias("of")).where(F.size("of") > 1)
    shared = (places.select("of", F.posexplode("of").alias("at", "community_a"))
              .select("community_a", F.explode(F.slice("of", F.col("at") + 2, F.size("of")))
                      .alias("community_b"))
              .groupBy("community_a", "community_b").agg(F.count(F.lit(1)).alias("shared")))
    sizes = members.groupBy("SUBREDDIT").agg(F.count(F.lit(1)).alias("authors"))
    for side in ("a", "b"):
        shared = shared.join(sizes.toDF(f"community_{side}", f"authors_{side}"), f"community_{side}")
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared")
    return shared.select("community_a", "community_b", "authors_a", "authors_b", "shared",
                         (F.col("shared") / either).alias("similarity"))


# Expected-result SQL (DuckDB) of the overlap.
COMMUNITY_OVERLAP_SQL = f"""
WITH members AS (
  SELECT DISTINCT SUBREDDIT AS c, USER_NAME AS u FROM ({LAKE_SCAN_SQL})
  WHERE SUBREDDIT IS NOT NULL AND USER_NAME <> '{DELETED}'
), sizes AS (SELECT c, count(*) AS n FROM members GROUP BY c),
shared AS (
  SELECT a.c AS ca, b.c AS cb, count(*) AS n FROM members a JOIN members b ON a.u = b.u AND a.c < b.c
  GROUP BY ALL)
SELECT ca AS community_a, cb AS community_b, x.n AS authors_a, y.n AS authors_b, s.n AS shared,
       s.n / (x.n + y.n - s.n) AS similarity
FROM shared s JOIN sizes x ON x.c = ca JOIN sizes y ON y.c = cb
"""
