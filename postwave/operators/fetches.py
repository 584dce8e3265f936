"""What successive fetches of a keyword or a post tell: missed posts and growing scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.operators.listings import CHILD, DUCK_CHILD_ROWS_SQL, explode_children, with_guard
from postwave.session import reliable_checkpoint
from postwave.sources.listings import CHILDREN, parse_listings

# A fetch asks for the newest 100 posts; one that returns as many may have missed older ones.
FULL_PAGE = 100
FETCH_ORDER = ("fetched_at", "listing_id")


def with_previous(rows: DataFrame, key: str, order: Sequence[str], carried: Sequence[str]) -> DataFrame:
    """Add ``previous``: the columns ``carried`` of the row before this one with the same key.

    ``order`` begins with a timestamp.  A key's rows are ordered within each UTC day, and the
    first row of a day takes the last row of the key's day before, so that a key which holds
    most rows is still spread over tasks.  ``previous`` is null for a key's first row.  Pass a
    stored table: ``rows`` is read twice.
    """
    rows = rows.withColumn("_day", F.floor(F.unix_seconds(order[0]) / 86400))
    seen = F.struct(*carried)
    within = Window.partitionBy(key, "_day").orderBy(*order)
    days = rows.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_of")).agg(
        F.max_by(seen, F.struct(*order)).alias("_last"))
    before = days.select("_key", "_of", F.lag("_last").over(
        Window.partitionBy("_key").orderBy("_of")).alias("_last"))
    return (rows.withColumn("previous", F.lag(seen).over(within))
            .join(before, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_of")))
            .withColumn("previous", F.coalesce("previous", "_last"))
            .drop("_day", "_key", "_of", "_last"))


def fetch_gap_report(listings: DataFrame) -> DataFrame:
    """Per valid listing with posts: how many are new since the keyword's last one, and gaps.

    There is a gap when a full page shares no post with the listing before it: posts in
    between were probably never fetched.  Listings fetched at the same time go by their id.
    """
    post_id = V.as_string(V.field("variant_get(c, '$.data')", "id"))
    guarded = with_guard(parse_listings(listings))
    pages = reliable_checkpoint(guarded.select(
        "listing_id", "keyword", "fetched_at", F.size(CHILDREN).alias("children"),
        F.when(F.col("valid"), F.array_compact(F.array_distinct(
            F.expr(f"transform({CHILDREN}, c -> {post_id})")))).alias("posts")))
    found = with_previous(pages.where(F.size("posts") > 0), "keyword", FETCH_ORDER,
                          ["listing_id", "posts"])
    new = F.when(F.col("previous").isNull(), F.size("posts")).otherwise(
        F.size(F.array_except("posts", "previous.posts")))
    return found.select(
        "listing_id", "keyword", F.col("previous.listing_id").alias("previous_id"),
        F.size("posts").cast("bigint").alias("posts"), new.cast("bigint").alias("new_posts"),
        (F.col("previous").isNotNull() & (F.col("children") >= FULL_PAGE)
         & (new == F.size("posts"))).alias("gap"))


def post_score_growth(listings: DataFrame) -> DataFrame:
    """Each post's score in every valid listing that holds it, and its growth since the last one.

    A post that a listing holds twice counts with its first place there.  ``hours`` is the time
    since the listing before; both it and ``growth`` are null for a post's first listing.
    """
    rows = explode_children(with_guard(parse_listings(listings)), "listing_id", "fetched_at",
                            only_valid=True)
    data = f"variant_get({CHILD}, '$.data')"
    posts = V.read_typed(rows, [("post_id", V.field(data, "id"), "string"),
                                ("SCORE", V.field(data, "score"), "double")],
                         ["listing_id", "fetched_at", "pos"])
    seen = reliable_checkpoint(
        posts.groupBy("post_id", "listing_id", "fetched_at").agg(F.min_by("SCORE", "pos").alias("SCORE"))
        .where("post_id is not null"))
    found = with_previous(seen, "post_id", FETCH_ORDER, ["fetched_at", "SCORE"])
    micros = F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")
    return found.select("post_id", "listing_id", "fetched_at", "SCORE",
                        (F.col("SCORE") - F.col("previous.SCORE")).alias("growth"),
                        (micros / 3.6e9).alias("hours"))


# Expected-result SQL (DuckDB) of the gaps and of the score growth.
_POST_ID = V.duck_json_read("c", "$.data.id", "string")
FETCH_GAP_REPORT_SQL = f"""
WITH pages AS (
  SELECT listing_id, keyword, fetched_at, count(*) AS children,
         list(DISTINCT {_POST_ID}) FILTER ({_POST_ID} IS NOT NULL) AS posts
  FROM ({DUCK_CHILD_ROWS_SQL}) WHERE reason IS NULL GROUP BY ALL HAVING posts IS NOT NULL
), ordered AS (
  SELECT *, lag(listing_id) OVER w AS previous_id, lag(posts) OVER w AS before
  FROM pages WINDOW w AS (PARTITION BY keyword ORDER BY fetched_at, listing_id)
), counted AS (
  SELECT *, len(posts) - len(list_intersect(posts, coalesce(before, []))) AS new_posts FROM ordered
)
SELECT listing_id, keyword, previous_id, len(posts) AS posts, new_posts,
       previous_id IS NOT NULL AND children >= {FULL_PAGE} AND new_posts = len(posts) AS gap
FROM counted
"""
POST_SCORE_GROWTH_SQL = f"""
WITH seen AS (
  SELECT {_POST_ID} AS post_id, listing_id, fetched_at,
         arg_min(struct_pack(s := {V.duck_json_read('c', '$.data.score', 'double')}), pos).s AS SCORE
  FROM ({DUCK_CHILD_ROWS_SQL}) WHERE reason IS NULL AND {_POST_ID} IS NOT NULL GROUP BY ALL
)
SELECT post_id, listing_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, SCORE,
       SCORE - lag(SCORE) OVER w AS growth,
       date_diff('microseconds', lag(fetched_at) OVER w, fetched_at) / 3.6e9 AS hours
FROM seen WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at, listing_id)
"""
