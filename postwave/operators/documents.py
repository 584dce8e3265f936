"""The search store's documents: one current document for each fetched post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.functions.text import text_clean
from postwave.operators.listings import CHILD, DUCK_CHILD_ROWS_SQL, explode_children, with_guard
from postwave.schemas import CHILD_FIELDS, MESSAGE_COLUMNS
from postwave.sources.listings import parse_listings

DOCUMENT_FIELDS = ["TITLE", "TEXT", "SCORE", "VOTE_RATIO", "URL", "USER_NAME", "SUBREDDIT"]


def current_documents(listings: DataFrame) -> DataFrame:
    """Every post of the valid listings as its newest sighting shows it.

    The newest sighting has the latest fetch time, then the highest listing id, then the
    lowest position.  ``keywords`` are those of all listings that hold the post, and
    ``sightings`` is the number of these listings.  Posts without a string id are left out.
    """
    rows = explode_children(with_guard(parse_listings(listings)), "listing_id", "keyword",
                            "fetched_at", only_valid=True)
    types, keys = dict(MESSAGE_COLUMNS), {name: key for key, name in CHILD_FIELDS}
    data = f"variant_get({CHILD}, '$.data')"
    posts = V.read_typed(rows, [("post_id", V.field(data, "id"), "string")] + [
        (n, V.field(data, keys[n]), types[n].simpleString()) for n in DOCUMENT_FIELDS],
        ["listing_id", "keyword", "fetched_at", "pos"]).where("post_id is not null")
    newest = F.struct("fetched_at", "listing_id", (-F.col("pos")).alias("place"), *DOCUMENT_FIELDS)
    # By listing first, so that a post seen everywhere is counted in every task.
    per_listing = posts.groupBy("post_id", "listing_id", "keyword", "fetched_at").agg(
        F.max(newest).alias("newest"))
    found = per_listing.groupBy("post_id").agg(
        F.max("newest").alias("newest"), F.sort_array(F.collect_set("keyword")).alias("keywords"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"))
    return found.select(
        "post_id", *[text_clean(f"newest.{n}", drop_returns=True).alias(n)
                     if n in ("TITLE", "TEXT") else f"newest.{n}" for n in DOCUMENT_FIELDS],
        "keywords", "first_seen", "last_seen", "sightings")


def _field_sql(name: str) -> str:
    key = {n: k for k, n in CHILD_FIELDS}[name]
    read = V.duck_json_read("c", f"$.data.{key}", dict(MESSAGE_COLUMNS)[name].simpleString())
    if name in ("TITLE", "TEXT"):
        read = f"replace(replace(replace({read}, chr(13), ''), chr(10), ' '), '/r', '')"
    return f"{read} AS {name}"


# Expected-result SQL (DuckDB) of the documents.
CURRENT_DOCUMENTS_SQL = f"""
WITH posts AS (
  SELECT {V.duck_json_read('c', '$.data.id', 'string')} AS post_id, listing_id, keyword,
         fetched_at, pos, {', '.join(map(_field_sql, DOCUMENT_FIELDS))}
  FROM ({DUCK_CHILD_ROWS_SQL}) WHERE reason IS NULL
), seen AS (
  SELECT post_id, list_sort(list(DISTINCT keyword)) AS keywords, min(fetched_at) AS first_seen,
         max(fetched_at) AS last_seen, count(DISTINCT listing_id) AS sightings
  FROM posts WHERE post_id IS NOT NULL GROUP BY post_id
), newest AS (
  SELECT * FROM posts WHERE post_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id
                             ORDER BY fetched_at DESC, listing_id DESC, pos) = 1
)
SELECT post_id, {', '.join(DOCUMENT_FIELDS)}, keywords, CAST(first_seen AS TIMESTAMP) AS first_seen,
       CAST(last_seen AS TIMESTAMP) AS last_seen, sightings
FROM newest JOIN seen USING (post_id)
"""
