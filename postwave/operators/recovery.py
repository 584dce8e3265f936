"""Good posts of listings that were rejected because of another post in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.functions.text import text_clean
from postwave.operators.listings import (CHILD, DUCK_CHILD_ROWS_SQL, bad_child, duck_good_child,
                                         duck_message_fields, with_guard)
from postwave.schemas import CHILD_FIELDS, MESSAGE_COLUMNS, MESSAGE_NAMES
from postwave.sources.listings import CHILDREN, parse_listings


def quarantine_recover(listings: DataFrame) -> DataFrame:
    """Posts that stand well-formed in rejected listings and in no valid one.

    Only listings rejected for a bad post are searched.  Each recovered post comes from its
    newest good place there: the latest fetch, then the highest listing id, then the lowest
    position.  Valid and rejected listings come out of one pass over the parsed bodies.
    """
    guarded = with_guard(parse_listings(listings))
    children = F.when(F.col("valid") | (F.col("reason") == "bad_child"), F.col(CHILDREN))
    rows = guarded.select("listing_id", "keyword", "fetched_at", "valid",
                          F.posexplode(children).alias("pos", CHILD)).withColumn(
        "good", ~F.col("valid") & ~F.expr(bad_child(CHILD)))
    data, types = f"variant_get({CHILD}, '$.data')", dict(MESSAGE_COLUMNS)
    posts = V.read_typed(
        rows, [("post_id", f"try_variant_get({CHILD}, '$.data.id', 'variant')", "string")]
        + [(m, f"CASE WHEN good THEN {V.field(data, c)} END", types[m].simpleString())
           for c, m in CHILD_FIELDS], ["listing_id", "keyword", "fetched_at", "pos", "valid", "good"])
    place = F.struct("fetched_at", "listing_id", (-F.col("pos")).alias("back"))
    found = F.struct("listing_id", F.col("pos").cast("int").alias("pos"), "keyword", *MESSAGE_NAMES)
    recovered = (posts.where("post_id is not null").groupBy("post_id")
                 .agg(F.max("valid").alias("known"), F.max("good").alias("good"),
                      F.max_by(found, F.when(F.col("good"), place)).alias("post"))
                 .where("good and not known").select("post_id", "post.*"))
    return recovered.withColumns({c: text_clean(c) for c in ("TITLE", "TEXT")})


# Expected-result SQL (DuckDB) of the recovered posts.
_POST_ID = V.duck_json_read("c", "$.data.id", "string")
QUARANTINE_RECOVER_SQL = f"""
WITH children AS (SELECT *, {_POST_ID} AS post_id FROM ({DUCK_CHILD_ROWS_SQL}))
SELECT post_id, listing_id, pos, keyword, {duck_message_fields()}
FROM children WHERE reason = 'bad_child' AND post_id IS NOT NULL AND {duck_good_child('c')}
  AND post_id NOT IN (SELECT post_id FROM children WHERE reason IS NULL AND post_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, listing_id DESC, pos) = 1
"""
