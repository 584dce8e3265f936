"""Listing checks and flattening: guard, explode, project and encode.

The guard decides per listing, so one failed fetch or malformed post is
quarantined with a reason while every other listing continues.  Posts are
flattened with ``posexplode`` over the parsed children array, keeping the
listing's order, and every field is read with its JSON type checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.functions.text import text_clean
from postwave.schemas import CHILD_FIELDS, MESSAGE_COLUMNS, MESSAGE_NAMES, REQUIRED_CHILD_KEYS
from postwave.sources.listings import CHILDREN, DOC, parse_listings

CHILD = "_child"

# Listing rejection reasons, in the order the rules are tried.
REASONS = ("no_response", "null_body", "not_json", "no_children", "bad_child")


def bad_child(c: str) -> str:
    """SQL: true when child ``c`` is not a complete, well-typed post."""
    data = f"variant_get({c}, '$.data')"
    missing = " OR ".join(f"{V.field(data, k)} IS NULL" for k in REQUIRED_CHILD_KEYS)
    title, selftext = V.field(data, "title"), V.field(data, "selftext")
    score, ratio = V.field(data, "score"), V.field(data, "upvote_ratio")
    return (f"({missing} OR NOT coalesce({V.is_string(title)}, false) "
            f"OR NOT coalesce({V.is_string(selftext)}, false) "
            f"OR NOT {V.is_numeric_like(score)} OR NOT {V.is_numeric_like(ratio)})")


def guard_reason() -> str:
    """SQL of the rejection reason of a parsed listing; null when it is valid."""
    return (f"CASE WHEN body IS NULL THEN 'no_response' "
            f"WHEN is_variant_null({DOC}) THEN 'null_body' "
            f"WHEN {DOC} IS NULL THEN 'not_json' "
            f"WHEN {CHILDREN} IS NULL THEN 'no_children' "
            f"WHEN exists({CHILDREN}, c -> {bad_child('c')}) THEN 'bad_child' END")


def with_guard(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` and ``valid`` to parsed listings."""
    return (parsed.withColumn("reason", F.expr(guard_reason()))
            .withColumn("valid", F.col("reason").isNull()))


def listing_guard(listings: DataFrame) -> DataFrame:
    """Per listing: valid, or rejected with the first rule that applies."""
    return with_guard(parse_listings(listings)).select(
        "listing_id", "keyword", "valid", "reason")


def explode_children(parsed: DataFrame, *keep: str, only_valid: bool = False) -> DataFrame:
    """One row per element of the children array, with its 0-based position.

    A listing without an array (or, with ``only_valid``, a rejected listing)
    explodes to no rows.  Selecting listings this way instead of with a
    filter keeps the optimizer from copying the JSON parse into a pushed-down
    predicate, so each body is parsed once.
    """
    children = F.col(CHILDREN)
    if only_valid:
        children = F.when(F.col("valid"), children)
    return (parsed.select(*keep, F.posexplode(children).alias("pos", CHILD))
            .withColumn("pos", F.col("pos").cast("int")))


def _post(key: str) -> str:
    return V.field(f"variant_get({CHILD}, '$.data')", key)


def listing_explode(listings: DataFrame) -> DataFrame:
    """Every child of every listing that has a children array, valid or not."""
    rows = explode_children(parse_listings(listings), "listing_id", "keyword")
    return rows.select(
        "listing_id", "keyword", "pos",
        F.expr(V.as_string(_post("id"))).alias("post_id"),
        F.expr(V.as_number(_post("created_utc"))).alias("created_utc"))


def text_clean_rows(listings: DataFrame) -> DataFrame:
    """Cleaned title and text of every child of every listing with a children array."""
    rows = explode_children(parse_listings(listings), "listing_id")
    return rows.select(
        "listing_id", "pos",
        text_clean(F.expr(V.as_string(_post("title")))).alias("TITLE"),
        text_clean(F.expr(V.as_string(_post("selftext")))).alias("TEXT"))


def numeric_cast_rows(listings: DataFrame) -> DataFrame:
    """Score and vote ratio of every child as doubles; numeric strings are converted."""
    rows = explode_children(parse_listings(listings), "listing_id")
    return rows.select(
        "listing_id", "pos",
        F.expr(V.as_double(_post("score"))).alias("SCORE"),
        F.expr(V.as_double(_post("upvote_ratio"))).alias("VOTE_RATIO"))


def project_posts(guarded: DataFrame, *keep: str) -> DataFrame:
    """The 13-field message of every child of the valid listings among ``guarded``."""
    rows = explode_children(guarded, "listing_id", *keep, only_valid=True)
    types = dict(MESSAGE_COLUMNS)
    fields = [(m, _post(c), types[m].simpleString()) for c, m in CHILD_FIELDS]
    typed = V.read_typed(rows, fields, ["listing_id", *keep, "pos"])
    cleaned = {"TITLE": text_clean("TITLE").alias("TITLE"), "TEXT": text_clean("TEXT").alias("TEXT")}
    return typed.select("listing_id", *keep, "pos",
                        *[cleaned.get(m, F.col(m)) for m in MESSAGE_NAMES])


def project_checked(guarded: DataFrame, *keep: str) -> DataFrame:
    """Messages of the children of valid listings, plus one row per rejected listing.

    A rejected listing gives one row with a null position and null message
    fields (its ``reason`` says why).  Both kinds come out of one pass over
    the parsed listings, so a job can write its records and its quarantine
    in one write, without keeping the parsed listings for a second pass.
    """
    children = F.when(F.col("valid"), F.col(CHILDREN)).otherwise(
        F.array(F.lit(None).cast("variant")))
    rows = guarded.select("listing_id", *keep, "valid", "reason",
                          F.posexplode(children).alias("pos", CHILD))
    types = dict(MESSAGE_COLUMNS)
    fields = [(m, _post(c), types[m].simpleString()) for c, m in CHILD_FIELDS]
    typed = V.read_typed(rows, fields, ["listing_id", *keep, "valid", "reason", "pos"])
    cleaned = {"TITLE": text_clean("TITLE").alias("TITLE"), "TEXT": text_clean("TEXT").alias("TEXT")}
    return typed.select("listing_id", *keep, "valid", "reason",
                        F.when(F.col("valid"), F.col("pos").cast("int")).alias("pos"),
                        *[cleaned.get(m, F.col(m)) for m in MESSAGE_NAMES])


def message_json() -> Column:
    """The 13-field message as a JSON object, null fields written as JSON null."""
    return F.to_json(F.struct(*MESSAGE_NAMES), {"ignoreNullFields": "false"})


def post_project(listings: DataFrame) -> DataFrame:
    """Flat messages of every post of every valid listing."""
    return project_posts(with_guard(parse_listings(listings)))


def encode_messages(messages: DataFrame, topic_col: str = "keyword") -> DataFrame:
    """Topic records: the topic, the constant key 'data' and the message as a JSON object.

    Null fields are written as JSON null so every one of the 13 keys is present.
    """
    return messages.select("listing_id", "pos", F.col(topic_col).alias("topic"),
                           F.lit("data").alias("key"), message_json().alias("value"))


def message_encode(listings: DataFrame) -> DataFrame:
    return encode_messages(project_posts(with_guard(parse_listings(listings)), "keyword"))


def duck_good_child(child: str) -> str:
    """DuckDB: whether ``child`` is a complete, well-typed post."""
    present = " AND ".join(f"json_type({child}, '$.data.{k}') IS NOT NULL"
                           for k in REQUIRED_CHILD_KEYS)
    return (f"coalesce(json_type({child}, '$.data') = 'OBJECT' AND {present} AND "
            f"json_type({child}, '$.data.title') = 'VARCHAR' AND "
            f"json_type({child}, '$.data.selftext') = 'VARCHAR' AND "
            f"{V.duck_numeric_like(child, '$.data.score')} AND "
            f"{V.duck_numeric_like(child, '$.data.upvote_ratio')}, false)")


def _duck_children_sql() -> str:
    """DuckDB: listings with their valid-JSON body, children list and rejection reason."""
    child = "c"
    good = duck_good_child(child)
    return f"""
SELECT *, CASE WHEN body IS NULL THEN 'no_response' WHEN j IS NULL THEN 'not_json'
               WHEN json_type(j) = 'NULL' THEN 'null_body' WHEN children IS NULL THEN 'no_children'
               WHEN coalesce(list_bool_or(list_transform(children, lambda {child}: NOT {good})), false)
               THEN 'bad_child' END AS reason
FROM (SELECT *, CASE WHEN json_type(j, '$.data.children') = 'ARRAY'
                     THEN json_extract(j, '$.data.children[*]') END AS children
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM listings))
"""


DUCK_LISTINGS_SQL = _duck_children_sql()
DUCK_CHILD_ROWS_SQL = f"""
SELECT listing_id, run_id, keyword, fetched_at, reason, c, CAST(pos - 1 AS INTEGER) AS pos
FROM (SELECT *, unnest(children) AS c, generate_subscripts(children, 1) AS pos
      FROM ({DUCK_LISTINGS_SQL}) WHERE children IS NOT NULL)
"""


def duck_message_fields() -> str:
    types = dict(MESSAGE_COLUMNS)
    cols = []
    for key, name in CHILD_FIELDS:
        read = V.duck_json_read("c", f"$.data.{key}", types[name].simpleString())
        if name in ("TITLE", "TEXT"):
            read = f"replace(replace({read}, chr(10), ' '), '/r', '')"
        cols.append(f"{read} AS {name}")
    return ", ".join(cols)


# Expected-result SQL (DuckDB) of the listing checks and flattening.
LISTING_GUARD_SQL = f"""
SELECT listing_id, keyword, reason IS NULL AS valid, reason FROM ({DUCK_LISTINGS_SQL})
"""
LISTING_EXPLODE_SQL = f"""
SELECT listing_id, keyword, pos, {V.duck_json_read('c', '$.data.id', 'string')} AS post_id,
       {V.duck_json_read('c', '$.data.created_utc', 'number')} AS created_utc
FROM ({DUCK_CHILD_ROWS_SQL})
"""
TEXT_CLEAN_SQL = f"""
SELECT listing_id, pos,
       replace(replace({V.duck_json_read('c', '$.data.title', 'string')}, chr(10), ' '), '/r', '') AS TITLE,
       replace(replace({V.duck_json_read('c', '$.data.selftext', 'string')}, chr(10), ' '), '/r', '') AS TEXT
FROM ({DUCK_CHILD_ROWS_SQL})
"""
NUMERIC_CAST_SQL = f"""
SELECT listing_id, pos, {V.duck_json_read('c', '$.data.score', 'double')} AS SCORE,
       {V.duck_json_read('c', '$.data.upvote_ratio', 'double')} AS VOTE_RATIO
FROM ({DUCK_CHILD_ROWS_SQL})
"""
POST_PROJECT_ROWS_SQL = f"""
SELECT listing_id, run_id, keyword, fetched_at, pos, {duck_message_fields()}
FROM ({DUCK_CHILD_ROWS_SQL}) WHERE reason IS NULL
"""
POST_PROJECT_SQL = f"SELECT * EXCLUDE (run_id, keyword, fetched_at) FROM ({POST_PROJECT_ROWS_SQL})"
