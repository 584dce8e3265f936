"""Saved search responses and run keyword lists.

A listing is one raw search response (``body``) per request.  It is parsed
once into a VARIANT with ``try_parse_json``; every later check and field read
works on that parsed value, so a bad body never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.functions.variants import with_parsed_json
from postwave.schemas import SEARCH_DAG

DOC = "_doc"
CHILDREN = "_children"


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add the parsed body and its ``data.children`` array (null unless it is an array)."""
    return (with_parsed_json(listings, "body", DOC)
            .withColumn(CHILDREN, F.expr(
                f"try_variant_get({DOC}, '$.data.children', 'array<variant>')")))


def listing_scan(listings: DataFrame) -> DataFrame:
    """Per request: whether the body has the listing shape and how many posts it holds."""
    parsed = parse_listings(listings)
    return parsed.select(
        "listing_id", "keyword", "fetched_at",
        F.col(CHILDREN).isNotNull().alias("parsed"),
        F.when(F.col(CHILDREN).isNotNull(), F.size(CHILDREN)).cast("int").alias("child_count"))


def chosen_names(dag_runs: DataFrame) -> DataFrame:
    """Each run's keyword parameter, or the configured default when it is absent."""
    return dag_runs.withColumn("_names", F.coalesce("conf_names", "default_names"))


def keyword_list(dag_runs: DataFrame) -> DataFrame:
    """One row per comma-separated item of each run's keywords, untrimmed, in order.

    Empty items are kept, and an empty string is one empty item.  Runs with
    neither a parameter nor a default give no rows.
    """
    names = F.col("_names")
    items = F.when(names == "", F.array(F.lit(""))).otherwise(F.split(names, ",", -1))
    return (chosen_names(dag_runs)
            .select("run_id", F.posexplode(items).alias("pos", "keyword"))
            .withColumn("pos", F.col("pos").cast("int")))


def search_run_items(dag_runs: DataFrame) -> DataFrame:
    """Keyword items of the hourly search runs only."""
    return keyword_list(dag_runs.filter(F.col("dag_id") == SEARCH_DAG))


def belonging_listings(listings: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Listings made by a search run for one of that run's items (exact match).

    A semi join, so an item listed twice in a run does not duplicate listings.
    """
    items = search_run_items(dag_runs).select("run_id", "keyword")
    return listings.join(items, ["run_id", "keyword"], "left_semi")


_KEYWORD_ITEMS_SQL = """
WITH chosen AS (
  SELECT run_id, coalesce(conf_names, default_names) AS names FROM dag_runs
  WHERE coalesce(conf_names, default_names) IS NOT NULL{where}
)
SELECT run_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.keyword
FROM chosen, LATERAL (
  SELECT unnest(string_split(names, ',')) AS keyword,
         generate_subscripts(string_split(names, ','), 1) AS pos
) u
"""
# Expected-result SQL (DuckDB) of the keyword expansion, for all runs and for search runs.
KEYWORD_LIST_SQL = _KEYWORD_ITEMS_SQL.format(where="")
SEARCH_RUN_ITEMS_SQL = _KEYWORD_ITEMS_SQL.format(where=f" AND dag_id = '{SEARCH_DAG}'")

# Expected-result SQL (DuckDB) of the listing scan.
LISTING_SCAN_SQL = """
SELECT listing_id, keyword, CAST(fetched_at AS TIMESTAMP) AS fetched_at, parsed,
       CAST(CASE WHEN parsed THEN json_array_length(CASE WHEN parsed THEN body END,
                                                    '$.data.children') END AS INTEGER)
         AS child_count
FROM (SELECT *, coalesce(CASE WHEN json_valid(body)
                              THEN json_type(body, '$.data.children') = 'ARRAY' END, false)
                   AS parsed
      FROM listings)
"""
