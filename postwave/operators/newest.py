"""Newest posts per configured keyword, as a newest-first keyword search answers.

A post matches a keyword when its community equals the keyword, or its raw
title or text contains 'r/' followed by the keyword, ignoring ASCII case.
Matching is one equi-join against the keyword table on candidate strings:
the folded community name and the text after every 'r/' cut at each keyword
length.  No post is paired with every keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.functions.text import LOWER_ASCII, UPPER_ASCII, ascii_lower
from postwave.operators.listings import (CHILD, DUCK_CHILD_ROWS_SQL, explode_children,
                                         with_guard)
from postwave.schemas import SEARCH_DAG
from postwave.sources.listings import parse_listings

PAGE_SIZE = 100


def configured_keywords(dag_runs: DataFrame) -> DataFrame:
    """Items of the default list of the latest search run, as given, one row each."""
    latest = (dag_runs.filter(F.col("dag_id") == SEARCH_DAG)
              .agg(F.max_by("default_names", F.struct("logical_ts", "run_id")).alias("names")))
    items = F.when(F.col("names") == "", F.array(F.lit(""))).otherwise(
        F.split("names", ",", -1))
    return latest.select(F.explode(items).alias("keyword")).distinct()


def _child(key: str) -> str:
    return V.field(f"variant_get({CHILD}, '$.data')", key)


def latest_posts(listings: DataFrame) -> DataFrame:
    """Children of valid listings, one per post id, from the latest fetch of it.

    Listings fetched at the same time go by their id; within one, the first place counts.
    """
    rows = explode_children(with_guard(parse_listings(listings)),
                            "listing_id", "fetched_at", only_valid=True)
    posts = V.read_typed(rows, [
        ("post_id", _child("id"), "string"),
        ("created_utc", _child("created_utc"), "number"),
        ("url", _child("url"), "string"),
        ("subreddit", _child("subreddit"), "string"),
        ("title", _child("title"), "string"),
        ("selftext", _child("selftext"), "string"),
    ], ["listing_id", "fetched_at", "pos"])
    fields = F.struct("created_utc", "url", "subreddit", "title", "selftext")
    return (posts.groupBy("post_id")
            .agg(F.max_by(fields, F.struct("fetched_at", "listing_id", -F.col("pos"))).alias("p"))
            .select("post_id", "p.*"))


def _candidates(posts: DataFrame, lengths: list[int]) -> DataFrame:
    """Posts with one row per string that could equal a folded keyword.

    The candidates of a post are its folded community name and, after every
    'r/' in its folded title or text, the following characters cut at each
    keyword length.  The post's own fields travel with each candidate.
    """
    longest = max(lengths)
    tail = f"(?=r/([\\s\\S]{{0,{longest}}}))"

    def tails(col: str) -> F.Column:
        return F.regexp_extract_all(F.coalesce(ascii_lower(col), F.lit("")), F.lit(tail), F.lit(1))

    cuts = F.array(*[F.lit(n) for n in sorted(set(lengths))])
    mentions = F.flatten(F.transform(
        F.concat(tails("title"), tails("selftext")),
        lambda t: F.transform(F.filter(cuts, lambda n: n <= F.length(t)),
                              lambda n: F.substring(t, 1, n))))
    candidates = F.array_distinct(F.concat(F.array(ascii_lower("subreddit")), mentions))
    return posts.select("post_id", "created_utc", "url", "subreddit",
                        F.explode(candidates).alias("candidate"))


def keyword_newest(listings: DataFrame, dag_runs: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Per configured keyword, its ``n`` newest matching posts with their rank.

    The keyword table is one run's list, so it is broadcast, and its
    distinct lengths (a handful of numbers) shape the candidates.  Posts are
    ranked within each keyword with a literal rank bound, which Spark turns
    into a per-task group limit before the shuffle, so a hot keyword never
    sends all its matches to one task.
    """
    keywords = configured_keywords(dag_runs).withColumn("folded", ascii_lower("keyword"))
    lengths = [r[0] for r in keywords.select(F.length("folded")).distinct().collect()]
    if not lengths:
        lengths = [0]
    cands = _candidates(latest_posts(listings), lengths)
    matched = (cands.join(F.broadcast(keywords), cands["candidate"] == keywords["folded"])
               .dropDuplicates(["keyword", "post_id"]))
    order = Window.partitionBy("keyword").orderBy(
        F.col("created_utc").desc_nulls_last(), F.col("url").asc_nulls_last(),
        F.col("post_id").asc_nulls_last())
    return (matched.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n)
            .select("keyword", F.col("rank").cast("int").alias("rank"), "post_id",
                    "created_utc", "url", "subreddit"))


# Expected-result SQL (DuckDB) of the newest posts per configured keyword.  Being a
# statement of the result only, it may pair every post with every keyword.
KEYWORD_NEWEST_SQL = f"""
WITH latest_run AS (
  SELECT default_names FROM dag_runs WHERE dag_id = '{SEARCH_DAG}'
  ORDER BY logical_ts DESC, run_id DESC LIMIT 1
), keywords AS (
  SELECT DISTINCT unnest(string_split(default_names, ',')) AS keyword FROM latest_run
  WHERE default_names IS NOT NULL
), children AS (
  SELECT listing_id, fetched_at, pos,
         {V.duck_json_read('c', '$.data.id', 'string')} AS post_id,
         {V.duck_json_read('c', '$.data.created_utc', 'number')} AS created_utc,
         {V.duck_json_read('c', '$.data.url', 'string')} AS url,
         {V.duck_json_read('c', '$.data.subreddit', 'string')} AS subreddit,
         {V.duck_json_read('c', '$.data.title', 'string')} AS title,
         {V.duck_json_read('c', '$.data.selftext', 'string')} AS selftext
  FROM ({DUCK_CHILD_ROWS_SQL}) WHERE reason IS NULL
), posts AS (
  SELECT post_id, arg_max(struct_pack(created_utc, url, subreddit, title, selftext),
                          struct_pack(fetched_at, listing_id, back := -pos)) AS p
  FROM children GROUP BY post_id
), matched AS (
  SELECT k.keyword, s.post_id, s.p.created_utc AS created_utc, s.p.url AS url,
         s.p.subreddit AS subreddit
  FROM keywords k, posts s
  WHERE translate(s.p.subreddit, '{UPPER_ASCII}', '{LOWER_ASCII}')
          = translate(k.keyword, '{UPPER_ASCII}', '{LOWER_ASCII}')
     OR contains(translate(s.p.title, '{UPPER_ASCII}', '{LOWER_ASCII}'),
                 'r/' || translate(k.keyword, '{UPPER_ASCII}', '{LOWER_ASCII}'))
     OR contains(translate(s.p.selftext, '{UPPER_ASCII}', '{LOWER_ASCII}'),
                 'r/' || translate(k.keyword, '{UPPER_ASCII}', '{LOWER_ASCII}'))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY created_utc DESC NULLS LAST,
                               url ASC NULLS LAST, post_id ASC NULLS LAST) AS rank
  FROM matched
)
SELECT keyword, CAST(rank AS INTEGER) AS rank, post_id, created_utc, url, subreddit
FROM ranked WHERE rank <= {PAGE_SIZE}
"""
