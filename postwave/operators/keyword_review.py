"""Review of the keyword list: communities worth following, and keywords nobody posts about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.functions import variants as V
from postwave.functions.text import LOWER_ASCII, UPPER_ASCII, ascii_lower
from postwave.operators.listings import DUCK_CHILD_ROWS_SQL
from postwave.operators.newest import latest_posts
from postwave.schemas import SEARCH_DAG

# A community's name after 'r/', in a text without capitals.  Looking ahead keeps the name
# itself open for the next match, as in 'r/r/name'.
MENTION = r"(?<![a-z0-9_])r/(?=([a-z0-9_]+))"


def mentioned(text: str) -> Column:
    """Names of communities that a text mentions as 'r/name', in ASCII lower case."""
    return F.regexp_extract_all(F.coalesce(ascii_lower(text), F.lit("")), F.lit(MENTION), F.lit(1))


def followed_keywords(dag_runs: DataFrame) -> DataFrame:
    """Items of the latest default keyword list that a search run had, trimmed; none is empty."""
    latest = dag_runs.where((F.col("dag_id") == SEARCH_DAG) & F.col("default_names").isNotNull()).agg(
        F.max_by("default_names", F.struct("logical_ts", "run_id")).alias("names"))
    return (latest.select(F.explode(F.split("names", ",", -1)).alias("keyword"))
            .select(F.trim("keyword").alias("keyword")).where("keyword <> ''"))


def keyword_review(listings: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Per community: whether a keyword follows it, posts from it, and posts elsewhere naming it.

    Covers every keyword and every community that a post comes from or mentions.  Each post
    counts as last fetched; names compare without regard to ASCII case.  A post gives one row per
    distinct name in it, and these are summed within each task before the shuffle, so a community
    that holds most posts needs no special care.
    """
    home = ascii_lower("subreddit")
    names = F.array_compact(F.array_distinct(
        F.concat(F.array(home), mentioned("title"), mentioned("selftext"))))
    seen = (latest_posts(listings).where("post_id is not null")
            .select(home.alias("home"), F.explode(names).alias("community"))
            .select("community", F.lit(False).alias("followed"),
                    F.col("community").eqNullSafe(F.col("home")).cast("bigint").alias("posts"))
            .withColumn("mentions", 1 - F.col("posts")))
    none = F.lit(0).cast("bigint")
    keywords = followed_keywords(dag_runs).select(
        ascii_lower("keyword").alias("community"), F.lit(True).alias("followed"),
        none.alias("posts"), none.alias("mentions"))
    return seen.unionByName(keywords).groupBy("community").agg(
        F.max("followed").alias("followed"), F.sum("posts").alias("posts"),
        F.sum("mentions").alias("mentions"))


def _duck_lower(text: str) -> str:
    return f"translate({text}, '{UPPER_ASCII}', '{LOWER_ASCII}')"


# Expected-result SQL (DuckDB) of the review.  A text is cut at its slashes: a mention is a piece
# that ends in a lone 'r', followed by one that begins with a name.
KEYWORD_REVIEW_SQL = f"""
WITH keywords AS (
  SELECT DISTINCT {_duck_lower('trim(k)')} AS community FROM (
    SELECT unnest(string_split(default_names, ',')) AS k FROM (
      SELECT default_names FROM dag_runs WHERE dag_id = '{SEARCH_DAG}' AND default_names IS NOT NULL
      ORDER BY logical_ts DESC, run_id DESC LIMIT 1))
  WHERE trim(k) <> ''
), posts AS (
  SELECT {V.duck_json_read('c', '$.data.id', 'string')} AS post_id,
         {_duck_lower(V.duck_json_read('c', '$.data.subreddit', 'string'))} AS home,
         string_split({_duck_lower(V.duck_json_read('c', '$.data.title', 'string'))}, '/') AS title,
         string_split({_duck_lower(V.duck_json_read('c', '$.data.selftext', 'string'))}, '/') AS body
  FROM ({DUCK_CHILD_ROWS_SQL}) WHERE reason IS NULL AND post_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, listing_id DESC, pos) = 1
), pieces AS (
  SELECT post_id, home, unnest(title[:-2]) AS piece, unnest(title[2:]) AS following FROM posts
  UNION ALL
  SELECT post_id, home, unnest(body[:-2]), unnest(body[2:]) FROM posts
), found AS (
  SELECT DISTINCT post_id, home, regexp_extract(following, '^[a-z0-9_]+') AS community FROM pieces
  WHERE regexp_matches(piece, '(^|[^a-z0-9_])r$') AND regexp_matches(following, '^[a-z0-9_]')
), counted AS (
  SELECT home AS community, 1 AS posts, 0 AS mentions FROM posts WHERE home IS NOT NULL
  UNION ALL
  SELECT community, 0, 1 FROM found WHERE home IS DISTINCT FROM community
  UNION ALL
  SELECT community, 0, 0 FROM keywords
)
SELECT community, community IN (SELECT community FROM keywords) AS followed,
       CAST(sum(posts) AS BIGINT) AS posts, CAST(sum(mentions) AS BIGINT) AS mentions
FROM counted GROUP BY community
"""
