"""Term search over lake posts: a term table, document frequencies and ranked search.

A post is a distinct URL; its versions are the distinct (TITLE, TEXT) pairs
it was seen with.  The term table holds, per (term, url), the largest number
of occurrences of the term in any one version, so repeat sightings never
raise a frequency.  Searches are conjunctive: a post must hold every term of
the query, and is scored by the sum of its term frequencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.text import term_counts, terms
from postwave.sources.lake import LAKE_SCAN_SQL

DEFAULT_K = 10

INDEX_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("tf", T.LongType()),
])


def search_index(lake: DataFrame) -> DataFrame:
    """(term, url, tf) over the titles and texts of posts with a URL."""
    # The versions of a post are gathered as texts, and its terms are merged in one row.  So no
    # row per post and term is shuffled or held before the result.
    posts = (lake.filter(F.col("URL").isNotNull()).groupBy(F.col("URL").alias("url"))
             .agg(F.collect_set(F.struct("TITLE", "TEXT")).alias("versions")))
    counts = posts.select("url", F.array_sort(F.flatten(F.transform(
        "versions", lambda v: term_counts(v["TITLE"], v["TEXT"])))).alias("counts"))
    # Sorted by term and count, the last entry of a term has its largest count.
    largest = F.filter("counts", lambda c, i: ~c["term"].eqNullSafe(
        F.get("counts", i + 1)["term"]))
    return counts.select("url", F.inline(largest)).select(
        "term", "url", F.col("n").cast("bigint").alias("tf"))


def asked_terms(requests: DataFrame) -> DataFrame:
    """The distinct terms of all search requests."""
    return requests.select(F.explode(terms("query")).alias("term")).distinct()


def term_document_frequency(index: DataFrame) -> DataFrame:
    """Per term: posts holding it and its total frequency."""
    return index.groupBy("term").agg(F.count(F.lit(1)).alias("docs"),
                                     F.sum("tf").cast("bigint").alias("occurrences"))


def matching_posts(asked: DataFrame, index: DataFrame) -> DataFrame:
    """The rows of ``asked`` with every post that holds all their ``qterms``, and its score.

    The asked terms of a post are gathered once for all requests.  A request looks only at posts
    that hold its longest term, which is seldom a common one.
    """
    wanted = asked.select(F.explode("qterms").alias("term")).distinct()
    posts = (index.join(wanted, "term", "left_semi").groupBy("url")
             .agg(F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("held")))
    longest = F.array_max(F.transform("qterms", lambda t: F.struct(F.length(t), t.alias("term"))))
    found = (posts.select("url", "held", F.explode(F.map_keys("held")).alias("term"))
             .join(asked.withColumn("term", longest["term"]), "term"))
    # A term that the post lacks makes the sum null.
    score = F.aggregate("qterms", F.lit(0).cast("bigint"), lambda sum_, t: sum_ + F.col("held")[t])
    return found.select(*asked.columns, "url", score.alias("score")).where("score is not null")


def post_search(requests: DataFrame, index: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Top-k posts holding all terms of each request, by summed tf then URL."""
    req = (requests
           .select("request_id", F.array_distinct(terms("query")).alias("qterms"),
                   F.coalesce(F.col("k"), F.lit(default_k)).alias("k_eff"))
           .filter((F.col("k_eff") >= 1) & (F.size("qterms") >= 1)))
    hits = matching_posts(req, index).select("request_id", "k_eff", "url", "score")
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), F.asc("url"))
    # A literal bound (the largest k asked) lets Spark keep at most that many
    # rows per request in each task before the shuffle; each request's own k
    # is applied after.
    largest_k = req.agg(F.max("k_eff")).first()[0] or 0
    return (hits.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= F.lit(largest_k))
            .filter(F.col("rank") <= F.col("k_eff"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "url",
                    F.col("score").cast("bigint").alias("score")))


# Expected-result SQL (DuckDB) of the term table.
DUCK_TERMS = "regexp_extract_all(coalesce({c}, ''), '[\\p{{L}}\\p{{N}}]+')"


def index_sql(lake_sql: str) -> str:
    """DuckDB: the term table of the posts that ``lake_sql`` selects."""
    return f"""
WITH versions AS (
  SELECT DISTINCT URL, TITLE, TEXT FROM ({lake_sql}) WHERE URL IS NOT NULL
), words AS (
  SELECT URL, TITLE, TEXT, lower(unnest(list_concat({DUCK_TERMS.format(c='TITLE')},
                                                    {DUCK_TERMS.format(c='TEXT')}))) AS term
  FROM versions
), per_version AS (
  SELECT URL, TITLE, TEXT, term, count(*) AS n FROM words GROUP BY ALL
)
SELECT term, URL AS url, max(n) AS tf FROM per_version GROUP BY term, URL
"""


SEARCH_INDEX_SQL = index_sql(LAKE_SCAN_SQL)
TERM_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS docs, sum(tf)::BIGINT AS occurrences FROM ({SEARCH_INDEX_SQL}) GROUP BY term
"""
POST_SEARCH_SQL = f"""
WITH idx AS ({SEARCH_INDEX_SQL}),
req AS (
  SELECT request_id, coalesce(k, {DEFAULT_K}) AS k_eff,
         list_distinct(list_transform({DUCK_TERMS.format(c='query')}, lambda x: lower(x))) AS qterms
  FROM search_requests
), req_terms AS (
  SELECT request_id, k_eff, len(qterms) AS nterms, unnest(qterms) AS term
  FROM req WHERE k_eff >= 1 AND len(qterms) >= 1
), hits AS (
  SELECT r.request_id, i.url, count(*) AS matched, sum(i.tf) AS score,
         any_value(r.nterms) AS nterms, any_value(r.k_eff) AS k_eff
  FROM req_terms r JOIN idx i ON r.term = i.term GROUP BY r.request_id, i.url
), ranked AS (
  SELECT request_id, url, score, k_eff,
         row_number() OVER (PARTITION BY request_id ORDER BY score DESC, url) AS rank
  FROM hits WHERE matched = nterms
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, url, CAST(score AS BIGINT) AS score
FROM ranked WHERE rank <= k_eff
"""


def search_request_log(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Per request: whether its query has a term, and how many posts hold all its terms."""
    asked = requests.select("request_id", F.array_distinct(terms("query")).alias("qterms"))
    matches = (matching_posts(asked, index).groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("matches")))
    return asked.join(matches, "request_id", "left").select(
        "request_id", (F.size("qterms") > 0).alias("has_terms"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


# Expected-result SQL (DuckDB) of the request log.
SEARCH_REQUEST_LOG_SQL = f"""
WITH req AS (
  SELECT request_id,
         list_distinct(list_transform({DUCK_TERMS.format(c='query')}, lambda x: lower(x))) AS qterms
  FROM search_requests
), hits AS (
  SELECT request_id, url FROM (SELECT request_id, len(qterms) AS n, unnest(qterms) AS term FROM req)
  JOIN ({SEARCH_INDEX_SQL}) USING (term) GROUP BY request_id, n, url HAVING count(*) = n
)
SELECT r.request_id, len(r.qterms) > 0 AS has_terms, count(h.url) AS matches
FROM req r LEFT JOIN hits h USING (request_id) GROUP BY ALL
"""
