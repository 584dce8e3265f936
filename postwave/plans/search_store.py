"""The stored search index: term tables in buckets by term, grown by segments.

An update adds the term table of the new posts as a segment of its own, instead of building the
index anew.  Reading merges the segments: of several frequencies of a term in a post the largest
counts, which is also what one build over all versions of the post gives.  Within a segment the
rows lie in buckets by a hash of their term, so a search reads only the buckets of its terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.operators.search import INDEX_SCHEMA, index_sql, search_index
from postwave.operators.stats import DUCKDB_DAY
from postwave.session import fresh_folder, shared_root
from postwave.sources.lake import LAKE_SCAN_SQL

BUCKETS = 64
SEGMENT, BUCKET = "segment", "bucket"
STORED_SCHEMA = T.StructType([*INDEX_SCHEMA.fields, T.StructField(SEGMENT, T.IntegerType()),
                              T.StructField(BUCKET, T.IntegerType())])
BUILT_SCHEMA = "state string, folder string"


def term_bucket(term: str = "term") -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def store_segment(index: DataFrame, folder: str, segment: int) -> None:
    """Store a term table as one segment; storing a segment again replaces it."""
    (index.select("*", F.lit(segment).alias(SEGMENT), term_bucket().alias(BUCKET))
     .hint("rebalance", F.col(BUCKET)).sortWithinPartitions(BUCKET, "term")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SEGMENT, BUCKET).parquet(folder))


def read_index(spark: SparkSession, folder: str, asked: DataFrame | None = None,
               segment: int | None = None) -> DataFrame:
    """The term table over all segments, or only the rows of the terms in ``asked``.

    ``asked`` has a column ``term``; buckets that none of its terms falls into aren't read.
    With ``segment``, only that one is read; it has one row per term and post already, so
    nothing is merged.
    """
    if segment is not None:
        return _stored_rows(spark, folder, asked).where(F.col(SEGMENT) == segment).select(
            *INDEX_SCHEMA.names)
    return merge_segments(_stored_rows(spark, folder, asked)).select(*INDEX_SCHEMA.names)


def _stored_rows(spark: SparkSession, folder: str, asked: DataFrame | None = None) -> DataFrame:
    rows = spark.read.schema(STORED_SCHEMA).parquet(folder)
    if asked is None:
        return rows
    buckets = [r[0] for r in asked.select(term_bucket()).distinct().collect()]
    return rows.where(F.col(BUCKET).isin(buckets)).join(asked.select("term"), "term", "left_semi")


def merge_segments(rows: DataFrame, updated: int = 0) -> DataFrame:
    """One row per term and post; ``tf_before`` is its frequency before segment ``updated``."""
    # A task seldom reads an entry twice, so merging before the shuffle would only fill memory.
    return rows.repartition("term", "url").groupBy("term", "url").agg(
        F.max("tf").alias("tf"),
        F.max(F.when(F.col(SEGMENT) < updated, F.col("tf"))).alias("tf_before"))


def update_index(spark: SparkSession, posts: DataFrame, folder: str, segment: int) -> DataFrame:
    """Add new posts to the index as ``segment`` and return the index after the update.

    ``tf_before`` is null for entries that the update made.  Adding posts that the index has
    already, under any segment, changes no entry.
    """
    store_segment(search_index(posts), folder, segment)
    return merge_segments(_stored_rows(spark, folder), segment)


def _lake_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """What tells one state of the lake from another: its files, their sizes and times."""
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
              .select("path", "length", "modificationTime") for p in paths]
    files, mark = reduce(DataFrame.unionByName, listed).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{files}:{mark}"


def lake_index(spark: SparkSession, lake: DataFrame, paths: Sequence[str]) -> str:
    """The folder of the index of the lake in ``paths``, built only if the lake has changed.

    The whole index is segment 0.  A list of finished indexes lies beside them in the shared
    folder, so that searches of any session find the one that fits the lake's present files.
    """
    state, built = _lake_state(spark, paths), f"{shared_root(spark)}/postwave/search-indexes"
    try:
        known = spark.read.schema(BUILT_SCHEMA).parquet(built).where(F.col("state") == state).first()
    except AnalysisException:  # no index was built yet
        known = None
    if known:
        return known.folder
    folder = fresh_folder(spark, "search-index")
    store_segment(search_index(lake), folder, 0)
    spark.range(1).select(F.lit(state).alias("state"), F.lit(folder).alias("folder")).write.mode(
        "append").parquet(built)
    return folder


# Expected-result SQL (DuckDB): the index after the newest load day's posts were added to it.
_EARLIER_SQL = f"""
SELECT * EXCLUDE (day) FROM (SELECT *, {DUCKDB_DAY} AS day FROM ({LAKE_SCAN_SQL}))
WHERE day IS DISTINCT FROM (SELECT max({DUCKDB_DAY}) FROM ({LAKE_SCAN_SQL})) OR day IS NULL
"""
SEARCH_INDEX_UPDATE_SQL = f"""
SELECT term, url, a.tf, b.tf AS tf_before
FROM ({index_sql(LAKE_SCAN_SQL)}) a LEFT JOIN ({index_sql(_EARLIER_SQL)}) b USING (term, url)
"""
