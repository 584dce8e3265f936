"""Lake scan: read every lake folder with its own file types and conform the rows.

Different folders of the lake were written with different physical types
(DOUBLE or FLOAT scores, BIGINT or INT subscriber counts).  Reading them with
one declared schema fails, so each folder is read with the types its files
hold and cast to the declared nullable lake columns; values that do not fit
become null instead of failing the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.functions.times import day_bucket
from postwave.operators.ordering import cluster_for_write
from postwave.schemas import LAKE_COLUMNS
from postwave.sources.tables import table_path

LAKE_FOLDERS = ("lake_posts", "lake_posts_legacy")
# Types that hold every number of a column whose files disagree.
WIDEST = {T.FloatType(): T.DoubleType(), T.IntegerType(): T.LongType()}


def conform_column(df: DataFrame, name: str, dtype) -> Column:
    """The declared column ``name`` of ``df``: cast when the file type differs, null when absent."""
    present = {f.name: f.dataType for f in df.schema.fields}
    if name not in present:
        return F.lit(None).cast(dtype).alias(name)
    if present[name] == dtype:
        return df[name].alias(name)
    return df[name].try_cast(dtype).alias(name)


def lake_conform(df: DataFrame) -> DataFrame:
    """Select the 14 declared lake columns in declared order, with declared types."""
    return df.select([conform_column(df, n, t) for n, t in LAKE_COLUMNS])


def lake_folders(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in LAKE_FOLDERS]


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """A lake folder with every column that any of its files has.

    Files that disagree on a column's type are read with the declared columns alone, each
    number in its widest form.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except Py4JJavaError as e:
        if "CANNOT_MERGE" not in str(e.java_exception):
            raise
    return spark.read.schema(T.StructType(
        [T.StructField(n, WIDEST.get(t, t)) for n, t in LAKE_COLUMNS])).parquet(path)


def read_declared(spark: SparkSession, path: str) -> DataFrame:
    """The declared columns of a lake folder, each number in its widest form.

    Types come from one file's footer, and Spark widens the numbers of other files, so the
    footers of a large folder aren't all read before a query starts.  A column that the one
    file lacks is read with its declared type from those that have it.
    """
    one = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    types = [(n, one.get(n, t)) for n, t in LAKE_COLUMNS]
    return spark.read.schema(T.StructType(
        [T.StructField(n, WIDEST.get(t, t)) for n, t in types])).parquet(path)


def lake_scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All rows of all lake folders, conformed; repeated rows stay."""
    frames = [lake_conform(read_declared(spark, p)) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def lake_conform_report(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """Per lake folder and column: file type, declared type and the values conforming loses.

    ``sources`` maps a source name to its folder.  One aggregation pass per
    folder counts the non-null values before and after conforming.
    """
    declared = dict(LAKE_COLUMNS)
    reports = []
    for source, path in sources.items():
        raw = read_folder(spark, path)
        present = {f.name: f.dataType for f in raw.schema.fields}
        names = list(declared) + [n for n in present if n not in declared]
        aggs = []
        for n in names:
            if n in present:
                aggs.append(F.count(raw[n]).alias(f"in_{n}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"in_{n}"))
            if n in declared:
                aggs.append(F.count(conform_column(raw, n, declared[n])).alias(f"out_{n}"))
        counts = raw.agg(*aggs)
        entries = []
        for n in names:
            out_col = F.col(f"out_{n}") if n in declared else F.lit(None).cast("bigint")
            entries.append(F.struct(
                F.lit(n).alias("column_name"),
                F.lit(present[n].simpleString() if n in present else None)
                 .cast("string").alias("file_type"),
                F.lit(declared[n].simpleString() if n in declared else None)
                 .cast("string").alias("declared_type"),
                F.col(f"in_{n}").alias("non_null_in"),
                out_col.alias("non_null_out"),
            ))
        reports.append(
            counts.select(F.lit(source).alias("source"), F.explode(F.array(*entries)).alias("e"))
            .select("source", "e.*")
            .withColumn("lost", F.col("non_null_in") - F.col("non_null_out")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Expected-result SQL (DuckDB) of the lake scan over the two lake tables.
LAKE_SCAN_SQL = """
SELECT filename, CAST(SCORE AS FLOAT) AS SCORE, SUBREDDIT, ETL_DATE, TITLE, TEXT,
       SUBREDDIT_TYPE, TRY_CAST(SUBREDDIT_SUBSCRIBER_COUNT AS INTEGER) AS SUBREDDIT_SUBSCRIBER_COUNT,
       URL, TS, CAST(VOTE_RATIO AS FLOAT) AS VOTE_RATIO, TOPIC, USER_NAME, CAST(WLS AS FLOAT) AS WLS
FROM lake_posts
UNION ALL
SELECT filename, CAST(SCORE AS FLOAT) AS SCORE, SUBREDDIT, ETL_DATE, TITLE, TEXT,
       SUBREDDIT_TYPE, TRY_CAST(SUBREDDIT_SUBSCRIBER_COUNT AS INTEGER) AS SUBREDDIT_SUBSCRIBER_COUNT,
       URL, TS, CAST(VOTE_RATIO AS FLOAT) AS VOTE_RATIO, TOPIC, USER_NAME, CAST(WLS AS FLOAT) AS WLS
FROM lake_posts_legacy
"""


def _conform_report_sql() -> str:
    """DuckDB: per lake table and column, file type, declared type and values lost."""
    declared = ", ".join(f"('{n}', '{t.simpleString()}')" for n, t in LAKE_COLUMNS)
    spark_names = ("CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' "
                   "WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
                   "WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
                   "ELSE lower(data_type) END")
    parts = []
    for i, source in enumerate(("lake_posts", "lake_posts_legacy")):
        conformed = LAKE_SCAN_SQL.split("UNION ALL")[i]
        parts.append(f"""
SELECT '{source}' AS source, c.column_name, c.file_type, d.declared_type,
       coalesce(i.n, 0) AS non_null_in,
       CASE WHEN d.declared_type IS NOT NULL THEN coalesce(o.n, 0) END AS non_null_out
FROM (SELECT column_name, {spark_names} AS file_type FROM information_schema.columns
      WHERE table_name = '{source}') c
FULL JOIN (SELECT * FROM (VALUES {declared}) v(column_name, declared_type)) d USING (column_name)
LEFT JOIN (SELECT column_name, count(*) AS n FROM
           (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {source}) ON COLUMNS(*)
            INTO NAME column_name VALUE v) GROUP BY column_name) i USING (column_name)
LEFT JOIN (SELECT column_name, count(*) AS n FROM
           (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM ({conformed})) ON COLUMNS(*)
            INTO NAME column_name VALUE v) GROUP BY column_name) o USING (column_name)""")
    body = " UNION ALL ".join(parts)
    return (f"SELECT source, column_name, file_type, declared_type, non_null_in, non_null_out, "
            f"non_null_in - non_null_out AS lost FROM ({body})")


# Expected-result SQL (DuckDB) of the conform report.
LAKE_CONFORM_SQL = _conform_report_sql()


def rebuild_by_day(spark: SparkSession, lake: DataFrame, folder: str,
                   compression: str = "zstd") -> DataFrame:
    """Write the distinct lake rows to ``folder``, split by UTC load day, and read it back.

    ``date`` is the load day; rows without one are kept under a null day.
    """
    rows = lake.distinct().withColumn("date", day_bucket("ETL_DATE").cast("date"))
    (cluster_for_write(rows, "date").write.option("compression", compression)
     .partitionBy("date").parquet(folder))
    return spark.read.schema(rows.schema).parquet(folder)
