"""Plain (unversioned) catalog tables: create them and append by name or by position."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.functions.numbers import cast_to_schema
from postwave.operators.ordering import cluster_for_write, limit_partitions, order_desc
from postwave.schemas import AUTHOR_TABLE, DAY_AUTHOR_TABLE, SUMMARY_TABLES, SummaryTable


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def create_table(spark: SparkSession, namespace: str, spec: SummaryTable, location: str,
                 partitioned: bool = True) -> str:
    """Create a Parquet table of ``spec`` at ``location`` if absent; returns its name."""
    name = f"`{namespace}`.`{spec.name}`"
    parts = f" PARTITIONED BY (`{spec.partition_by}`)" if partitioned and spec.partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl_columns()}) USING parquet"
              f"{parts} LOCATION '{location}'")
    return name


def append_by_name(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` matching columns by name, cast to the table's types.

    A partitioned Parquet table lists its partition columns last, so columns
    are arranged in the table's own order before the positional insert.
    """
    target = spark.table(table)
    partition_cols = [c.name for c in spark.catalog.listColumns(table.replace("`", ""))
                      if c.isPartition]
    rows = cast_to_schema(df, target.schema)
    for col in partition_cols:
        rows = cluster_for_write(rows, col)
    rows.write.insertInto(table)


def append_by_position(spark: SparkSession, df: DataFrame, table: str,
                       declared: list[str]) -> None:
    """Append ``df`` whose columns are in ``declared`` order, whatever they are called."""
    append_by_name(spark, df.toDF(*declared), table)


def append_summaries(spark: SparkSession, summaries: dict[str, DataFrame], root: str,
                     namespace: str) -> DataFrame:
    """Create the five summary tables if absent, append one run's rows, and read them back.

    Four summaries are appended by column position and the day-and-author one by name.  The
    author ranking lands in at most two files.  Each row tells its table; a column that the
    table lacks is null.
    """
    create_namespace(spark, namespace)
    frames = []
    for spec in SUMMARY_TABLES:
        table = create_table(spark, namespace, spec, f"{root}/{spec.name}",
                             partitioned=spec is not AUTHOR_TABLE)
        rows = summaries[spec.name]
        if spec is AUTHOR_TABLE:
            rows = limit_partitions(order_desc(rows, "count", "USER_NAME"), 2)
        if spec is DAY_AUTHOR_TABLE:
            append_by_name(spark, rows, table)
        else:
            append_by_position(spark, rows, table, spec.names)
        held = spark.table(table)
        frames.append(held.select(
            F.lit(spec.name).alias("table_name"),
            *[(F.col(c) if c in held.columns else F.lit(None)).cast(t).alias(c)
              for c, t in (("date", "timestamp"), ("USER_NAME", "string"), ("topic", "string"),
                           ("count", "int"), ("AVG_SCORE", "double"))]))
    return reduce(DataFrame.unionByName, frames)
