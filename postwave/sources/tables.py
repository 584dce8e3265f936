"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _literal(value, dtype: T.DataType) -> F.Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    if isinstance(dtype, T.MapType):
        pairs = []
        for k, v in value.items():
            pairs += [_literal(k, dtype.keyType), _literal(v, dtype.valueType)]
        return F.create_map(*pairs).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame of ``rows`` built from literals inside the JVM.

    Used for metadata such as log events and per-table reports: it needs no
    Python worker, unlike a DataFrame built from a Python list.
    """
    if not rows:
        return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in schema.fields])
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
