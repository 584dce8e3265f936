"""Numeric conversions that behave the same whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN, INT_MAX = -2**31, 2**31 - 1


def checked_int(col: Column | str, what: str = "count") -> Column:
    """Narrow to INT, failing the job when a value is outside the 32-bit range."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} beyond the int range: "),
                                              c.cast("string")))).cast("int"))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` cast to its types; BIGINT to INT is checked."""
    source = {f.name: f.dataType for f in df.schema}

    def conform(name: str, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.IntegerType) and isinstance(source.get(name), T.LongType):
            return checked_int(name, name).alias(name)
        return F.col(name).cast(dtype).alias(name)

    return df.select([conform(f.name, f.dataType) for f in schema.fields])
