"""Column names that cannot clash with those of the documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, results: Sequence[str] = ()) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """``df`` with its columns called ``in0``, ``in1``, ..., so that work columns clash with none.

    Also returned: the new name of each column, and the expressions that give the columns
    their names back, without those that a column of ``results`` replaces.  Names compare as
    Spark compares them, without regard to case.
    """
    inside = {name: f"in{i}" for i, name in enumerate(df.columns)}
    replaced = {name.lower() for name in results}
    back = [F.col(new).alias(old) for old, new in inside.items() if old.lower() not in replaced]
    return df.toDF(*inside.values()), inside, back
