"""Comparing Spark results with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["dag_runs", "listings", "topic_records", "lake_posts", "lake_posts_legacy",
          "search_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def canon(rows, digits: int = 6):
    """Rows as sorted tuples, floats rounded, NaN and None made equal."""
    def norm(v):
        if v is None:
            return None
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    return [tuple(r) for r in con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()]


def assert_same(df, con, sql: str, digits: int = 6):
    cols = [f'"{c}"' for c in df.columns]
    got, want = canon(spark_rows(df), digits), canon(duck_rows(con, sql, cols), digits)
    assert len(got) == len(want)
    assert got == want
