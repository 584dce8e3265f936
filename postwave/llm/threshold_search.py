"""Exact top-k inner-product search by Fagin's threshold algorithm.

Vectors are dealt into blocks, and a block holds one list per dimension, sorted by value.  A
query walks all lists from the end that suits the sign of its component.  Every vector met is
scored in full; the walk stops once no unseen vector could beat the kth best score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
FIRST_STEP = 16


class SortedLists:
    """A block of integer vectors with its sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.rising, axis=1)

    def top(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) for ``query`` without the row ``own``; ties to smaller ids."""
        n = len(self.ids)
        axes = np.flatnonzero(query)
        query_part, falls = query[axes], query[axes] > 0
        seen = np.zeros(n, bool)
        seen[self.ids == own] = True
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_STEP
        while depth < n:
            end = min(n, depth + step)
            met = np.where(falls[:, None], self.rising[axes, n - end:n - depth],
                           self.rising[axes, depth:end]) if len(axes) else np.arange(depth, end)
            fresh = np.zeros(n, bool)
            fresh[met] = True
            fresh = np.flatnonzero(fresh & ~seen)
            seen[fresh] = True
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            bound = query_part @ np.where(falls, self.values[axes, n - end], self.values[axes, end - 1])
            # An unseen vector that reaches the bound could still win a tie by its id.
            if len(rows) == k and len(axes) and scores[-1] > bound:
                break
            depth, step = end, step * 2
        return list(zip(scores.tolist(), self.ids[rows].tolist()))


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(
                x.cast("double") * scale).cast("long")).alias("vector")))


def _matrix(column: Sequence[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for row, values in enumerate(column):
        out[row, :len(values)] = values
    return out


def _search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, block = left.column("vector").to_pylist(), right.column("vector").to_pylist()
        found: list[tuple[int, int, int]] = []
        if queries and block:
            width = max(map(len, queries + block))
            lists = SortedLists(right.column("vec_id").to_numpy(), _matrix(block, width))
            for own, query in zip(left.column("vec_id").to_pylist(), _matrix(queries, width)):
                found += [(own, i, s) for s, i in lists.top(query, own, k)]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` best inner products over all vectors but its own row.

    Both sides have ``vec_id`` (long) and ``vector`` (integers); shorter vectors count as
    filled up with zeros.  Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id.  Rows without a vec_id take no part.  Every block of queries meets every
    block of vectors in a task of its own, and a block hands on ``k`` rows a query.
    """
    vectors, queries = (d.where("vec_id is not null").select("vec_id", "vector")
                        for d in (vectors, queries))
    blocks = 1 + vectors.count() // BLOCK_ROWS
    query_blocks = 1 + queries.count() // QUERY_ROWS

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast(
                    "array<bigint>"))))

    keys = ["query_block", "block"]
    found = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
