"""Exact ranked search of many documents for a set of queries, with bounds from sketches.

A document's impact of a term is the part of the score that depends on the document.  All its
impacts are folded into a short row: each term falls on one coordinate, which keeps the largest
impact.  Looking up a query's terms there never gives less than the true score.  Documents are
rescored exactly in the order of these bounds, until the next bound is below the score that the
worst of the best documents has so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.byte_terms import LETTERS_AND_DIGITS, split_terms
from postwave.llm.text_arrays import ranges

COORDINATES = 2048
# Documents are worked on in slices; a short one counts as this many bytes, because it takes a
# column of the sketches all the same.
SLICE_BYTES, LEAST_BYTES = 1 << 20, 2048
# Queries that are looked up together; each block of them reads the documents once.
QUERIES_AT_ONCE = 1000
RESCORED_AT_ONCE = 64
STATISTICS = "term int, n bigint"
FOUND = "query bigint, rank int, id bigint, score bigint"
DOCUMENTS, WORDS = -1, -2


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Counter]]]:
    """Stretches of rows with their term counts, each of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in ranges((len(t or b"") + LEAST_BYTES for t in texts), SLICE_BYTES):
            yield (batch.slice(start, end - start),
                   [Counter(split_terms(t, LETTERS_AND_DIGITS)) for t in texts[start:end]])


def collection_statistics(texts: DataFrame, terms: Sequence[bytes]) -> tuple[int, int, list[int]]:
    """Documents with a term, terms in all of them, and the documents that hold each of ``terms``.

    Only the terms of the queries are counted, so what the driver receives has their number.
    """
    number = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for _, counted in _slices(batches):
            seen[DOCUMENTS] += sum(map(bool, counted))
            seen[WORDS] += sum(c.total() for c in counted)
            seen.update(number[t] for c in counted for t in c.keys() & number.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int32()), pa.array(list(seen.values()), pa.int64())],
            ["term", "n"])

    found = dict(texts.select("text").mapInArrow(count, STATISTICS)
                 .groupBy("term").agg(F.sum("n")).collect())
    return (found.get(DOCUMENTS, 0), found.get(WORDS, 0),
            [found.get(i, 0) for i in range(len(terms))])


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(times: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """The part of a term's score that depends on the document, in whole numbers."""
    norm = 50 + (50 * lengths * documents) // max(words, 1)
    return (1_000_000_000 * times) // (1000 * times + 20 * norm)


class Queries:
    """A block of queries: each one's distinct terms, and the weight of every term."""

    def __init__(self, queries: Sequence[tuple[int, list[bytes]]], documents: int, words: int,
                 terms: Sequence[bytes], holding: Sequence[int]):
        self.documents, self.words = documents, words
        self.number = {t: i for i, t in enumerate(terms)}
        self.names = [name for name, _ in queries]
        self.terms = [np.array([self.number[t] for t in own]) for _, own in queries]
        self.weights = np.array([term_weight(documents, n) for n in holding], np.int64)
        self.starts = np.cumsum([0, *map(len, self.terms)])[:-1]
        self.all_terms = np.concatenate(self.terms)


def _coordinates(terms: Iterator[bytes], count: int) -> np.ndarray:
    return np.fromiter(map(hash, terms), np.int64, count) % COORDINATES


class BestDocuments:
    """The highest-scoring documents of every query among those shown so far."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.scores = [np.zeros(0, np.int64) for _ in queries.names]
        self.ids = [np.zeros(0, np.int64) for _ in queries.names]
        self.fold = _coordinates(iter(queries.number), len(queries.number))

    def add(self, ids: np.ndarray, counted: list[Counter]) -> None:
        """Show documents by their ids and term counts."""
        q, sizes = self.queries, np.array([len(c) for c in counted])
        owner = np.repeat(np.arange(len(counted)), sizes)
        times = np.fromiter(chain.from_iterable(c.values() for c in counted), np.int64, sizes.sum())
        lengths = np.bincount(owner, times, len(counted)).astype(np.int64)
        held = impacts(times, lengths[owner], q.documents, q.words)
        sketch = np.zeros((COORDINATES, len(counted)), np.int64)
        at = _coordinates(chain.from_iterable(counted), len(owner))
        np.maximum.at(sketch, (at, owner), held)
        looked_up = sketch[self.fold[q.all_terms]] * q.weights[q.all_terms][:, None]
        bounds = np.add.reduceat(looked_up, q.starts, axis=0)

        asked = np.fromiter(map(q.number.get, chain.from_iterable(counted), repeat(-1)),
                            np.int64, len(owner))
        known = asked >= 0
        exact = np.zeros((len(q.number), len(counted)), np.int64)
        exact[asked[known], owner[known]] = held[known] * q.weights[asked[known]]
        for query, bound in enumerate(bounds):
            self._rescore(query, bound, exact, ids)

    def _rescore(self, query: int, bound: np.ndarray, exact: np.ndarray, ids: np.ndarray) -> None:
        """Score documents from the highest bound down, until none left can be among the best."""
        possible = np.flatnonzero(bound >= self._least(query))
        possible = possible[np.argsort(-bound[possible], kind="stable")]
        for start in range(0, len(possible), RESCORED_AT_ONCE):
            part = possible[start:start + RESCORED_AT_ONCE]
            # A document whose bound equals the least score may still win by its smaller id.
            if bound[part[0]] < self._least(query):
                return
            score = exact[self.queries.terms[query]][:, part].sum(axis=0)
            score = np.concatenate([self.scores[query], score])
            named = np.concatenate([self.ids[query], ids[part]])
            best = np.lexsort((named, -score))[:self.k]
            best = best[score[best] > 0]
            self.scores[query], self.ids[query] = score[best], named[best]

    def _least(self, query: int) -> int:
        held = self.scores[query]
        return int(held[-1]) if len(held) == self.k else 1

    def rows(self) -> pa.RecordBatch:
        sizes = [len(s) for s in self.scores]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes), pa.int32()),
             pa.array([name for name, n in zip(self.queries.names, sizes) for _ in range(n)],
                      pa.int64()),
             pa.array(np.concatenate(self.ids)), pa.array(np.concatenate(self.scores))],
            ["number", "query", "id", "score"])


def _search_block(texts: DataFrame, queries: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    terms = sorted(set(chain.from_iterable(own for _, own in queries)))
    documents, words, holding = collection_statistics(texts, terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(Queries(queries, documents, words, terms, holding), k)
        for rows, counted in _slices(batches):
            best.add(rows.column("id").to_numpy(), counted)
        yield best.rows()

    found = texts.where("id is not null").mapInArrow(
        search, "number int, query bigint, id bigint, score bigint")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))


def _blocks(asked: DataFrame, size: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The ids and distinct terms of queries that have terms, in lists of up to ``size``."""
    rows = ((r["name"], sorted(set(split_terms(r["text"], LETTERS_AND_DIGITS))))
            for r in asked.toLocalIterator())
    named = ((name, terms) for name, terms in rows if terms)
    while block := list(islice(named, size)):
        yield block


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id",
                  query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Columns: the query's id, ``rank`` from 1, the document's id and ``score``; equal scores go by
    ascending document id.  Whole texts count, and all documents are searched.  The queries are
    a given set, which the driver reads in blocks; a block costs two passes over the documents.
    Null texts have no terms; a query without terms has no rows.  A document without an id
    counts in the statistics but can't be returned.  Repeated rows are ranked each on its own,
    and so are queries that share an id.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"),
                        F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id).alias("name"), F.col(text).cast("binary").alias("text"))
    found = texts.sparkSession.createDataFrame([], FOUND)
    for block in _blocks(asked, QUERIES_AT_ONCE):
        found = found.unionByName(_search_block(texts, block, k))
    return found.select(F.col("query").alias(query_id), "rank", F.col("id").alias(doc_id), "score")
