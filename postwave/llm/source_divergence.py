"""How far the sources of a language differ from each other in the words that they use.

Texts are cut into terms by one translation table and counted document by document.  Counts are
kept sparse: a source has a count only for the terms that it uses, and the terms that it lacks
enter the sums through the smoothed frequency that all of them share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.byte_terms import LETTERS, split_terms
from postwave.llm.text_arrays import ranges
from postwave.session import reliable_checkpoint

LEAST_DOCUMENTS = 3
TERMS_REPORTED = 200
SLICE_BYTES = 1 << 21
# Rows of counts that a task holds before it hands them on, combined.
ROWS_HELD = 1_000_000
TERMS_AT_ONCE = 20_000
COUNTS = "lang string, source string, term binary, n bigint, docs bigint"


def _combined(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(["lang", "source", "term"]).aggregate(
        [("n", "sum"), ("docs", "sum")])
    return sums.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(
        ["lang", "source", "term", "n", "docs"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in stretches of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_pylist()
        for start, end in ranges(sizes, SLICE_BYTES):
            yield batch.slice(start, end - start)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, combined within the task.

    Every document also counts one null term, so that a source without terms is seen.
    """
    held, rows = [], 0
    for batch in _stretches(batches):
        counted = [Counter(split_terms(t, LETTERS)) for t in batch.column("text").to_pylist()]
        sizes = np.array([len(c) + 1 for c in counted])
        terms = [t for c in counted for t in (None, *c)]
        times = [n for c in counted for n in (0, *c.values())]
        owner = pa.array(np.repeat(np.arange(len(counted)), sizes))
        held.append(_combined([pa.table({
            "lang": batch.column("lang").take(owner), "source": batch.column("source").take(owner),
            "term": pa.array(terms, pa.binary()), "n": pa.array(times, pa.int64()),
            "docs": pa.array(np.ones(len(terms), np.int64))})]))
        rows += len(held[-1])
        if rows > ROWS_HELD:
            held = [_combined(held)]
            rows = len(held[0])
            if rows > ROWS_HELD // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from _combined(held).to_batches()


def smoothed(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / (total + terms)), by long division within 64 bits."""
    rest, quotient = count + 1, np.zeros_like(count)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total + terms)
        quotient = quotient * 1000 + more
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


@dataclass
class LanguageTotals:
    """Kept terms of a language, their occurrences, and those in each of its sources."""
    terms: int
    total: int
    sources: dict[str, int]


def _sparse(terms: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The terms' held counts in a row: the row of each, its source and the count."""
    held = terms.column("held")
    sizes = np.diff(np.asarray(held.offsets))
    flat = held.flatten()
    return (np.repeat(np.arange(len(terms)), sizes),
            np.asarray(flat.field("source").to_pylist(), object), np.asarray(flat.field("n")))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for start in range(0, len(batch), TERMS_AT_ONCE):
            part = batch.slice(start, TERMS_AT_ONCE)
            langs = np.asarray(part.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                yield lang, part.filter(pa.array(langs == lang))


def _pair_sums(totals: dict[str, LanguageTotals]):
    """Sums of the divergence over a task's terms, for every two sources of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, terms in _by_language(batches):
            own = totals[lang]
            place = {s: i for i, s in enumerate(own.sources)}
            row, source, n = _sparse(terms)
            count = np.zeros((len(place), len(terms)), np.int64)
            count[[place[s] for s in source], row] = n
            p = np.stack([smoothed(c, total, own.terms)
                          for c, total in zip(count, own.sources.values())])
            sums.setdefault(lang, np.zeros((len(place), len(place)), np.int64))
            for i, q in enumerate(p):
                sums[lang][:, i] += divergence(p, q).sum(axis=1)
        for lang, matrix in sums.items():
            names = list(totals[lang].sources)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * matrix.size), pa.array(np.repeat(names, len(names)), pa.string()),
                 pa.array(np.tile(names, len(names)), pa.string()), pa.array(matrix.ravel())],
                ["lang", "source", "item", "value"])
    return run


def _typical_terms(totals: dict[str, LanguageTotals]):
    """Terms that a source uses more than its language does, with their divergence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, terms in _by_language(batches):
            own = totals[lang]
            row, source, n = _sparse(terms)
            total = np.array([own.sources[s] for s in source], np.int64)
            p = smoothed(n, total, own.terms)
            q = smoothed(np.asarray(terms.column("n")), own.total, own.terms)[row]
            more = np.flatnonzero(p > q)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(more), pa.string()), pa.array(source[more], pa.string()),
                 terms.column("term").take(pa.array(row[more])),
                 pa.array(divergence(p[more], q[more]))],
                ["lang", "source", "item", "value"])
    return run


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """Divergence of every source from the others of its language, and its typical terms.

    A language keeps the terms that occur in at least three of its documents.  Rows with part
    ``pair`` compare ``source`` with another source, ``item``; rows with part ``term`` name the
    terms (``item``) that the source uses more than its language as a whole, up to rank 200.
    ``value`` is the divergence and ``rank`` counts from 1 within a source and part, highest
    first.  Null texts, languages and sources count as empty text; repeated rows count each time;
    a source without terms is compared too; other columns are ignored.

    The driver receives one row per source of a language: the result has a row for each two.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source), F.lit("")).alias("source"),
                        F.col(text).cast("binary").alias("text"))
    # Dealt out by term once, the counts stay where they are for both groupings.
    counts = (texts.mapInArrow(_document_counts, COUNTS).repartition("lang", "term")
              .groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # One row per term holds its counts in all sources of the language that use it.
    terms = reliable_checkpoint(
        counts.groupBy("lang", "term").agg(
            F.sum("n").alias("n"), F.sum("docs").alias("docs"),
            F.collect_list(F.struct("source", "n")).alias("held"))
        .where(F.col("term").isNull() | (F.col("docs") >= LEAST_DOCUMENTS)))
    kept = terms.where("term is not null").select(
        "lang", F.col("term").cast("string").alias("term"), "n", "held")

    totals: dict[str, LanguageTotals] = {}
    for r in (terms.select("lang", "term", F.explode("held").alias("held"))
              .groupBy("lang", "held.source").agg(F.sum("held.n").alias("n"))
              .orderBy("lang", "source").collect()):
        totals.setdefault(r.lang, LanguageTotals(0, 0, {})).sources[r.source] = r.n
    for r in kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n")).collect():
        totals[r.lang].terms, totals[r.lang].total = r.terms, r.n

    values = "lang string, source string, item string, value bigint"
    names = docs.sparkSession.createDataFrame(
        [(a, s) for a, own in totals.items() for s in own.sources], "lang string, source string")
    sums = kept.mapInArrow(_pair_sums(totals), values).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item")
             .join(sums, ["lang", "source", "item"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0))))
    typical = kept.mapInArrow(_typical_terms(totals), values)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).unionByName(
        typical.withColumn("part", F.lit("term")).withColumn("rank", rank)
        .where(F.col("rank") <= TERMS_REPORTED))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
