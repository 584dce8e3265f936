"""Document quality by co-training a text-content and a page-metadata classifier.

Each classifier sees only its own view of a document.  In every round each scores all unlabelled
documents, and the other one learns from some of those that it is sure of: half of these are
the ones most unlike what the other has learned from, so that rare kinds are found, and half are
drawn evenly.
Both are then calibrated on labelled documents kept apart, and a small model combines the two
calibrated views.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.llm.columns import set_aside
from postwave.llm.linear import fit_logistic, linear, sigmoid
from postwave.llm.text_arrays import code_points, slices, starts_of
from postwave.session import reliable_checkpoint

SOURCE_BUCKETS, LANG_BUCKETS = 64, 16
SURE = 0.95
# Added to a feature's spread, so that one which hardly varies doesn't make every row unusual.
LEAST_SPREAD = 0.02
# Light enough that a few examples of a rare kind of junk count.
PENALTY = 0.1
FEATURES = T.StructType([
    T.StructField("content", T.BinaryType()), T.StructField("source", T.IntegerType()),
    T.StructField("lang", T.IntegerType()), T.StructField("size", T.LongType())])
# What tells one draw of sure documents from another, and the order within it.
DRAW = ("teacher", "label", "way", "order", "place")
MARKS = "|!?#$%&*{}<>=_\\/@~^"


def _character_kinds() -> np.ndarray:
    """0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line end; from 6 each mark."""
    kind = np.zeros(0x3000, np.uint8)
    for c in range(0x3000):
        ch = chr(c)
        kind[c] = (1 if ch.islower() else 2 if ch.isupper() else 3 if ch.isdigit()
                   else 5 if ch == "\n" else 4 if ch.isspace() else 0)
    for i, mark in enumerate(MARKS):
        kind[ord(mark)] = 6 + i
    return kind


KINDS = _character_kinds()
N_KINDS = 6 + len(MARKS)


def content_view(texts: list[str]) -> np.ndarray:
    """Shares of character kinds and of repeated and distinct words, per text."""
    codes, lengths = code_points(texts)
    kinds = KINDS[np.minimum(codes, len(KINDS) - 1)]
    out = np.zeros((len(texts), N_KINDS + 4))
    for row, (text, start, size) in enumerate(zip(texts, starts_of(lengths), lengths)):
        words = text.split()
        n = max(len(words), 1)
        out[row, :N_KINDS] = np.sqrt(
            np.bincount(kinds[start:start + size], minlength=N_KINDS) / max(size, 1))
        out[row, N_KINDS:] = (sum(map(eq, words, words[1:])) / n, len(set(words)) / n,
                              min(size / n, 40) / 10, np.log1p(n) / 5)
    return out


def metadata_view(rows: list[tuple[int, int, int | None]]) -> np.ndarray:
    """Source and language buckets and the stated length, per document."""
    out = np.zeros((len(rows), SOURCE_BUCKETS + LANG_BUCKETS + 3))
    for i, (source, lang, n_chars) in enumerate(rows):
        size = np.log1p(max(n_chars or 0, 0)) / 5
        out[i, source] = out[i, SOURCE_BUCKETS + lang] = 1
        out[i, -3:] = size, size * size, n_chars is None
    return out


@dataclass
class QualityModel:
    """Weights of both views, and of the combination of their logits."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """The probability that each document is good."""
        views = np.column_stack([linear(content, self.content), linear(metadata, self.metadata)])
        return sigmoid(linear(np.clip(views, -12, 12), self.combined))


@dataclass
class View:
    """One classifier: the rows that it learned from, labelled rows kept apart, and its weights."""

    x: np.ndarray
    labels: np.ndarray
    kept: np.ndarray
    kept_labels: np.ndarray

    def __post_init__(self):
        self.fit()

    def fit(self) -> None:
        """Learn the weights, and the scale and shift that make probabilities on kept rows."""
        self.weights = fit_logistic(self.x, self.labels, PENALTY)
        self.scale = fit_logistic(linear(self.kept, self.weights)[:, None], self.kept_labels, 0.1)

    def teach(self, x: np.ndarray, labels: np.ndarray) -> None:
        self.x = np.vstack([self.x, x])
        self.labels = np.concatenate([self.labels, labels])
        self.fit()


def _view(x: np.ndarray, labels: np.ndarray) -> View:
    """A view that learned from three quarters of the labelled rows and keeps the others."""
    kept = np.arange(len(labels)) % 4 == 0
    return View(x[~kept], labels[~kept], x[kept], labels[kept])


def probability(x: np.ndarray, weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return sigmoid(linear(linear(x, weights)[:, None], scale))


def with_views(docs: DataFrame) -> DataFrame:
    """The id of every document and its features, in columns of these names only."""
    renamed, inside, _ = set_aside(docs)
    size = F.col(inside["n_chars"]).cast("long").alias("size")
    read = renamed.select(
        F.col(inside["doc_id"]).alias("doc_id"), F.col(inside["text"]).alias("text"),
        _bucket(inside["source"], SOURCE_BUCKETS).alias("source"),
        _bucket(inside["lang"], LANG_BUCKETS).alias("lang"), size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                content = pa.array([x.tobytes() for x in _content(batch)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), content,
                     *(batch.column(c) for c in ("source", "lang", "size"))],
                    ["doc_id", "content", "source", "lang", "size"])

    schema = T.StructType([
        T.StructField("doc_id", read.schema["doc_id"].dataType), *FEATURES.fields])
    return read.mapInArrow(run, schema)


def _bucket(column: str, n: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(n)).cast("int")


def _content(batch: pa.RecordBatch) -> np.ndarray:
    texts = [t or "" for t in batch.column("text").to_pylist()]
    return np.vstack([content_view(texts[a:b]) for a, b in slices(texts)])


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    return metadata_view(list(zip(*(batch.column(c).to_pylist() for c in ("source", "lang", "size")))))


def _both(content: list[bytes], metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(content)).reshape(len(content), -1), metadata


def sure_documents(pool: DataFrame, views: tuple[View, View], per_round: int) -> DataFrame:
    """Documents that one view is sure of, for the other to learn from.

    ``teacher`` is the view and ``label`` what it says.  Of all documents in ``pool``, up to
    ``per_round`` are drawn for each teacher and label in each of two ways: those most unlike the
    rows that the other view knows, and an even draw.  The even draw leaves out documents on
    which both are sure but differ.
    """
    models = [(v.weights, v.scale) for v in views]
    usual = [(v.x.mean(0), v.x.std(0) + LEAST_SPREAD) for v in views]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            seen = _both(batch.column("content").to_pylist(), _metadata(batch))
            p = [probability(x, *m) for x, m in zip(seen, models)]
            sure = [np.maximum(x, 1 - x) >= SURE for x in p]
            agreed = ~(sure[0] & sure[1] & ((p[0] > 0.5) != (p[1] > 0.5)))
            even = np.asarray(batch.column("place"))
            for teacher, other in ((0, 1), (1, 0)):
                mean, spread = usual[other]
                alike = -(np.abs(seen[other] - mean) / spread).max(1)
                for way, (order, allowed) in enumerate(((alike, True), (even, agreed))):
                    for label in (0, 1):
                        rows = np.flatnonzero(sure[teacher] & allowed & ((p[teacher] > 0.5) == label))
                        rows = pa.array(rows[np.argsort(order[rows], kind="stable")][:per_round])
                        part = batch.select(FEATURES.names).take(rows)
                        key = [np.full(len(rows), x, np.int32) for x in (teacher, label, way)]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, key), pa.array(order[rows]), batch.column("place").take(rows),
                             *part.columns], [*DRAW, *FEATURES.names])

    schema = T.StructType([*(T.StructField(n, T.IntegerType()) for n in DRAW[:3]),
                           *(T.StructField(n, T.DoubleType()) for n in DRAW[3:]), *FEATURES.fields])
    first = Window.partitionBy(*DRAW[:3]).orderBy(*DRAW[3:])
    return (pool.select("place", *FEATURES.names).mapInArrow(run, schema)
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_round))


def learn_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 8000, rounds: int = 4,
                  per_round: int = 200) -> QualityModel | None:
    """Train on about ``labelled_rows`` labelled documents and on all unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left out).  In each
    of the ``rounds`` both views score every unlabelled document; ``per_round`` bounds what each
    learns from the other (see ``sure_documents``).  Rows are drawn by a hash of their id, so
    reruns agree.  None if either class has too few rows.
    """
    known = (labels.where("quality is not null").groupBy(F.col("doc_id").alias("of"))
             .agg(F.max("quality").cast("int").alias("quality")))
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    seen = reliable_checkpoint(
        with_views(docs).join(known, F.col("doc_id") == F.col("of"), "left").drop("of")
        .withColumn("place", place))
    labelled = seen.where("quality is not null")
    share = labelled_rows / max(labelled.count(), 1)
    rows = labelled.where(F.col("place") < share).orderBy("place", "content").collect()
    y = np.array([r.quality for r in rows])
    if min((y == 1).sum(), (y == 0).sum()) < 8:
        return None

    def features(found) -> tuple[np.ndarray, np.ndarray]:
        return _both([bytes(r.content) for r in found],
                     metadata_view([(r.source, r.lang, r["size"]) for r in found]))

    views = tuple(_view(x, y) for x in features(rows))
    for _ in range(rounds):
        drawn = sure_documents(seen.where("quality is null"), views, per_round).collect()
        for teacher, learner in ((0, 1), (1, 0)):
            lessons = sorted((r for r in drawn if r.teacher == teacher),
                             key=lambda r: (r.way, r.label, r["rank"]))
            if lessons:
                views[learner].teach(features(lessons)[learner], np.array([r.label for r in lessons]))
    logits = np.column_stack([linear(v.kept, v.weights) for v in views])
    return QualityModel(*(v.weights for v in views),
                        fit_logistic(np.clip(logits, -12, 12), views[0].kept_labels, 0.1))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``quality_score``: the probability, from the whole text and the
    metadata, that a document is good.

    ``docs`` needs ``text``, ``source``, ``lang`` and ``n_chars``; any may be null.  A null
    text counts as empty.  Without a model every score is null.  All other columns, whatever
    their names, and repeated rows stay; a column ``quality_score`` is replaced.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(None).cast("double"))
    renamed, inside, back = set_aside(docs, ["quality_score"])
    read = renamed.select(
        "*", F.col(inside["text"]).alias("text"), _bucket(inside["source"], SOURCE_BUCKETS).alias("source"),
        _bucket(inside["lang"], LANG_BUCKETS).alias("lang"),
        F.col(inside["n_chars"]).cast("long").alias("size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(_content(batch), _metadata(batch))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-4], pa.array(score)], [*batch.schema.names[:-4], "score"])

    schema = T.StructType([*renamed.schema.fields, T.StructField("score", T.DoubleType())])
    return read.mapInArrow(run, schema).select(*back, F.col("score").alias("quality_score"))
