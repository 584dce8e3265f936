"""Language identification in two steps: the family first, then the language within it.

Texts are described by the frequencies of their letter groups of one to three characters.
A linear support vector machine per family tells the families apart; within a family one
machine for each pair of languages decides, and their votes are added.  The machines always
name a known language, so how usual the text's letter groups are in that language tells
whether it is written in it at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.llm.linear import fit_svm, sigmoid
from postwave.llm.text_arrays import code_points, slices

# ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"
BUCKETS = 1 << 12
SCALE = 16.0
# A language with fewer different documents can't tell which texts are unusual in it.
LEAST_DOCUMENTS = 10
# So many spreads below its language's documents, a text is as likely foreign as not.
UNUSUAL = 5.0
# Sound documents may mix known languages, names and codes, so long ones differ by this much.
LEAST_SPREAD = 0.2


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_groups(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Buckets of the groups that start at each character, where texts start, their sizes.

    A text is framed by gaps, so its groups never depend on its neighbours.  All that is no
    letter counts as a gap.
    """
    codes, lengths = code_points(["\n" + t.lower() + "\n\n" for t in texts])
    letter = np.where(_is_letter()[codes], codes, 0).astype(np.uint32)
    one = letter * np.uint32(2654435761)
    two = (one[:-1] ^ (one[1:] >> np.uint32(3))) * np.uint32(2246822519)
    three = (two[:-1] ^ (one[2:] >> np.uint32(7))) * np.uint32(3266489917)
    size = len(three)
    return ([(h[:size] >> np.uint32(20)).astype(np.int32) for h in (one, two, three)],
            np.cumsum(lengths) - lengths, lengths - 2)


def features(texts: list[str]) -> np.ndarray:
    """One row per text: how often each bucket's letter groups occur in it."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    groups, starts, sizes = _letter_groups(texts)
    for row, (start, size) in enumerate(zip(starts, sizes)):
        for h in groups:
            out[row] += np.bincount(h[start:start + size], minlength=BUCKETS)
        out[row] *= SCALE / (3 * size)
    return out


@dataclass
class LanguageModel:
    """Machines for families and for pairs of languages, as columns of ``weights``.

    The last columns give each language's mean log frequency of a text's letter groups;
    ``usual`` has its median, its spread and the variance of a single group.
    """

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    usual: dict[str, tuple[float, float, float]]

    def margins(self, texts: list[str]) -> np.ndarray:
        """The margin of every machine for every text."""
        groups, starts, sizes = _letter_groups(texts)
        table = self.weights[:-1].astype(np.float32)
        # Each text is summed on its own: start, end, start of the next, and so on.
        bounds = np.column_stack([starts, starts + sizes]).ravel()
        total = np.zeros((len(texts), table.shape[1]))
        for h in groups:
            total += np.add.reduceat(table[np.append(h, 0)], bounds, axis=0)[::2]
        return total * (SCALE / (3 * sizes))[:, None] + self.weights[-1]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a confidence from 0 to 1."""
        margins, names = self.margins(texts), list(self.families)
        family = margins[:, :len(names)].argmax(1) if len(names) > 1 else np.zeros(len(texts), int)
        rest = np.sort(margins[:, :len(names)], axis=1)
        sure = sigmoid(2 * (rest[:, -1] - rest[:, -2])) if len(names) > 1 else np.ones(len(texts))
        found = np.empty(len(texts), object)
        for f, name in enumerate(names):
            rows, members = np.flatnonzero(family == f), self.families[name]
            votes = np.zeros((len(rows), len(members)))
            least = np.full((len(rows), len(members)), np.inf)
            for p, (a, b) in enumerate(self.pairs):
                if a in members:
                    won = margins[rows, len(names) + p]
                    for language, margin in ((a, won), (b, -won)):
                        m = members.index(language)
                        votes[:, m] += (margin > 0) + 1e-3 * np.tanh(margin)
                        least[:, m] = np.minimum(least[:, m], margin)
            best = votes.argmax(1)
            found[rows] = np.array(members, object)[best]
            if len(members) > 1:
                sure[rows] *= sigmoid(4 * least[np.arange(len(rows)), best])
        sizes = np.array([len(t) + 1 for t in texts])
        for column, (language, (middle, spread, single)) in enumerate(self.usual.items()):
            rows = np.flatnonzero(found == language)
            off = margins[rows, len(names) + len(self.pairs) + column] - middle
            sure[rows] *= sigmoid(4 * (off / np.sqrt(spread ** 2 + single / sizes[rows]) + UNUSUAL))
        return found.tolist(), sure


def _log_shares(x: np.ndarray) -> np.ndarray:
    x = x + 1e-4
    return np.log(x / x.sum(-1, keepdims=True))


def _usual(x: np.ndarray) -> tuple[np.ndarray, tuple[float, float, float]]:
    """A language's column of weights and what its documents reach, from their feature rows.

    Each document is held out in turn and judged by the others; copies count once.
    """
    x = np.unique(x, axis=0).astype(float)
    total, shares = x.sum(0), _log_shares(x.mean(0))
    column = np.append(shares / SCALE, 0.0)
    if len(x) < LEAST_DOCUMENTS:
        return column, (0.0, np.inf, 0.0)
    reached = [row @ _log_shares((total - row) / (len(x) - 1)) / SCALE for row in x]
    low, middle = np.quantile(reached, [0.05, 0.5])
    p = np.exp(shares)
    spread = max((middle - low) / 1.645, LEAST_SPREAD)
    return column, (middle, spread, p @ shares ** 2 - (p @ shares) ** 2)


def fit_languages(x: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train a model on feature rows and their languages."""
    known = np.array(languages)
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(family_of(language), []).append(language)
    of = np.array([family_of(x) for x in languages])
    columns = [fit_svm(x, np.where(of == f, 1, -1)) if len(families) > 1
               else np.zeros(x.shape[1] + 1) for f in families]
    pairs = [p for members in families.values() for p in combinations(members, 2)]
    for a, b in pairs:
        rows = (known == a) | (known == b)
        columns.append(fit_svm(x[rows], np.where(known[rows] == a, 1, -1)))
    usual = {}
    for language in sorted(set(languages)):
        column, usual[language] = _usual(x[known == language])
        columns.append(column)
    return LanguageModel(families, pairs, np.array(columns).T, usual)


def learn_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Train on about ``per_language`` documents of each language; None if there are none.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows without a text or a language
    are left out.  The documents are drawn by a hash of their id, so reruns agree.
    """
    usable = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in
              usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items()
                           for v in (lang, min(1.0, per_language / n))])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 40))
                         < share[F.col("lang")] * (1 << 40))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [features([t])[0].tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.binary())],
                ["doc_id", "lang", "x"])

    schema = T.StructType([labelled.schema["doc_id"], T.StructField("lang", T.StringType()),
                           T.StructField("x", T.BinaryType())])
    rows = drawn.select("doc_id", "text", "lang").mapInArrow(run, schema).collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["lang"], bytes(r["x"])))
    if not rows:
        return None
    x = np.array([np.frombuffer(r["x"], np.float32) for r in rows])
    return fit_languages(x, [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0, and so do all texts when there
    is no model.  All other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, letter = shared.value, _is_letter()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for start, end in slices(texts):
                part = texts[start:end]
                names, sure = model.predict(part) if model else (part, np.zeros(len(part)))
                none = [not model or not letter[code_points([t[:64]])[0]].any()
                        and not letter[code_points([t])[0]].any() for t in part]
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns,
                     pa.array([UNDETERMINED if n else x for n, x in zip(none, names)], pa.string()),
                     pa.array(np.where(none, 0.0, sure))],
                    [*rows.schema.names, "lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    return kept.mapInArrow(run, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept out of training: those whose id's CRC-32 divides evenly."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))
