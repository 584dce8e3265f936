"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window`` neighbouring hashes the
smallest is kept, the rightmost on ties.  Two texts that share a passage of at least
``gram + window - 1`` characters are sure to share a kept hash.  The first and last windows
reach beyond the text, so a short text keeps several hashes as well, and texts whose first or
last ``gram`` characters are the same always share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwave.llm.text_arrays import SLICE_CHARS, code_points, list_array, ranges

# Hashes of eight hex digits, about one in ten characters: shorter than the text itself.
GRAM, WINDOW = 8, 20
BASE = 0x9E3779B97F4A7C15
POSITION_BITS = np.uint64(32)
NONE = np.uint64(2**64 - 1)


def _over_windows(one: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``one`` combined over every ``width`` neighbours, by doubling the width.

    ``join(left, right, size)`` combines neighbouring stretches, the right one of ``size``.
    """
    whole, covered, step = None, 0, 1
    while True:
        if width & step:
            whole = one if whole is None else join(whole[:len(one) - covered], one[covered:], step)
            covered += step
        if covered == width:
            return whole
        one = join(one[:len(one) - step], one[step:], step)
        step *= 2


def _rolling_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    def join(left, right, size):
        n = min(len(left), len(right))
        return left[:n] * np.uint64(pow(BASE, size, 1 << 64)) + right[:n]

    h = _over_windows(codes.astype(np.uint64) + np.uint64(1), gram, join)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h >> np.uint64(32)


def winnow(texts: Sequence[str], gram: int = GRAM, window: int = WINDOW):
    """Kept hashes of all texts in a row, their positions, and how many each text has.

    A text shorter than ``gram`` counts as filled up with NUL characters; an empty one keeps
    no hash.
    """
    filled = [t.ljust(gram, "\0") if t else "" for t in texts]
    # The filling behind each text, and before the first, is where windows reach beyond a text.
    codes, lengths = code_points(["\0" * window, *(t + "\0" * (gram + window) for t in filled)])
    starts = (np.cumsum(lengths) - lengths)[1:]
    sizes = np.maximum(lengths[1:] - (gram + window) - gram + 1, 0)
    if not sizes.sum():
        return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    hashes = _rolling_hashes(codes, gram)
    place = np.arange(len(hashes), dtype=np.uint64)
    # Smaller hashes come first and, of equal ones, the larger position.
    keys = (hashes << POSITION_BITS) | (np.uint64(2**32 - 1) - place)
    edge = np.zeros(len(codes) + 1, np.int8)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + sizes, -1)
    keys[np.cumsum(edge)[:len(keys)] == 0] = NONE
    least = _over_windows(keys, window, lambda a, b, _: np.minimum(
        a[:min(len(a), len(b))], b[:min(len(a), len(b))]))

    windows = np.where(sizes, sizes + window - 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    kept = least[at + starts[owner] - (window - 1)]
    new = np.ones(len(kept), bool)
    new[1:] = (kept[1:] != kept[:-1]) | (owner[1:] != owner[:-1])
    kept, owner = kept[new], owner[new]
    position = np.uint64(2**32 - 1) - (kept & np.uint64(2**32 - 1))
    return ((kept >> POSITION_BITS).astype(np.uint32).view(np.int32),
            (position.astype(np.int64) - starts[owner]).astype(np.int32),
            np.bincount(owner, minlength=len(texts)))


def hex_texts(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each text's hashes as one string of eight lower-case hex digits each, in text order."""
    halves = hashes.view(np.uint32).astype(">u4").view(np.uint8)
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)[
        np.stack([halves >> 4, halves & 15], axis=1).ravel()]
    ends = np.concatenate([[0], np.cumsum(counts * 8)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends), pa.py_buffer(digits))


def with_fingerprints(docs: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = (),
                      gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """The columns ``keep`` and, for each text column, a fingerprint under the given name.

    A fingerprint is a struct of two arrays in text order, ``hashes`` and ``positions`` (in
    code points from 0), and ``digits``, the hashes as one string of eight hex digits each.
    Whole texts are read.  Equal texts have equal fingerprints; null counts as empty, whose
    arrays and string are empty.  Repeated rows stay.
    """
    fields = [*(T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("hashes", "positions")),
              T.StructField("digits", T.StringType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[t or "" for t in batch.column(c).to_pylist()] for c in columns]
            for start, end in ranges((sum(map(len, row)) for row in zip(*texts)), SLICE_CHARS):
                made = []
                for column in texts:
                    hashes, places, counts = winnow(column[start:end], gram, window)
                    made.append(pa.StructArray.from_arrays(
                        [list_array(hashes, counts), list_array(places, counts),
                         hex_texts(hashes, counts)], ["hashes", "positions", "digits"]))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), *made], [*keep, *columns.values()])

    schema = T.StructType([*docs.select(*keep).schema.fields,
                           *(T.StructField(n, T.StructType(fields)) for n in columns.values())])
    return docs.select(*dict.fromkeys([*keep, *columns])).mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of the distinct hashes of two fingerprints that both hold; 1 if both are empty."""
    union = F.size(F.array_union(f"{a}.hashes", f"{b}.hashes"))
    shared = F.size(F.array_intersect(f"{a}.hashes", f"{b}.hashes"))
    return F.when(union == 0, F.lit(1.0)).otherwise(shared / union)
