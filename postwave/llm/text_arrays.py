"""Texts as flat numpy arrays, for work on whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1 << 20


def ranges(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about ``most``, at least one row a range."""
    start, held, end = 0, 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
        end = i + 1
    if start < end:
        yield start, end


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``chars`` characters each."""
    return ranges(map(len, texts), chars)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in a row, and each text's length."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, lengths


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches of these lengths begins."""
    return np.cumsum(lengths) - lengths


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches ``pool[start:start + length]`` in a row."""
    total = int(lengths.sum())
    return pool[np.repeat(starts - starts_of(lengths), lengths) + np.arange(total)]


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow list column that deals ``values`` out by ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
