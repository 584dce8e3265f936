"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into words at its spaces, which no piece crosses.  Words not seen before are
encoded together: their symbols lie in one flat array, and in each round every word merges its
pair of the best score, leftmost first, until no word has a pair left.  Ids of known words
are gathered from a bounded pool.  Decoding gathers the bytes of pieces in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from postwave.llm.text_arrays import (code_points, gather, list_array, ranges, slices,
                                      starts_of)

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
WORDS_KEPT = 400_000
IDS_AT_ONCE = 1 << 19
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNKNOWN_TEXT = " ⁇ "


class PieceCodec:
    """Encodes and decodes with a byte-fallback BPE model, given as the model file's bytes.

    Covers models that leave text as it is (identity normaliser) and mark spaces by a leading
    piece character; others are refused.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        kinds = [p.type for p in proto.pieces]
        if (proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap
                or not norm.add_dummy_prefix or norm.remove_extra_whitespaces
                or BYTE not in kinds or USER_DEFINED in kinds):
            raise ValueError("only BPE models with byte fallback and no normalisation are covered")
        self._read_pieces(proto.pieces)
        self.words_of = re.compile(self._word_pattern(proto.pieces)).findall
        self._forget()

    def _read_pieces(self, pieces) -> None:
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("a piece of this model crosses a space")
        scores = sorted({pieces[i].score for i in normal.values()}, reverse=True)
        rank = {s: r for r, s in enumerate(scores)}
        self.unknown = len(pieces)
        self.byte_ids = np.zeros(256, np.int32)
        # Characters that occur in pieces without being one get symbols past the last id.
        symbols = dict(normal)
        for ch in sorted({c for p in normal for c in p}):
            symbols.setdefault(ch, len(pieces) + 1 + len(symbols))
        self.width = len(pieces) + 2 + len(symbols)
        self.of_char = np.full(0x110000, self.unknown, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = self.of_char[ord(SPACE)]

        pairs, beside = {}, set()
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = (rank[pieces[i].score], i)
                beside.add(symbols[piece[cut - 1]] * self.width + symbols[piece[cut]])
        self.pair_keys = np.array(sorted(pairs), np.int64)
        found = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32).reshape(-1, 2)
        self.pair_rank, self.pair_piece = found[:, 0].copy(), found[:, 1].copy()
        self.beside = np.array(sorted(beside), np.int64)

        shown = []
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                shown.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == NORMAL:
                shown.append(p.piece.replace(SPACE, " ").encode())
            else:
                shown.append(UNKNOWN_TEXT.encode() if p.type == UNKNOWN else b"")
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_length = np.array([len(x) for x in shown], np.int64)
        self.shown_start = starts_of(self.shown_length)

    def _word_pattern(self, pieces) -> str:
        """A pattern for words, each with its leading spaces.

        If all pieces of spaces score the same, a run of spaces merges from its left, into pieces
        of the longest kind where these can be reached.  Those far from the run's end are cut off
        as words, so that a long run takes no more rounds than a short one.
        """
        runs = {len(p.piece): (i, p.score) for i, p in enumerate(pieces)
                if p.type == NORMAL and len(p.piece) > 1 and not p.piece.strip(SPACE)}
        longest = max(runs, default=0)
        if longest and len({score for _, score in runs.values()}) == 1:
            ids, _ = self.merge([" " * (2 * longest)])
            if ids.tolist() == [runs[longest][0]] * 2:
                return f" {{{longest}}}(?= {{{longest + 1}}})| +[^ ]*"
        return " +[^ ]*"

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool = np.zeros(0, np.int32)
        self.pool_start = np.zeros(0, np.int64)
        self.pool_length = np.zeros(0, np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        split = [self.words_of(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.known) > WORDS_KEPT:
            self._forget()
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            ids, lengths = self.merge(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.pool_start = np.concatenate(
                [self.pool_start, len(self.pool) + starts_of(lengths)])
            self.pool = np.concatenate([self.pool, ids])
            self.pool_length = np.concatenate([self.pool_length, lengths])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)),
                            np.int64, int(counts.sum()))
        lengths = self.pool_length[index]
        per_text = np.zeros(len(texts), np.int64)
        np.add.at(per_text, np.repeat(np.arange(len(texts)), counts), lengths)
        return gather(self.pool, self.pool_start[index], lengths), per_text

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score rank and merged piece of each pair; NO_PAIR where none exists."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        there = self.pair_keys[at] == key
        return np.where(there, self.pair_rank[at], NO_PAIR), self.pair_piece[at]

    def merge(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, each with its leading spaces, to ids in a row and ids per word."""
        codes, lengths = code_points(words)
        owner = np.repeat(np.arange(len(words)), lengths)
        symbol = self.of_char[codes]
        # Neighbours that no piece holds side by side never merge: the word falls apart there.
        key = symbol[:-1].astype(np.int64) * self.width + symbol[1:]
        near = np.minimum(np.searchsorted(self.beside, key), len(self.beside) - 1)
        apart = (owner[1:] != owner[:-1]) | (self.beside[near] != key)
        group = np.concatenate([[0], np.cumsum(apart)])
        place = np.arange(len(symbol))
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        piece = np.zeros(len(symbol), np.int32)
        if len(symbol) > 1:
            found, piece[:-1] = self._pairs(symbol[:-1], symbol[1:])
            rank[:-1] = np.where(apart, NO_PAIR, found)

        done = []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            size = np.diff(np.append(first, len(group)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = best != NO_PAIR
            if not open_.all():
                done.append((place[~open_], symbol[~open_]))
                symbol, group, place, rank, piece, best = (
                    x[open_] for x in (symbol, group, place, rank, piece, best))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # Of overlapping best pairs every second one merges, from the left.
            run = np.concatenate([[True], np.diff(hit) != 1])
            step = np.arange(len(hit))
            hit = hit[(step - np.maximum.accumulate(np.where(run, step, 0))) % 2 == 0]
            state, better = self._merged(hit, symbol, group, place, rank, piece, best)
            better = np.concatenate([better, self._sooner(hit, symbol, group, piece, best)])
            if len(better):
                # A merge made a pair at least as good, which comes before the next merges.
                leftmost = np.concatenate([[True], np.diff(group[hit]) != 0])
                hit = hit[leftmost | ~np.isin(group[hit], better)]
                state, _ = self._merged(hit, symbol, group, place, rank, piece, best)
            symbol, group, place, rank, piece = state
        place = np.concatenate([p for p, _ in done])
        symbol = np.concatenate([s for _, s in done])
        order = np.argsort(place)
        return self._with_bytes(symbol[order], place[order], codes, owner, len(words))

    def _sooner(self, hit, symbol, group, piece, best):
        """The groups where a merge makes a good pair with a symbol that the next merge takes."""
        near = hit[:-1][np.diff(hit) == 2]
        near = near[group[near] == group[near + 2]]
        found, _ = self._pairs(piece[near], symbol[near + 2])
        return group[near[found <= best[near]]]

    def _merged(self, hit, symbol, group, place, rank, piece, best):
        """The state after merging the pairs at ``hit``, and the groups that got a better pair."""
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        symbol = symbol.copy()
        symbol[hit] = piece[hit]
        at = hit - np.arange(len(hit))
        symbol, group, place, rank, piece, best = (
            x[keep] for x in (symbol, group, place, rank, piece, best))
        beside = np.zeros(len(symbol), bool)
        beside[at] = True
        beside[at[at > 0] - 1] = True
        touched = np.flatnonzero(beside)
        last = touched == len(symbol) - 1
        following = np.minimum(touched + 1, len(symbol) - 1)
        found, piece[touched] = self._pairs(symbol[touched], symbol[following])
        rank[touched] = np.where(last | (group[touched] != group[following]), NO_PAIR, found)
        # Only the pairs that hold a merged symbol are new; an old one keeps its rank.
        made = np.zeros(len(symbol), bool)
        made[at] = True
        new = made[touched] | made[following]
        better = group[touched[new & (rank[touched] <= best[touched])]]
        return (symbol, group, place, rank, piece), better

    def _with_bytes(self, symbol, place, codes, owner, words):
        """Replace symbols that aren't pieces by the ids of their UTF-8 bytes."""
        counts = np.ones(len(symbol), np.int64)
        odd = np.flatnonzero(symbol >= self.unknown)
        raw = [chr(codes[place[i]]).encode("utf-8", "replace") for i in odd]
        counts[odd] = [len(b) for b in raw]
        ids = np.repeat(symbol, counts)
        if raw:
            where = gather(np.arange(len(ids)), starts_of(counts)[odd], counts[odd])
            ids[where] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids.astype(np.int32), np.bincount(owner[place], counts, words).astype(np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of texts, given their ids in a row and the ids per text."""
        size = self.shown_length[ids]
        data = gather(self.shown, self.shown_start[ids], size)
        ends = np.concatenate([[0], np.cumsum(size)])
        bounds = ends[np.concatenate([[0], np.cumsum(lengths)])]
        start, stop = bounds[:-1], bounds[1:]
        # The first piece's leading space was added by the encoder.
        filled = np.flatnonzero(stop > start)
        added = filled[data[start[filled]] == ord(" ")]
        keep = np.ones(len(data), bool)
        keep[start[added]] = False
        byte_length = stop - start
        byte_length[added] -= 1
        return data[keep], byte_length


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The process's codec for a model, kept with the words that it knows."""
    return PieceCodec(model)


def _ids_batches(model: bytes, text: str, kept: Sequence[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            for start, end in slices(texts):
                ids, lengths = codec.encode(texts[start:end])
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), list_array(ids, lengths)],
                    [*kept, "ids"])
    return run


def encode_documents(docs: DataFrame, model: bytes, text: str = "text",
                     keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids``: the text's SentencePiece ids, without begin or end ids.

    ``model`` is the content of the model file.  Ids are those of the sentencepiece library.
    Null and empty texts have no ids; characters without a piece become their UTF-8 bytes;
    repeated rows stay; other columns are ignored.
    """
    kept = docs.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*keep, text).mapInArrow(_ids_batches(model, text, list(keep)), schema)


def _strings(data: np.ndarray, size: np.ndarray) -> pa.Array:
    """Texts of ``size`` bytes each, cut from UTF-8 data; invalid bytes are replaced."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    try:
        str(data.data, "utf-8")
    except UnicodeDecodeError:
        return pa.array([data[a:b].tobytes().decode("utf-8", "replace")
                         for a, b in zip(offsets, offsets[1:])], pa.string())
    return pa.LargeStringArray.from_buffers(
        len(size), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _text_batches(model: bytes, kept: Sequence[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("ids")).fill_null(0))
            for start, end in ranges(sizes.tolist(), IDS_AT_ONCE):
                part = batch.slice(start, end - start)
                data, size = codec.decode(np.asarray(part.column("ids").flatten()),
                                          sizes[start:end].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), _strings(data, size)], [*kept, "decoded"])
    return run


def decode_documents(encoded: DataFrame, model: bytes,
                     keep: Sequence[str] = ("doc_id", "ids")) -> DataFrame:
    """The columns ``keep`` and ``decoded``: the text that ``ids`` stand for.

    Null and empty id lists give an empty text; byte pieces that form no valid UTF-8 become
    replacement characters.
    """
    schema = T.StructType([*encoded.select(*keep).schema.fields,
                           T.StructField("decoded", T.StringType())])
    columns = dict.fromkeys([*keep, "ids"])
    return encoded.select(*columns).mapInArrow(_text_batches(model, list(keep)), schema)
