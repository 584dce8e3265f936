"""SimHash fingerprints and groups of documents whose fingerprints differ in few bits.

A 64-bit fingerprint is embedded as the set-bit counts of its 32 two-bit segments.  The
Manhattan distance of two embeddings is never above the bits in which the fingerprints
differ.  The 32 axes form bands, and a grid is laid over every choice of bands that must
agree when the distance is small enough; fingerprints are compared only within a grid cell,
first by Manhattan distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from postwave.llm.components import connected_components
from postwave.session import reliable_checkpoint

SEED = 42
HASHES_AT_ONCE = 1 << 17
SEGMENTS = 32
LOW_BITS = 0x5555555555555555


def simhash(text: str, shingle_words: int) -> int:
    """The text's 64-bit fingerprint as a signed number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digests = b"".join(map(xxh64_digest, shingles, repeat(SEED)))
    bits = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(bits[i:i + HASHES_AT_ONCE], axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(bits), HASHES_AT_ONCE))
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document's whole text.

    A-Z are lower-cased; words are runs of anything but ASCII white space; a shingle is
    ``shingle_words`` words joined by a space, or all words if there are fewer.  A bit is set
    if it is set in over half of the shingles' XXH64 hashes.  Null and blank texts get 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or "", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, packed into two bits each."""
    first = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    second = fingerprint.bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(first.bitwiseAND(second), 1).bitwiseOR(first.bitwiseXOR(second))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed count vectors, whose counts are 0, 1 or 2."""
    differ = a.bitwiseXOR(b)
    odd = differ.bitwiseAND(F.lit(LOW_BITS))
    by_two = F.shiftrightunsigned(differ, 1).bitwiseAND(F.lit(LOW_BITS)).bitwiseAND(
        F.bitwise_not(odd))
    return F.bit_count(odd) + 2 * F.bit_count(by_two)


def grid_masks(max_bits: int) -> list[int]:
    """For each choice of bands that may have to agree: a mask over the packed counts.

    With ``max_bits`` + 3 bands, at least three hold no differing bit.
    """
    bands = max_bits + 3
    edges = [SEGMENTS * i // bands for i in range(bands + 1)]
    band = [sum(3 << 2 * s for s in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(band, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked(a: str, b: str, max_bits: int) -> Column:
    x, y = F.col(a), F.col(b)
    return ((manhattan(segment_counts(x), segment_counts(y)) <= max_bits)
            & (F.bit_count(x.bitwiseXOR(y)) <= max_bits))


def _cells(prints: DataFrame, masks: Sequence[int], *keep: str) -> DataFrame:
    counts = segment_counts(F.col("fingerprint"))
    return prints.select("fingerprint", *keep, F.posexplode(F.array(
        *[counts.bitwiseAND(F.lit(m)) for m in masks])).alias("grid", "cell"))


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """``node`` and ``component`` of the distinct ``fingerprint``s that have a link.

    Every cell first links its fingerprints to its smallest one.  Only cells that still hold
    several components are then compared pair by pair, and there never two fingerprints of
    the cell's largest component.  So a crowd of near copies costs links in proportion to
    its size, yet no link between components is missed.
    """
    masks = grid_masks(max_bits)
    key = ["grid", "cell"]
    cells = _cells(prints, masks)
    shared = reliable_checkpoint(
        cells.groupBy(*key).agg(F.min("fingerprint").alias("least"),
                                F.max("fingerprint").alias("most")).where("least < most")
        .select(*key, "least"))
    stars = (cells.join(shared, key).where("fingerprint > least")
             .where(_linked("fingerprint", "least", max_bits)))
    first = connected_components(stars, "fingerprint", "least")

    sizes = first.groupBy("component").agg((F.count("*") + 1).alias("members"))
    named = (first.join(sizes, "component")
             .select(F.col("node").alias("fingerprint"), "component", "members")
             .unionByName(sizes.select(F.col("component").alias("fingerprint"), "component",
                                       "members")))
    labelled = (prints.select("fingerprint").join(named, "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint"))
                .withColumn("members", F.coalesce("members", F.lit(1))))
    crowd = _cells(labelled, masks, "component", "members").join(shared.select(*key), key)
    mixed = (crowd.groupBy(*key)
             .agg(F.min("component").alias("_first"), F.max("component").alias("_last"),
                  F.max(F.struct("members", "component")).alias("_main"))
             .where("_first < _last").select(*key, F.col("_main.component").alias("main")))
    crowd = reliable_checkpoint(crowd.drop("members").join(mixed, key))
    others = crowd.where("component != main").select(
        *key, F.col("fingerprint").alias("other"), F.col("component").alias("other_component"))
    bridges = (others.join(crowd, key)
               .where("component != other_component and (component = main or fingerprint < other)")
               .where(_linked("fingerprint", "other", max_bits)))
    joined = connected_components(bridges, "component", "other_component").select(
        F.col("node").alias("component"), F.col("component").alias("root"))
    return (named.join(joined, "component", "left")
            .select("fingerprint", F.coalesce("root", "component").alias("component"))
            .unionByName(joined.select(F.col("component").alias("fingerprint"),
                                       F.col("root").alias("component")))
            .distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  Null, empty and blank texts have
    fingerprint 0 and link like any other.  Repeated rows come out once each.  A null
    ``doc_id`` names no component unless its whole component has none.  No rows give no rows.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = reliable_checkpoint(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = fingerprint_groups(distinct, max_bits)
    placed = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = placed.join(named, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3,
                            max_bits: int = 3) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` of each group.

    Rows that share a ``doc_id`` count as one document; rows without one stay.
    """
    removed = (near_duplicate_groups(docs, shingle_words, max_bits)
               .where("doc_id != component_id").select("doc_id"))
    return docs.join(removed, "doc_id", "left_anti").select(*docs.columns)
