"""Reshard documents with the fewest moved bytes, by a minimum-cost flow between shards.

The sizes of the old shards supply a flow network and the new capacities take from it.
Bytes that stay cost nothing, bytes that move cost their number, so the cheapest flow names
the block transfers that move the fewest bytes.  Each old shard is a line of documents, and
a transfer is a stretch of that line.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.running_totals import with_running_total
from postwave.session import reliable_checkpoint

ROW_OVERHEAD_BYTES = 8
BUCKET_ROWS = 2000
# Text bytes of a shard that one task sorts and writes.
RANGE_BYTES = 32 << 20
ORDER = ["doc_id", "text_crc32", "size", "row"]
PLACED = ["doc_id", "size", "text_crc32", "old_shard", "shard", "slot"]


def equal_capacities(total: int, shards: int) -> list[int]:
    """Capacities that hold ``total`` bytes and differ by one byte at most."""
    return [total * (i + 1) // shards - total * i // shards for i in range(shards)]


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int]) -> list[list[int]]:
    """Bytes to send from each old shard to each new one, moving as few as possible.

    Successive shortest paths over the bipartite network of old and new shards.  Shard i
    keeps its bytes at cost 0; any other transfer costs 1 a byte.  The capacities must hold
    all sizes.  The network has one node per shard, whatever the size of the data.
    """
    n, m = len(sizes), len(capacities)
    flow = [[0] * m for _ in range(n)]
    left, room = list(sizes), list(capacities)
    while any(left):
        # Cheapest way from a shard with bytes left to one with room, over residual arcs.
        cost = [0 if x else None for x in left] + [None] * m
        came: list[int | None] = [None] * (n + m)
        queue = deque(i for i, x in enumerate(left) if x)
        while queue:
            u = queue.popleft()
            arcs = ([(n + j, int(u != j)) for j in range(m)] if u < n
                    else [(i, -int(i != u - n)) for i in range(n) if flow[i][u - n]])
            for v, price in arcs:
                if cost[v] is None or cost[u] + price < cost[v]:
                    cost[v], came[v] = cost[u] + price, u
                    queue.append(v)
        end = min((j for j in range(m) if room[j]), key=lambda j: (cost[n + j], j))
        path = [n + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min([left[path[0]], room[end]]
                     + [flow[v][u - n] for u, v in steps if u >= n])
        for u, v in steps:
            if u < n:
                flow[u][v - n] += amount
            else:
                flow[v][u - n] -= amount
        left[path[0]] -= amount
        room[end] -= amount
    return flow


def _described(docs: DataFrame, old_shard: str, row: Column) -> DataFrame:
    """Each document as ``doc`` and what its place depends on."""
    return docs.select(
        F.struct("*").alias("doc"), "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES)
        .cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.col(old_shard), F.lit(0)).cast("int").alias("old_shard"), row.alias("row"))


def _dealer(sized: DataFrame, shards: int) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``shard`` and ``range``, its part of the shard, to described rows.

    It compares each row with the few rows at which an old shard's line is cut, so that texts
    needn't be shuffled to learn their shard.
    """
    old = {r["old_shard"]: (r["bytes"], r["n"]) for r in sized.groupBy("old_shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    sizes = [old.get(i, (0, 0))[0] for i in range(max([*old, shards - 1]) + 1)]
    flow = cheapest_transfers(sizes, equal_capacities(sum(sizes), shards))

    stretches = []
    for i, sent in enumerate(flow):
        at = 0
        for j in sorted(range(shards), key=lambda j: (j != i, j)):
            if sent[j]:
                stretches.append((i, j, at, at + sent[j]))
                at += sent[j]
    transfers = sized.sparkSession.createDataFrame(
        stretches, "old_shard int, shard int, from_byte long, to_byte long")

    # Larger documents first; a size class of many rows is split by hash.
    parts = 1 + max((n for _, n in old.values()), default=0) // BUCKET_ROWS
    bucket = (F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts))
              - F.floor(F.log2("size") * 4) * parts)
    place = F.struct(bucket.alias("bucket"), *ORDER)
    start = with_running_total(sized.withColumn("bucket", bucket), "old_shard", "bucket", ORDER,
                               "size", "start")
    middle = F.col("start") + F.expr("size div 2")
    cuts = reliable_checkpoint(
        start.join(F.broadcast(transfers), "old_shard")
        .where((middle >= F.col("from_byte")) & (middle < F.col("to_byte")))
        .groupBy("old_shard", "shard").agg(F.min(place).alias("first"))
        .withColumn("next", F.lead("first").over(Window.partitionBy("old_shard").orderBy("first"))))
    ranges = 1 + sum(sizes) // shards // RANGE_BYTES

    def deal(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("place", place).join(F.broadcast(cuts), "old_shard")
                .where((F.col("place") >= F.col("first"))
                       & (F.col("next").isNull() | (F.col("place") < F.col("next"))))
                .drop("place", "first", "next")
                .withColumn("range", F.pmod(F.xxhash64(*ORDER), F.lit(ranges)))
                .withColumn("one", F.lit(1)))
    return deal


def _with_slots(dealt: DataFrame) -> DataFrame:
    return with_running_total(dealt, "shard", "range", ORDER, "one", "slot").withColumn(
        "slot", F.col("slot").cast("long"))


def reshard(docs: DataFrame, shards: int, old_shard: str = "old_shard") -> DataFrame:
    """Deal documents into ``shards`` shards of nearly equal bytes, moving the fewest bytes.

    ``docs`` needs ``doc_id``, ``text`` and the old shard's number from 0 (null: 0) in
    ``old_shard``; other columns are ignored.  A document weighs the UTF-8 bytes of its text
    (null: none) plus 8.  Returns one row per input row: doc_id, size, text_crc32, old_shard,
    shard, slot (gapless from 0 in each shard).  An old shard keeps its largest documents and
    sends its smaller ones, so that every cut falls between small documents; a shard is off
    its capacity by less than one document for each transfer that touches it.  Repeated rows are
    separate documents.  An old number at or above ``shards`` means that the shard closes.
    """
    sized = reliable_checkpoint(
        _described(docs, old_shard, F.monotonically_increasing_id()).drop("doc"))
    return _with_slots(_dealer(sized, shards)(sized)).select(*PLACED)


def rewrite_shards(docs: DataFrame, shards: int, folder: str, row: str,
                   old_shard: str = "old_shard") -> DataFrame:
    """Deal documents as ``reshard`` does and write the shards that gain or lose any.

    They are written as ``folder``/shard=N with all columns of ``docs``, ``old_shard`` and
    ``slot``, in files that each hold ranges of slots.  Shards that keep all their documents
    aren't written, and their old files stay valid.  The returned rows are those of
    ``reshard``, for written shards taken from the files read back.  The column ``row`` tells
    repeated rows apart and isn't written; ``docs`` is read more than once, so it must give the
    same rows each time.
    """
    rows = _described(docs, old_shard, F.col(row))
    sized = reliable_checkpoint(rows.drop("doc"))
    deal = _dealer(sized, shards)
    moved = (deal(sized).where("shard != old_shard")
             .select(F.explode(F.array("shard", "old_shard")).alias("shard")).distinct())
    affected = F.col("shard").isin([r["shard"] for r in moved.collect()])
    kept = _with_slots(deal(sized).where(~affected)).select(*PLACED)

    columns = [F.col("doc")[c].alias(c) for c in docs.columns
               if c not in (row, old_shard, "old_shard", "shard", "slot")]
    written = _with_slots(deal(rows).where(affected)).select(*columns, "old_shard", "shard", "slot")
    written.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    stored = docs.sparkSession.read.schema(written.schema).parquet(folder)
    return _described(stored, "old_shard", F.lit(0)).select(
        "doc_id", "size", "text_crc32", "old_shard", "doc.shard", "doc.slot").unionByName(kept)


def file_numbers(docs: DataFrame, path: str = "file", number: str = "old_shard",
                 shards: int = 24) -> DataFrame:
    """Number the rows by the file they came from, in name order, modulo ``shards``.

    The list of files is broadcast: it has one short row per file, whatever the files hold.
    """
    files = (docs.select(path).distinct()
             .withColumn(number, (F.row_number().over(Window.orderBy(path)) - 1) % shards))
    return docs.join(F.broadcast(files), path)
