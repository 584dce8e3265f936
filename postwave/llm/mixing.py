"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Each source is a stream of its shuffled documents, cut into blocks of equally many words.
A schedule deals slots to sources by van der Corput points: a slot's point falls into the
source's share of the unit interval, so every stretch of the schedule holds the sources in
nearly their target proportions.  The k-th slot of a source reads the k-th block of its
stream, starting over when the stream ends, until the source's target is reached.

Everything runs as DataFrame expressions.  The rank of a slot within its source has a closed
form in the bits of its point, so no source's slots are gathered to be numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwave.llm.columns import set_aside
from postwave.llm.running_totals import with_running_total
from postwave.session import reliable_checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
BUCKET_WORDS = 1 << 18
LOOKUP_CELLS = 1024


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float,
                   most_repeats: float) -> DataFrame:
    """Per source: its size, weight and target number of words.

    Sources take the weights in turn, in code-point order with null last.  Together they
    get ``share`` times all words, by weight; a target stops at ``most_repeats`` times its
    source's size and what is cut goes to the others by weight.  The level that all uncapped
    sources reach is the largest of the levels found by capping the sources one after
    another, the smallest capacity per weight first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_capacity = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = by_capacity.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_capacity.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(listed, F.col("source_no") % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("goal", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("level", (F.col("goal") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("target", F.least(
                "cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_no", "source_size", "weight", "target"))


def with_slot_counts(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the words to take (``goal_words``), the blocks of a pass and the slots needed."""
    size, goal = F.col("source_size"), F.col("goal_words")
    rest = F.col("rest_words")
    return (targets.withColumn("goal_words", F.round("target").cast("long"))
            .withColumn("blocks", F.ceil(size / block_words))
            .withColumn("passes", F.when(size > 0, F.expr("goal_words div source_size"))
                        .otherwise(0))
            .withColumn("rest_words", goal - F.col("passes") * size)
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(rest / block_words)))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as slots: ``slot`` (its place), ``source_no``, ``pass``, and the words
    [``from_word``, ``to_word``) of the source's stream that it reads.

    ``targets`` must be materialised: its slot total fixes the length of the schedule.
    """
    counted = with_slot_counts(targets, block_words)
    total = counted.agg(F.sum("slots")).first()[0] or 0
    bits = max(int(total) - 1, 0).bit_length()
    period = 1 << bits
    cell = max(1, period // LOOKUP_CELLS)
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)

    def edge(slots: Column) -> Column:
        # Widths stay at or above the slots needed because period >= total.
        scaled = slots.cast("decimal(19,0)") * F.lit(period).cast("decimal(19,0)")
        return F.floor(scaled / F.lit(max(int(total), 1)).cast("decimal(19,0)")).cast("long")

    shares = (counted.withColumn("_upto", F.sum("slots").over(upto))
              .withColumn("_low", edge(F.col("_upto") - F.col("slots")))
              .withColumn("_high", edge(F.col("_upto")))
              .where("_high > _low and slots > 0")
              .withColumn("_cell", F.explode(F.expr(
                  f"sequence(_low div {cell}, (_high - 1) div {cell})"))))
    # Slots before this one whose point lies in [_low, _high): for each set bit q of the
    # point, the slots that agree above it hold every point congruent to the bits below q.
    rank = F.expr(
        f"aggregate(sequence(0, {max(bits - 1, 0)}), 0L, (n, q) -> n + if("
        "shiftright(point, q) & 1L = 1L, "
        "shiftright(_high - (point & (shiftleft(1L, q) - 1L)) + shiftleft(2L, q) - 1L, q + 1) - "
        "shiftright(_low - (point & (shiftleft(1L, q) - 1L)) + shiftleft(2L, q) - 1L, q + 1), "
        "0L))")
    place = (F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
             if bits else F.lit(0).cast("long"))
    spark = targets.sparkSession
    start = F.col("_block") * block_words
    return (spark.range(period).withColumnRenamed("id", "point")
            .withColumn("_cell", F.expr(f"point div {cell}"))
            .join(shares, "_cell").where("point >= _low and point < _high")
            .withColumn("_rank", rank).where("_rank < slots")
            .withColumn("pass", F.expr("_rank div blocks"))
            .withColumn("_block", F.expr("_rank % blocks"))
            .select(place.alias("slot"), "source_no", "pass", F.col("_block").alias("block"),
                    start.alias("from_word"),
                    F.least(start + block_words, F.when(
                        F.col("pass") < F.col("passes"), F.col("source_size"))
                        .otherwise(F.col("rest_words"))).alias("to_word")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_repeats: float = 2, block_words: int = BLOCK_WORDS,
                seed: int = 17) -> DataFrame:
    """How many words of each document a mix of its source takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns
    one row per input row: doc_id, size (words), source_size, target (of the source), taken
    (words the mix reads, repeats counted), source, text_hash.  A source's taken words sum to
    its target, rounded.  A null source is a source of its own; null, empty and blank texts
    have size 0 and are taken 0 times; repeated rows are separate documents; no rows give no
    rows.  The same rows give the same mix in any order and partitioning.
    """
    text_hash = F.xxhash64("text")
    sized = reliable_checkpoint(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), text_hash.alias("text_hash"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text_hash, F.lit(seed)), 32).alias("shuffle")))
    targets = reliable_checkpoint(source_targets(sized, weights, share, most_repeats))
    slots = schedule(targets, block_words)

    buckets = F.expr(f"1 + source_size div {BUCKET_WORDS}")
    placed = (sized.join(targets.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("bucket", F.shiftright(F.col("shuffle") * buckets, 32)))
    order = ["shuffle", "doc_id", "text_hash"]
    inside = Window.partitionBy("source_no", "bucket").orderBy(*order)
    streams = with_running_total(placed.withColumn("place", F.row_number().over(inside)),
                                 "source_no", "bucket", ["place"], "size", "start")
    end = F.col("start") + F.col("size")
    row = ["doc_id", "size", "source_size", "target", "source", "text_hash", "source_no",
           "bucket", "place"]
    # greatest() and least() skip nulls, so blocks without a slot are told apart first.
    read = F.when(F.col("from_word").isNotNull(),
                  F.least(end, "to_word") - F.greatest("start", "from_word"))
    return (streams
            .withColumn("block", F.explode(F.expr(
                f"sequence(start div {block_words}, "
                f"(start + greatest(size, 1L) - 1) div {block_words})")))
            .join(slots.select("source_no", "block", "from_word", "to_word"),
                  ["source_no", "block"], "left")
            .groupBy(*row)
            .agg(F.sum(F.greatest(F.coalesce(read, F.lit(0)), F.lit(0))).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "text_hash"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a mix, each repeated as often as the mix reads it.

    A document comes out ``round(taken / size)`` times, whole, with all its columns; one
    that is read less than half is left out.  Repeated rows come out once for each copy
    that the mix reads.  Settings are those of ``mix_sources``.
    """
    copies = (mix_sources(docs, **settings).where("taken > 0")
              .groupBy("doc_id", "text_hash", "source")
              .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
              .where("copies > 0")
              .withColumnsRenamed({"doc_id": "id", "text_hash": "hash", "source": "from"}))
    renamed, inside, back = set_aside(docs)
    key = {"id": inside["doc_id"], "hash": "text_hash", "from": inside["source"]}
    single = renamed.withColumn("text_hash", F.xxhash64(inside["text"])).dropDuplicates(
        list(key.values()))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in key.items()]
    return (single.join(copies, same)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*back))
