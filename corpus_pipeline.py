"""Prepare the documents table for training: filter, deduplicate, mix and encode.

Each stage takes the session, the documents so far and the folder of tables, and works on all
that the stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.jobs import piece_model
from postwave.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from postwave.llm.mixing import mixed_documents
from postwave.llm.quality import learn_quality, score_quality
from postwave.llm.sentencepiece_codec import encode_documents
from postwave.llm.simhash import without_near_duplicates
from postwave.session import fresh_folder
from postwave.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.25
LEAST_QUALITY = 0.5


def keep_judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], results: list[str],
                keep: Column) -> DataFrame:
    """Documents for which ``keep`` holds once ``judge`` has added the columns ``results``.

    Columns of the same names that the documents already have come back unchanged.
    """
    own = {c: f"own {c}" for c in docs.columns if c.lower() in results}
    return judge(docs.withColumnsRenamed(own)).where(keep).select(
        *[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; without labelled ones, texts with no letter."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return keep_judged(docs, lambda d: identify_languages(d, model), ["lang_pred", "lang_score"],
                       (F.col("lang_pred") != UNDETERMINED)
                       & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good; without a model all stay."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return keep_judged(docs, lambda d: score_quality(d, model), ["quality_score"],
                       F.coalesce(F.col("quality_score") >= LEAST_QUALITY, F.lit(True)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in three bits or fewer."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_documents(docs, piece_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again."""
    folder = fresh_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
