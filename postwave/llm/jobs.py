"""Runnable jobs over a folder of tables, one per text-preparation operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.language_id import held_out, identify_languages, learn_languages
from postwave.llm.license_scan import scan_licenses
from postwave.llm.mixing import mix_sources
from postwave.llm.quality import learn_quality, score_quality
from postwave.llm.ranked_search import ranked_search
from postwave.llm.resharding import file_numbers, rewrite_shards
from postwave.llm.sentencepiece_codec import decode_documents, encode_documents
from postwave.llm.simhash import near_duplicate_groups
from postwave.llm.source_divergence import source_divergence
from postwave.llm.threshold_search import scaled_vectors, top_k
from postwave.llm.wrappers import extract_main_text
from postwave.session import fresh_folder
from postwave.sources.tables import read_table

SHARDS = 24


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_ids_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    model = piece_model()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model)
    ids = encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    return (decode_documents(ids, model, ["doc_id", "n_tokens", "ids_sha256"])
            .withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it is in."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", "quality_score",
        F.coalesce(F.col("quality_score") >= 0.5, F.lit(True)).alias("keep"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is kept out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from their present files into stored shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "*", F.col("_metadata.file_path").alias("file"),
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row"))
    numbered = file_numbers(docs, shards=SHARDS).drop("file")
    return rewrite_shards(numbered, SHARDS, fresh_folder(spark, "shards"), "row").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license labels and the places where a license's name stands."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that rank highest for the words of each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "benchmark"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of its language's other sources."""
    return source_divergence(read_table(spark, data_dir, "documents"))
