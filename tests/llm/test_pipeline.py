"""The whole corpus pipeline on small tables with odd rows and columns."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages use for their own results or work columns.
CLASHES = ["_size", "_id", "_copy", "size", "taken", "lang_pred", "lang_score", "quality_score",
           "fingerprint", "component_id", "in0"]


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs.select("*", *[F.lit(n).alias(n) for n in CLASHES]).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{odd}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_whole_rows(spark, folder, tmp_path):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == given.columns and docs.count() > given.count() / 4
        assert docs.distinct().exceptAll(given.distinct()).count() == 0


def test_encoded_documents(spark, folder):
    texts = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        texts.setdefault(row.doc_id, []).append(row.text or "")
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows
    for row in rows:
        assert row.ids in library.encode(texts[row.doc_id]) and row.n_tokens == len(row.ids)


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
