"""The corpus operators applied to a folder of Parquet tables.

Each function takes the session and the folder, and returns one row per document,
piece or match.  Where a model is learned, a hash of the document's id decides which
documents it learns from, so that ``held_out`` documents measure it.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import (
    compression, decontamination, kneser_ney, languages, lines, packing, resampling, shingle_join, token_files, toxicity)

#: States the result of ``texts_without_repeated_lines`` (DuckDB dialect).
REPEATED_LINES_SQL = (Path(__file__).parent / "repeated_lines.sql").read_text()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, compression and a verdict for every document."""
    return compression.judge_texts(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.train(documents.where(~held_out(3)))
    return languages.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(3).alias("held_out"), "lang_pred", "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a language model of the corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = kneser_ney.train(documents.where(~held_out(5)))
    return kneser_ney.score_texts(documents, model).select(
        "doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, read(spark, folder, "labels").where(~held_out(3)))
    return toxicity.score_texts(documents, model).select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 4096 tokens."""
    pieces = packing.cut_texts(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return shingle_join.link_texts(read(spark, folder, "documents"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read each document's ids back."""
    index = token_files.write_tokens(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return token_files.read_checksums(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to documents labelled good, and whether it was drawn.
    The share drawn is that of the good ones among those labelled."""
    labels = read(spark, folder, "labels")
    share = labels.agg(F.avg("quality")).first()[0]
    return resampling.resample(read(spark, folder, "documents"), labels.where("quality = 1"), 1.0 if share is None else share)


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the lines that an earlier document has too."""
    return lines.drop_repeated_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
