"""From raw documents to packed training sequences.

``run`` applies the stages in order to a folder's ``documents`` table.  Each result is written
to the shared folder and read again, so a stage can be repeated alone.  All stages but the last
return the columns of their input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import decontamination, languages, packing, shingle_join, toxicity
from cadastra.llm.queries import read, tokenizer
from cadastra.session import fresh_subdir


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents that meet a condition on columns which ``judge`` adds to a table with a
    ``text``.  It doesn't see the other columns, so their names can't clash."""
    filler = "_"  # a struct needs a field even if there are no other columns
    while filler in docs.columns:
        filler += "_"
    others = F.struct(F.lit(0).alias(filler), *(c for c in docs.columns if c != "text")).alias("others")
    return judge(docs.select("text", others)).where(condition).select(
        *("text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are probably toxic.  Null and empty texts and repeated rows are
    judged like any other; without labels nothing is dropped."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return _keep(docs, lambda own: toxicity.score_texts(own, model), F.col("predicted") == 0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that none of the corpus's languages explains, such as random letters or texts in
    other languages, and those without a letter; null and empty texts are among them.  If no document
    names its language, all those with letters stay."""
    model = languages.train(docs)
    known = F.col("text").rlike(r"\p{L}")
    if model.names:
        known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("evidence") >= languages.EVIDENCE)
    return _keep(docs, lambda own: languages.identify(own, model), known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of smallest id, of each group of near-duplicates.  Texts without
    words have no duplicates and stay.  Rows are told apart by a number of their own, as ids can
    be missing or, in tables merged from several sources, stand for different texts."""
    row, folder = "row", fresh_subdir(spark, "numbered")
    while row in docs.columns:
        row += "_"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    own = spark.read.parquet(folder)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    kept = shingle_join.link_texts(own, row).join(own.select(row, "doc_id"), row).groupBy("component_id").agg(first)
    return own.join(kept.select(row), row, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.  Null and empty texts contain none."""
    benchmark = read(spark, sf_dir, "benchmark")
    return _keep(docs, lambda own: decontamination.count_items(own, benchmark), F.col("n_items") == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and pack them, ids included, into training sequences."""
    return packing.pack(packing.cut_texts(docs, tokenizer("word_bpe_49k.json"), with_ids=True))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    folder = fresh_subdir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
