"""The corpus pipeline on a small folder of tables."""

import random
import string

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cadastra.llm.token_files import checksum
from tests.llm.data import INSULTS, ODD, SCHEMA, corpus, words


def test_each_stage_takes_out_what_it_should(spark, scratch_dir):
    rows = corpus(21, 300)
    passage = " ".join(words(random.Random(22), "en", 30))
    toxic = [(1000 + k, f"{text} {INSULTS[k % 3]} {INSULTS[(k + 1) % 3]}", lang) for k, text, lang in corpus(23, 60)]
    extra = [(2000, rows[0][1], "de"), (2001, f"{rows[5][1]} {passage}", "en")]
    table = spark.createDataFrame(rows + toxic + extra + ODD, SCHEMA).selectExpr("*", "1 score", "'x' predicted")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, int(k >= 1000)) for k in [*range(250), *range(1000, 1040)]], "doc_id bigint, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, gone = table, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), docs.schema)
        assert left.columns == table.columns
        gone.append({r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in left.select("doc_id").collect()})
        docs = left
    assert gone == [{k for k, _, _ in toxic}, {9000, 9001, 9002, 9003}, {2000, 9005}, {2001}]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in docs.select("doc_id").collect()}
    assert all(len(r["ids"]) == r["length"] and checksum(np.array(r["ids"])) == r["ids_crc32"] for r in packed.collect())
    empty = table.limit(0)
    assert all(stage(spark, empty, scratch_dir).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_different_texts_stay_whatever_their_ids(spark, scratch_dir):
    texts = [x[1] for x in corpus(24, 7)]
    passage = " ".join(words(random.Random(25), "en", 30))
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (3, texts[4]), (None, texts[4]),
            (4, texts[5]), (4, f"{texts[6]} {passage}"), (None, passage), (5, None), (5, None)]
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert sorted(map(str, once.collect())) == sorted(map(str, docs.where("text is null or text != '%s' or doc_id = 2" % texts[4]).collect()))
    clean = corpus_pipeline.drop_leaks(spark, once, scratch_dir)
    assert sorted(map(str, clean.collect())) == sorted(map(str, once.where(f"text is null or text not like '%{passage}'").collect()))


def test_texts_in_no_known_language_go(spark, scratch_dir):
    rng = random.Random(26)
    # Made-up gibberish, and a language that no document names.
    gibberish = [(1000 + k, " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(40)), None) for k in range(20)]
    foreign = [(2000, "все люди рождаются свободными и равными в своем достоинстве и правах", None)]
    fresh = [(3000 + k, text, None) for k, text, _ in corpus(27, 30)]
    docs = spark.createDataFrame(corpus(28, 600) + gibberish + foreign + fresh, SCHEMA)
    left = {r[0] for r in corpus_pipeline.keep_known_languages(spark, docs, scratch_dir).collect()}
    assert left == {*range(600), *range(3000, 3030)}


def test_stages_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a", 2, 3), (2, None, 4, 5)], "doc_id int, text string, _ int, others int")
    kept = corpus_pipeline._keep(docs, lambda own: own.withColumn("good", F.col("text").isNull()), F.col("good"))
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(2, None, 4, 5)]
