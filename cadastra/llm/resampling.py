"""Quality selection by importance resampling.

Two generative models of hashed words, word pairs and punctuation, one of good texts and
one of the whole corpus, weigh each text by how much likelier it is among good texts.
The Gumbel top-k trick then draws texts without replacement by these weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, chain, mix, slices, split, whole_runs
from cadastra.session import materialize

BUCKETS = 1 << 16
#: Texts that the model of good texts is counted on.
SAMPLE = 20_000


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash bucket of each word, word pair and run of punctuation."""
    words = split(texts, NOT_ALPHANUMERIC, lower=True)
    runs = split(texts, ~NOT_ALPHANUMERIC | WHITE_SPACE)
    own, pairs = words.hashes(), whole_runs(words.first, 2)
    text = words.text
    row = np.concatenate([text, text[pairs], runs.text])
    keys = np.concatenate([own, chain(own, 2)[pairs], mix(runs.hashes(1))])
    return row, (keys % np.uint64(BUCKETS)).astype(np.int64)


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in slices(batch.column(0)):
            total += np.bincount(buckets(texts)[1], minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])


def log_shares(texts: DataFrame) -> np.ndarray:
    """The log probability of each bucket among the texts of a one-column table."""
    rows = texts.mapInArrow(_count_all, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(BUCKETS, 0.5)
    counts[rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return np.log(counts / counts.sum())


def _top(scored: DataFrame, count: int) -> DataFrame:
    """Add ``sampled``, true for the ``count`` rows of greatest ``place`` (a bigint), ties by ``key`` and ``row``.

    The least place is found 16 bits at a time from counts, so no task sorts all rows.
    """
    low, left = 0, count
    for shift in (48, 32, 16, 0):
        inside = scored.where((F.col("place") >= low) & (F.col("place") <= low + (1 << shift + 16) - 1)) if shift < 48 else scored
        digits = inside.groupBy(F.shiftrightunsigned("place", shift).bitwiseAND(0xFFFF).alias("digit")).count().collect()
        for digit, many in sorted(digits, reverse=True):
            if left <= many:
                low += digit << shift
                break
            left -= many
    ties = scored.where(F.col("place") == low).orderBy("key", "row").limit(left).select("row", F.lit(True).alias("tie"))
    return (scored.join(F.broadcast(ties) if left < 10_000 else ties, "row", "left")
            .withColumn("sampled", (F.col("place") > low) | F.col("tie").isNotNull()).drop("tie"))


def resample(documents: DataFrame, good: DataFrame, share: float, seed: int = 1, key: str = "doc_id",
             text: str = "text", sample: int = SAMPLE, evening: float = 0.5) -> DataFrame:
    """Draw the given share of all texts, better ones more likely.

    ``good`` lists keys of texts to imitate; up to ``sample`` of them, picked by a hash, are
    counted.  Returns every row's key, ``log_weight`` and ``sampled``.  A text's log weight is the log
    ratio of its probabilities, divided by its number of words and pairs to the power of
    ``evening``.  At 0 the draw follows the good texts exactly, but the longest decide it alone;
    at 1 length doesn't count.  Null texts are empty and weigh 0.  Repeated rows are drawn like any
    others, and as many rows are drawn as the share gives.  An empty table gives an empty one.
    """
    own = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = good.select(F.col(key).alias("key")).dropna().distinct().orderBy(F.xxhash64("key"), "key").limit(sample)
    target = log_shares(own.join(F.broadcast(chosen), "key", "left_semi").select("text"))
    ratio = target - log_shares(own.select("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                at, bucket = buckets(texts)
                many = np.bincount(at, minlength=len(texts))
                total = np.bincount(at, ratio[bucket], len(texts)) / np.maximum(many, 1) ** evening
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(total)], ["key", "log_weight"])

    kind = own.schema["key"].dataType.simpleString()
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / float(1 << 53)
    # Rows are numbered in the stored table, where a repeated task finds them in the same order.
    scored = materialize(own.mapInArrow(weigh, f"key {kind}, log_weight double")
                         .withColumn("place", F.round((F.col("log_weight") - F.log(-F.log(chance)) + (1 << 20)) * (1 << 32)).cast("bigint"))
                         ).withColumn("row", F.monotonically_increasing_id())
    return _top(scored, round(share * scored.count())).drop("place", "row").withColumnRenamed("key", key)
