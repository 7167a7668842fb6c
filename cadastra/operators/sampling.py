"""Stratified sampling.

``stratified_sample_exact`` draws exactly ceil(n_c x f_c) rows of every class
c without replacement.  Rows are ordered by a seeded 64-bit hash of their
content; the hash's top bits cut each class into fixed buckets.  Bucket sizes
(classes x 65,536 rows at most, whatever the data size) decide which buckets
are taken whole and which single bucket per class is cut, and only the rows of
that boundary bucket are ranked.  No task ever holds a whole class, and the
choice does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import materialize

HASH_BUCKET_BITS = 16


def _fraction_of(label, fractions: dict) -> F.Column:
    expr = F.lit(None).cast("double")
    for value, frac in fractions.items():
        expr = F.when(label == F.lit(value), F.lit(float(frac))).otherwise(expr)
    return expr


def stratified_sample_exact(df: DataFrame, label: str, fractions: dict, seed: int) -> DataFrame:
    """Exactly ceil(n_c * fractions[c]) rows of each class c (double arithmetic).

    A class present in the data without a fraction raises an error when the
    job runs.  Identical rows are interchangeable; the rows kept are fixed by
    ``seed`` and the row contents only."""
    for frac in fractions.values():
        if not 0.0 <= float(frac) <= 1.0 or math.isnan(float(frac)):
            raise ValueError("fractions must lie in [0, 1]")
    cols = df.columns
    lab = F.col(label)
    frac = _fraction_of(lab, fractions)
    # The rows are read twice (bucket counts, then the pick), so they are
    # computed once and kept in the shared folder.
    hashed = materialize(
        df.withColumn("_frac", F.when(frac.isNotNull(), frac).otherwise(
              F.raise_error(F.concat(F.lit("no sampling fraction for class "),
                                     lab.cast("string")))))
          .withColumn("_h", F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]))
          .withColumn("_b", F.shiftrightunsigned("_h", 64 - HASH_BUCKET_BITS)))
    counts = hashed.groupBy(label, "_b").agg(F.count("*").alias("_cnt"), F.first("_frac").alias("_frac"))
    per_class = Window.partitionBy(label)
    in_order = per_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    plan = (counts
            .withColumn("_before", F.coalesce(F.sum("_cnt").over(in_order), F.lit(0)))
            .withColumn("_quota", F.ceil(F.sum("_cnt").over(per_class).cast("double") * F.col("_frac")))
            .withColumn("_need", F.col("_quota") - F.col("_before"))
            .filter(F.col("_need") > 0)
            .select(label, "_b", "_need", (F.col("_need") >= F.col("_cnt")).alias("_whole")))
    # ``plan`` has at most one row per (class, bucket): 65,536 per class.
    picked = hashed.join(F.broadcast(plan), [label, "_b"])
    rank = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", *cols))
    boundary = picked.filter(~F.col("_whole")).withColumn("_r", rank) \
        .filter(F.col("_r") <= F.col("_need")).select(*cols)
    whole = picked.filter(F.col("_whole")).select(*cols)
    return whole.unionByName(boundary)


def approx_stratified_sample(df: DataFrame, label: str, fractions: dict, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept independently with its class fraction."""
    return df.sampleBy(label, {k: float(v) for k, v in fractions.items()}, seed)
