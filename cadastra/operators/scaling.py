"""Min-max scaling of numeric features and of vector columns.

Minimum and maximum are computed by aggregations that Spark runs as scalar
subqueries (partial aggregates on every partition, one value each; several
over the same input are merged into one pass), and their values are used
inline by every row; a constant dimension maps to 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scaled(x, lo, hi):
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def min_max_scale(df: DataFrame, columns: list[str], drop_nulls: bool = True) -> DataFrame:
    """Rescale each listed numeric column to [0, 1] by its minimum and maximum."""
    if drop_nulls:
        df = df.dropna(subset=columns)
    out = []
    for c in df.columns:
        if c in columns:
            x = F.col(c).cast("double")
            lo = df.select(F.min(x)).scalar()
            hi = df.select(F.max(x)).scalar()
            out.append(_scaled(x, lo, hi).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def min_max_scale_vectors(df: DataFrame, id_col: str, vec_col: str, out_col: str = "scaled") -> DataFrame:
    """Rescale every dimension of an array column to [0, 1].

    Rows whose array is NULL, holds a NULL, or differs in length from the most
    common length are left out of the fit and of the output."""
    arr = F.col(vec_col)
    clean = df.filter(arr.isNotNull() & ~F.exists(arr, lambda v: v.isNull())) \
              .select(F.col(id_col), arr.cast("array<double>").alias("_v"))
    clean = clean.withColumn("_len", F.size("_v"))
    usual_len = (clean.groupBy("_len").agg(F.count("*").alias("_n"))
                      .orderBy(F.col("_n").desc(), F.col("_len").desc()).limit(1)
                      .select("_len").scalar())
    kept = clean.filter(F.col("_len") == usual_len)
    # Per-dimension extremes: explode with position and aggregate per
    # position; the result has one row per dimension, gathered into one
    # array ordered by dimension.
    per_dim = (kept.select(F.posexplode("_v").alias("_i", "_x"))
                   .groupBy("_i").agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")))
    bounds = per_dim.agg(F.sort_array(F.collect_list(F.struct("_i", "_lo", "_hi")))).scalar()
    return (kept.withColumn("_b", bounds)
                .select(F.col(id_col),
                        F.zip_with("_v", "_b", lambda x, b: _scaled(x, b["_lo"], b["_hi"])).alias(out_col)))
