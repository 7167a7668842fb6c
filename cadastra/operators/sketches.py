"""Approximate aggregates for sizing and monitoring: distinct people per
role (theta sketches) and price quartiles (Greenwald-Khanna style
``percentile_approx``).  Both merge partial sketches across partitions, so
no group is ever gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups of up to about 2^15 people are counted exactly; the error of larger ones stays near 0.6%.
DISTINCT_LOG_SIZE = 15
QUANTILE_ACCURACY = 10000


def approx_distinct_by(df: DataFrame, group: str, keys: list[str],
                       out: str = "approx_count") -> DataFrame:
    """Approximate number of distinct ``keys`` per ``group``, in one pass; small groups are exact."""
    ident = F.xxhash64(*[F.col(k) for k in keys])
    return df.groupBy(group).agg(F.theta_sketch_estimate(
        F.theta_sketch_agg(ident, DISTINCT_LOG_SIZE)).cast("bigint").alias(out))


def approx_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact count and approximate 25th, 50th and 75th percentiles per group."""
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (df.groupBy(group).agg(F.count("*").alias("n"), q.alias("_q"))
              .select(group, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75")))
