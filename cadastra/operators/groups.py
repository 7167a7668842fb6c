"""Per-group results attached to each row of the group.

Both operators aggregate first (partial aggregation on every partition, so a
group holding a third of all rows costs one small partial result per
partition) and join the one-row-per-group result back on the keys.  A window
partitioned by the keys would put a whole hot group into one task.  The
per-group result is materialised before the join back: it is small, it is not
recomputed, and because both join sides then arrive through plain shuffles,
adaptive execution can split a hot group's rows over many tasks (or broadcast
the per-group table when it is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.session import materialize


def keep_group_minimum(df: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Every row whose ``by`` equals its group's minimum (ties all kept; rows
    with a NULL ``by`` never qualify)."""
    minima = materialize(df.groupBy(*keys).agg(F.min(by).alias("_min")))
    return (df.join(minima, keys)
              .filter(F.col(by) == F.col("_min"))
              .drop("_min"))


def attach_group_totals(df: DataFrame, keys: list[str], totals: dict[str, Column]) -> DataFrame:
    """Each row with its group's aggregates, e.g.
    ``{"loan_count": F.count("*"), "weighted": F.sum("weight")}``."""
    agg = materialize(df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in totals.items()]))
    return df.join(agg, keys)
