"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import materialize, store


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each linked value (``node``) the smallest value it is connected to (``component``).

    Large and small stars are built in turn: every value hands its neighbours on to the
    smallest one it knows, until each hangs on the smallest of its component.  That takes a
    number of passes that grows with the logarithm of the longest path.  Links may repeat;
    links to null or to the value itself connect nothing, but keep it in the result.
    """
    start = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    edges = store(start.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = materialize(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.where("a != least").select("a", F.col("least").alias("b"))).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = store(large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                        .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    # Each value now hangs on the smallest of its component; the smallest ones hang on none.
    alone = start.where("a = b").select("a", "b")
    return (edges.unionAll(edges.select("b", "b")).unionAll(alone).groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("component")))
