"""Case history chains: follow each case's link to its earlier case until a
case with no earlier link, giving the chain's root and depth.

Chains can be thousands of links long, so the walk uses pointer jumping:
every round joins each unfinished case's pointer with that pointer's own
state, doubling the distance covered, so a chain of length L needs about
log2(L) rounds of distributed joins.  A round that finishes no case proves
that every unfinished case is on, or leads into, a cycle; those get NULL.
Each round's state is checkpointed to the shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import shared_dir


def next_links(links: DataFrame) -> DataFrame:
    """One edge per case: to its smallest (as text) earlier case id."""
    return (links.filter(F.col("case_id").isNotNull() & F.col("prior_case_id").isNotNull())
                 .groupBy("case_id").agg(F.min("prior_case_id").alias("ptr")))


def case_history_chain(links: DataFrame) -> DataFrame:
    """Per linked case: ``root_case_id`` (possibly a legacy id absent from the
    cases table) and ``depth`` (edges followed); NULL for cycles."""
    spark = links.sparkSession
    shared_dir(spark)  # pointer-jumping rounds checkpoint to the shared folder
    edges = next_links(links).checkpoint()
    has_edge = edges.select(F.col("case_id").alias("ptr"), F.lit(False).alias("_end"))
    state = (edges.join(has_edge, "ptr", "left")
                  .select("case_id", "ptr", F.lit(1).alias("depth"),
                          F.coalesce("_end", F.lit(True)).alias("done"))
                  .checkpoint())
    # Finished cases keep their root in ``ptr``; active cases point ahead.
    finished = [state.filter("done").select("case_id", "ptr", "depth")]
    active = state.filter(~F.col("done")).select("case_id", "ptr", "depth")
    remaining = active.count()
    while remaining:
        # Every case's latest state: the finished pieces and the active set.
        latest = active.withColumn("done", F.lit(False))
        for part in finished:
            latest = latest.unionByName(part.withColumn("done", F.lit(True)))
        lookup = latest.select(F.col("case_id").alias("ptr"), F.col("ptr").alias("_ptr2"),
                               F.col("depth").alias("_d2"), F.col("done").alias("_done2"))
        stepped = (active.join(lookup, "ptr")
                         .select("case_id", F.col("_ptr2").alias("ptr"),
                                 (F.col("depth") + F.col("_d2")).alias("depth"),
                                 F.col("_done2").alias("done"))
                         .checkpoint())
        still_active = stepped.filter(~F.col("done")).count()
        if still_active == remaining:
            break  # nothing finished this round: the rest are on or lead into cycles
        remaining = still_active
        finished.append(stepped.filter("done").select("case_id", "ptr", "depth"))
        active = stepped.filter(~F.col("done")).select("case_id", "ptr", "depth")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    cycles = active.select("case_id", F.lit(None).cast("string").alias("ptr"),
                           F.lit(None).cast("int").alias("depth"))
    return (result.unionByName(cycles)
                  .select("case_id", F.col("ptr").alias("root_case_id"), F.col("depth").cast("int")))
