"""Nearest-in-time matching (an as-of join in both directions, keeping ties).

For every left row the operator finds the right rows on the same key whose
time is closest, before or after.  A plain equi-join on the key followed by a
minimum would emit every left x right pair of a key, which is quadratic for
hot keys such as bulk property units.  Instead the search runs on sorted
events:

1. Within a time bucket (an hour by default) left and right events are sorted
   together per (key, bucket); a running ``last``/``first`` gives the nearest
   right time before and after each left row.
2. Across buckets, right times are summarised per (key, bucket) as min/max;
   a range window over those summaries (at most one row per bucket and key,
   so bounded by the calendar, not by data volume) gives the nearest right
   time in an earlier or a later bucket.
3. The smaller gap wins.  Gaps are counted in whole milliseconds, so right rows
   up to a millisecond apart can tie; they are joined back on (key, millisecond)
   and then compared by gap, so ties are all kept and hardly anything else is
   paired.

Every shuffle is keyed by (key, bucket) or (key, millisecond), so a key that holds a
third of all rows is still spread over many tasks.  The sorted events are
materialised once, so both inputs are read a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.measures import millis_between, time_gap_ms, wall_clock_micros
from cadastra.session import materialize

HOUR_SECONDS = 3600
_LEFT, _RIGHT = 1, 0


def _bucket(t, seconds: int):
    return F.floor(wall_clock_micros(t) / F.lit(seconds * 1000000)).cast("bigint")


def _millisecond(micros):
    return micros - F.pmod(micros, F.lit(1000))


def _search(left: DataFrame, right: DataFrame, left_id: str, key: str, left_time: str,
            right_time: str, bucket_seconds: int, carry: list[str] | None):
    """The sorted-event search.  Returns the searched events (right events
    carry the ``carry`` columns in ``_r``) and the per-left-row gaps."""
    lt = left.filter(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(left_id).alias("_lid"), F.col(key).alias("_k"), F.col(left_time).alias("_t"))
    rsel = [F.col(key).alias("_k"), F.col(right_time).alias("_t")]
    if carry:
        rsel.append(F.struct(*[F.col(c) for c in carry]).alias("_r"))
    rt = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(*rsel)
    lt = lt.withColumn("_b", _bucket(F.col("_t"), bucket_seconds)).withColumn("_kind", F.lit(_LEFT))
    rt = rt.withColumn("_b", _bucket(F.col("_t"), bucket_seconds)).withColumn("_kind", F.lit(_RIGHT))
    if carry:
        lt = lt.withColumn("_r", F.lit(None).cast(rt.schema["_r"].dataType))

    # 1. nearest right time inside the same bucket
    events = lt.unionByName(rt.withColumn("_lid", F.lit(None).cast(lt.schema["_lid"].dataType)))
    # Both windows grow from their start: a frame that reaches to the end would be
    # computed anew for every row.
    w = Window.partitionBy("_k", "_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    right_t = F.when(F.col("_kind") == _RIGHT, F.col("_t"))
    # The searched events feed three consumers (left rows, bucket summaries,
    # tie rows); they are computed once, so the inputs are read only once.
    searched = materialize(events
                .withColumn("_prev_in", F.last(right_t, ignorenulls=True)
                            .over(w.orderBy("_t", "_kind")))
                .withColumn("_next_in", F.last(right_t, ignorenulls=True)
                            .over(w.orderBy(F.desc("_t"), F.desc("_kind")))))
    inner = (searched.filter(F.col("_kind") == _LEFT)
                     .select("_lid", "_k", "_b", "_t", "_prev_in", "_next_in"))

    # 2. nearest right time in an earlier or a later bucket.  The per-bucket
    # summary is aggregated from the events already partitioned by
    # (key, bucket), so it needs no shuffle of its own; the window over it
    # holds at most one row per bucket of a key.
    summary = searched.groupBy("_k", "_b").agg(
        F.max(right_t).alias("_bmax"), F.min(right_t).alias("_bmin"),
        F.max((F.col("_kind") == _LEFT).cast("int")).alias("_has_left"))
    wk = Window.partitionBy("_k")
    outer = (summary
             .withColumn("_prev_out", F.max("_bmax").over(wk.orderBy("_b").rangeBetween(Window.unboundedPreceding, -1)))
             .withColumn("_next_out", F.min("_bmin").over(wk.orderBy(F.desc("_b")).rangeBetween(Window.unboundedPreceding, -1)))
             .filter(F.col("_has_left") == 1)
             .select("_k", "_b", "_prev_out", "_next_out"))

    # 3. the smaller of the two gaps
    both = inner.join(outer, ["_k", "_b"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_out"))
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_out"))
    gap_prev = millis_between(prev, F.col("_t"))
    gap_next = millis_between(F.col("_t"), nxt)
    gaps = (both.select("_lid", "_k", "_t", prev.alias("_prev"), nxt.alias("_next"),
                        F.least(gap_prev, gap_next).alias("gap_ms"))
                .filter(F.col("gap_ms").isNotNull()))
    return searched, gaps


def nearest_gaps(left: DataFrame, right: DataFrame, left_id: str, key: str,
                 left_time: str, right_time: str,
                 bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Per left row: ``left_id``, ``key``, its time as ``_t``, and the nearest
    right time before (``_prev``) and after (``_next``) plus ``gap_ms``.

    Left rows with no right row on their key are dropped.  ``left_id`` must
    identify left rows uniquely."""
    _, gaps = _search(left, right, left_id, key, left_time, right_time, bucket_seconds, None)
    return gaps.withColumnRenamed("_lid", left_id).withColumnRenamed("_k", key)


def nearest_in_time(left: DataFrame, right: DataFrame, left_id: str, key: str,
                    left_time: str, right_time: str,
                    bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Every (left row, right row) pair on the same key at the smallest
    absolute time gap of that left row, ties kept.

    Output: ``left_id``, ``key``, ``gap_ms`` and all right columns except the
    key.  Right rows ride along in the sorted events, so the right input is
    computed once; the tie rows are joined back from those events on
    (key, millisecond).  Times at a gap of whole milliseconds span a
    millisecond on each side, which reaches into two of the clock's."""
    carry = [c for c in right.columns if c != key]
    searched, gaps = _search(left, right, left_id, key, left_time, right_time, bucket_seconds, carry)
    gap, now = F.col("gap_ms"), wall_clock_micros("_t")
    before, after = now - gap * 1000, now + gap * 1000
    is_before = millis_between("_prev", "_t") == gap
    is_after = millis_between("_t", "_next") == gap
    places = [F.when(side, _millisecond(at)) for side, at in (
        (is_before, before - 999), (is_before, before), (is_after, after), (is_after, after + 999))]
    targets = gaps.select(
        F.col("_lid").alias(left_id), "_k", "gap_ms", F.col("_t").alias("_own"),
        F.explode(F.array_distinct(F.array_compact(F.array(*places)))).alias("_target"))
    rights = (searched.filter(F.col("_kind") == _RIGHT)
                      .select("_k", "_t", _millisecond(wall_clock_micros("_t")).alias("_target"), "_r"))
    return (targets.join(rights, ["_k", "_target"])
                   .filter(time_gap_ms("_own", "_t") == gap)
                   .select(left_id, F.col("_k").alias(key), "gap_ms", "_r.*"))
