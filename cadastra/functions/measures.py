"""Numeric measures: time gaps, loan terms, ratios, weights and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.parse import _col, parse_decimal

MS_PER_365_DAY_YEAR = 31536000000.0
MICROS_PER_DAY = 86400000000


def wall_clock_micros(t: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a timestamp_ntz, counted on the
    wall clock: no session time zone takes part."""
    t = _col(t)
    return (F.unix_date(F.to_date(t)).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(t).cast("bigint") * F.lit(3600000000)
            + F.minute(t).cast("bigint") * F.lit(60000000)
            + (F.date_part(F.lit("SECOND"), t) * F.lit(1000000)).cast("bigint"))


def millis_between(a: Column | str, b: Column | str) -> Column:
    """Signed whole milliseconds from a to b (truncated toward zero)."""
    us = wall_clock_micros(b) - wall_clock_micros(a)
    return (F.signum(us) * F.floor(F.abs(us) / F.lit(1000))).cast("bigint")


def time_gap_ms(a: Column | str, b: Column | str) -> Column:
    """Absolute difference of two timestamps in milliseconds."""
    return F.abs(millis_between(a, b))


def term_years(start: Column | str, end: Column | str) -> Column:
    """Signed term in 365-day years, halves rounded toward +infinity."""
    ms = millis_between(start, end)
    return F.floor(ms / F.lit(MS_PER_365_DAY_YEAR) + F.lit(0.5)).cast("bigint")


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b as double, NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_to_bucket(x: Column | str, width: float = 10.0) -> Column:
    """Round to the nearest multiple of ``width``, halves upward."""
    w = F.lit(float(width))
    return F.floor(_col(x) / w + F.lit(0.5)).cast("double") * w


def ownership_weight(party_nature: Column | str, co_ownership: Column | str) -> Column:
    """Weight of a holding by nature code: '0' is 1, '1' is 0.5, other codes take
    the co-ownership code as a number; a NULL code gives NULL."""
    pn = _col(party_nature)
    return (F.when(pn.isNull(), F.lit(None).cast("double"))
             .when(pn == "0", F.lit(1.0))
             .when(pn == "1", F.lit(0.5))
             .otherwise(parse_decimal(co_ownership)))


def documented_weight(co_ownership: Column | str, share: Column | str) -> Column:
    """Weight by co-ownership code: '0' is 1, '1' is 0.5, other codes take the
    share as a number; a NULL code gives NULL."""
    co = _col(co_ownership)
    return (F.when(co.isNull(), F.lit(None).cast("double"))
             .when(co == "0", F.lit(1.0))
             .when(co == "1", F.lit(0.5))
             .otherwise(parse_decimal(share)))


def nested_root(x: Column | str, halvings: int) -> Column:
    """x ** (1 / 2**halvings) by repeated square roots, which keeps results
    identical across engines."""
    c = _col(x)
    for _ in range(halvings):
        c = F.sqrt(c)
    return c
