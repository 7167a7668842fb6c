"""Strict parsers for the registry's text columns.

Every registry column arrives as text.  These expressions turn it into typed
values and yield NULL for anything that does not parse, so a dirty value never
fails a job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trimming" in the registry rules: every code point from
# U+0000 to U+0020 (blank, tab, CR, LF and the other controls).
CONTROL_AND_BLANK = "".join(chr(c) for c in range(0, 0x21))

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of a second.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Ownership right types: 4, 6 and 8; '4,6,8' is a combined code read as 4.
OWNERSHIP_RIGHT_CODES = (4, 6, 8)
COMBINED_RIGHT_CODE = "4,6,8"

# Fallbacks when an identity number holds no usable birth date.
FALLBACK_BIRTH_PERIOD = 197001
FALLBACK_BIRTH_YEAR = 1970


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_BLANK))


def parse_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' as timestamp_ntz; impossible dates and
    any other text give NULL.  No time zone is involved."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str) -> Column:
    """Decimal text, blanks trimmed, as double; thousands commas, words and
    exponents give NULL."""
    t = java_trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_integer(c: Column | str) -> Column:
    """Base-10 integer text, blanks trimmed, as int; '1.0' or overflow give NULL."""
    t = java_trim(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def is_active(status: Column | str) -> Column:
    """Status text that reads as the integer 1 (completed case, current record)."""
    return F.coalesce(parse_integer(status) == 1, F.lit(False))


def normalize_right_type(c: Column | str) -> Column:
    """Right type code as int, reading the combined code '4,6,8' as 4."""
    return parse_integer(F.replace(_col(c), F.lit(COMBINED_RIGHT_CODE), F.lit("4")))


def parse_share(c: Column | str) -> Column:
    """Ownership share as a fraction.

    A missing share counts as a whole share (1).  '﹪' reads as '%', and text
    ending in '%' is the number before it divided by 100; other text is a plain
    decimal; anything else, such as '1/2', is NULL.
    """
    c = _col(c)
    t = java_trim(F.replace(c, F.lit("﹪"), F.lit("%")))
    is_pct = t.endswith("%")
    pct_value = parse_decimal(F.regexp_replace(t, "%$", "")) / F.lit(100.0)
    return (F.when(c.isNull(), F.lit(1.0))
             .when(is_pct, pct_value)
             .otherwise(parse_decimal(t)))


def _digits_or(c: Column, start: int, length: int, fallback: int) -> Column:
    part = F.substring(c, start, length)
    ok = part.rlike(f"^[0-9]{{{length}}}$") & (part.cast("int") > 0)
    return F.when(c.isNull(), F.lit(None).cast("int")) \
            .when(ok, part.cast("int")) \
            .otherwise(F.lit(fallback))


def birth_period(id_no: Column | str) -> Column:
    """Characters 7-12 of an identity number as a yyyyMM integer, 197001 when
    they are not six ASCII digits above zero; NULL for a NULL id."""
    return _digits_or(_col(id_no), 7, 6, FALLBACK_BIRTH_PERIOD)


def birth_year(id_no: Column | str) -> Column:
    """Characters 7-10 of an identity number as a year, 1970 as fallback."""
    return _digits_or(_col(id_no), 7, 4, FALLBACK_BIRTH_YEAR)
