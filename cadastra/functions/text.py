"""Text cleaning for names, debtor fields and share notes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.parse import _col, java_trim

# A date tag appended to a name, e.g. '<2017.01.13>'; each dot is any character.
DATE_TAG_PATTERN = r"(?s)<[0-9]+.[0-9]+.[0-9]+>"
# First signed integer or decimal in free text.
FIRST_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
FULLWIDTH_COMMA = "，"


def scrub_line_breaks(c: Column | str) -> Column:
    """Replace each CR+LF pair with one space; lone CR or LF stay."""
    return F.replace(_col(c), F.lit("\r\n"), F.lit(" "))


def name_no_commas(name: Column | str) -> Column:
    """Name with every ASCII comma deleted."""
    return F.replace(_col(name), F.lit(","), F.lit(""))


def name_fullwidth(name: Column | str) -> Column:
    """Name with every ASCII comma turned into a full-width comma."""
    return F.replace(_col(name), F.lit(","), F.lit(FULLWIDTH_COMMA))


def name_lookup(name: Column | str) -> Column:
    """Full-width-comma name, trimmed of characters up to U+0020."""
    return java_trim(name_fullwidth(name))


def strip_date_tags(name: Column | str) -> Column:
    """Remove every '<digits?digits?digits>' tag from a name."""
    return F.regexp_replace(_col(name), DATE_TAG_PATTERN, "")


def first_number(note: Column | str) -> Column:
    """First number in a share note as text, NULL if there is none."""
    return F.regexp_substr(_col(note), F.lit(FIRST_NUMBER_PATTERN))


def name_position(note: Column | str, name: Column | str) -> Column:
    """Zero-based position of a name inside a note, -1 if absent."""
    return F.position(_col(name), _col(note)) - F.lit(1)
