"""Removal of lines that several documents share, such as licences, menus and footers.

Lines are told apart by 128 bits of hashes, so that only a document's own row carries its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.session import materialize

WHITE_SPACE = "\x20\t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case.  ``lower`` is much
    faster than ``translate``, but equals it in ASCII text only."""
    lower = F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(lower, F.lit(WHITE_SPACE))


def _hashed(keys: DataFrame, shortest: int) -> DataFrame:
    """Two hashes in place of each ``key`` of at least ``shortest`` characters."""
    return keys.where(F.char_length("key") >= shortest).withColumns(
        {"hash": F.xxhash64("key"), "check": F.xxhash64(F.lit(1), "key")}).drop("key")


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        shortest: int = 10, holders: int = 2) -> DataFrame:
    """Drop the lines that at least ``holders`` documents have, but for the document of smallest id.

    Lines are compared by ``line_key``; those whose key has under ``shortest`` characters stay.
    The others are joined again in their order as the new text, and ``n_lines`` and ``n_dropped``
    count a text's lines before and the dropped ones.  Other columns stay, but any of these two
    names are replaced.  A null or empty text is one empty line and comes back empty.  Every row
    counts as a holder; rows of equal id keep or lose a line together, and those without an id
    count as the largest.  An empty table gives an empty one.
    """
    others = [c for c in documents.columns if c not in (text, "n_lines", "n_dropped")]
    own = documents.select(
        F.struct(*others).alias("others"), F.col(key).alias("id"), F.xxhash64(text).alias("version"),
        F.split(F.coalesce(text, F.lit("")), "\n", -1).alias("lines"))

    # ``explode`` would compute its lines twice, to leave out empty arrays first; there are none.
    keys = F.transform("lines", line_key)
    each = own.select("id", F.explode_outer(F.array_distinct(keys)).alias("key"))
    # Stored, so that adaptive execution can split the rows of a very frequent line when they are joined.
    repeated = materialize(_hashed(each, shortest).groupBy("hash", "check")
                           .agg(F.min("id").alias("first"), F.count("*").alias("held"))
                           .where(F.col("held") >= holders).drop("held"))
    places = own.select("id", "version", F.posexplode_outer(keys).alias("at", "key"))
    dropped = (_hashed(places, shortest).join(repeated, ["hash", "check"]).where(~F.col("id").eqNullSafe(F.col("first")))
               .groupBy(F.col("id").alias("in"), F.col("version").alias("of")).agg(F.collect_set("at").alias("dropped")))

    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text_left = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n"))
    found = {text: text_left} | {c: F.col("others")[c] for c in others}
    return own.join(dropped, F.col("id").eqNullSafe(F.col("in")) & (F.col("version") == F.col("of")), "left").select(
        *(found[c].alias(c) for c in documents.columns if c in found),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
