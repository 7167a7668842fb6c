"""Person keys.

A person has no key of their own in the registry: identity is a name plus an
identity number.  The scoring jobs build that key in five different styles,
and results depend on which style meets which, so each style is kept apart.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.parse import CONTROL_AND_BLANK, _col, java_trim
from cadastra.functions.text import name_fullwidth, name_lookup, name_no_commas, strip_date_tags

SEP = "^"


def owner_key(name: Column | str, id_no: Column | str) -> Column:
    """Name without commas, '^', untrimmed id number."""
    return F.concat(name_no_commas(name), F.lit(SEP), _col(id_no))


def obligor_key(name: Column | str, id_no: Column | str) -> Column:
    """Name with full-width commas, '^', trimmed id number."""
    return F.concat(name_fullwidth(name), F.lit(SEP), java_trim(id_no))


def fullwidth_key(name: Column | str, id_no: Column | str) -> Column:
    """Name with full-width commas, '^', untrimmed id number (yearly owner score)."""
    return F.concat(name_fullwidth(name), F.lit(SEP), _col(id_no))


def lookup_key(name: Column | str, id_no: Column | str) -> Column:
    """As the obligor key with the name trimmed too: the consistent key."""
    return F.concat(name_lookup(name), F.lit(SEP), java_trim(id_no))


def holder_key(name: Column | str, id_no: Column | str) -> Column:
    """Id number, '^', name without date tags."""
    return F.concat(_col(id_no), F.lit(SEP), strip_date_tags(name))


def plain_key(name: Column | str, id_no: Column | str) -> Column:
    """Name then id number with no separator."""
    return F.concat(_col(name), _col(id_no))


#: Full-width forms of the characters from '!' to '~'.
FULL_WIDTH = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F))
IDEOGRAPHIC_SPACE = "\u3000"


def _fold(c: Column) -> Column:
    """ASCII in place of full-width characters, A-Z in upper case, no white space or control characters."""
    narrow = "".join(chr(c) for c in range(0x21, 0x7F)).upper()
    return F.translate(c, FULL_WIDTH + string.ascii_lowercase + CONTROL_AND_BLANK + IDEOGRAPHIC_SPACE,
                       narrow + string.ascii_uppercase)


def name_fold(name: Column | str) -> Column:
    """A name without date tags, the same for every letter case, character width and spacing."""
    return _fold(strip_date_tags(name))


def id_fold(id_no: Column | str) -> Column:
    """An identity number, the same in its old form of 15 digits and the new one of 18 characters:
    the old lacks the century of birth, and the last character of the new is only a check."""
    own = _fold(_col(id_no))
    return (F.when(own.rlike(r"^[0-9]{15}\z"), F.concat(F.substring(own, 1, 6), F.lit("19"), F.substring(own, 7, 9)))
             .when(F.length(own) == 18, F.substring(own, 1, 17)).otherwise(own))


KEY_STYLES = {
    "owner": owner_key,
    "obligor": obligor_key,
    "lookup": lookup_key,
    "fullwidth": fullwidth_key,
    "holder": holder_key,
    "plain": plain_key,
}


def person_key(style: str, name: Column | str = "name", id_no: Column | str = "id_no") -> Column:
    """Build a person key in one of the styles owner, obligor, lookup, holder, plain."""
    try:
        return KEY_STYLES[style](name, id_no)
    except KeyError:
        raise ValueError(f"unknown person key style {style!r}") from None


def key_id(key: Column | str) -> Column:
    """The id number part of a name-first key: text between the first and second '^'."""
    return F.split_part(_col(key), F.lit(SEP), F.lit(2))
