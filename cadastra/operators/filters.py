"""Row filters over registry tables.  All are narrow (no shuffle) and push
their predicates down to the scan where the column is stored as is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import is_active, java_trim, normalize_right_type, parse_decimal
from cadastra.functions.parse import OWNERSHIP_RIGHT_CODES

HOLDER = "qlr"
OBLIGOR = "ywr"
MISSING = "0"
ORGANISATION_ID_TYPES = ("6", "7")


def valid_parties(parties: DataFrame, require_case: bool = True,
                  require_role: bool = False) -> DataFrame:
    """Party rows with a usable name and identity number: both non-null and
    not exactly '0'; the case id must be present unless ``require_case`` is off."""
    cond = (F.col("name").isNotNull() & (F.col("name") != MISSING)
            & F.col("id_no").isNotNull() & (F.col("id_no") != MISSING))
    if require_case:
        cond = cond & F.col("case_id").isNotNull()
    if require_role:
        cond = cond & F.col("role").isNotNull()
    return parties.filter(cond)


def parties_by_role(parties: DataFrame, role: str) -> DataFrame:
    """Holders ('qlr') or obligors ('ywr'), compared as exact text."""
    return parties.filter(F.col("role") == role)


def ownership_cases(cases: DataFrame) -> DataFrame:
    """Cases whose right type reads as 4, 6 or 8, with ``right_code`` added."""
    return (cases.withColumn("right_code", normalize_right_type("right_type"))
                 .filter(F.col("right_code").isin(*OWNERSHIP_RIGHT_CODES)))


def active_records(df: DataFrame, status: str = "status") -> DataFrame:
    """Cases, titles or mortgages whose status reads as the integer 1."""
    return df.filter(is_active(status))


def positive_values(df: DataFrame, column: str) -> DataFrame:
    """Rows whose decimal text in ``column`` is above zero (NULL and NaN drop)."""
    v = parse_decimal(column)
    return df.filter((v > 0) & ~F.isnan(v))


def natural_persons(parties: DataFrame) -> DataFrame:
    """Drop organisations (identity type exactly '6' or '7'); keep NULL types."""
    return parties.filter(~F.coalesce(F.col("id_type").isin(*ORGANISATION_ID_TYPES), F.lit(False)))


def full_length_ids(parties: DataFrame) -> DataFrame:
    """Rows whose identity number has 18 characters once trimmed."""
    return parties.filter(F.length(java_trim("id_no")) == 18)


def find_person(parties: DataFrame, fragment: str, column: str = "id_no") -> DataFrame:
    """Rows whose identity number (or another key column) contains ``fragment``."""
    if not fragment:
        raise ValueError("fragment must be non-empty")
    return parties.filter(F.col(column).contains(fragment))
