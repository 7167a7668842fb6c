"""Joins that link parties, cases, titles, mortgages and seizures, and the
seizure labels built from them.

Existence tests deduplicate their right side first (or use semi joins), so a
repeated seizure never multiplies rows.  Sizes are left to adaptive execution:
small sides become broadcast joins at run time, and skewed keys (bulk units,
large lenders) are split by the skew-join optimisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import is_active, parse_decimal, parse_timestamp
from cadastra.operators.filters import (
    HOLDER, OBLIGOR, ownership_cases, parties_by_role, valid_parties,
)
from cadastra.session import materialize


def party_rights(parties: DataFrame, rights: DataFrame, role: str,
                 right_id: str | None = None) -> DataFrame:
    """Valid parties of one role joined to a rights table (titles, mortgages or
    seizures) on case id, keeping every pair."""
    rid = right_id or rights.columns[0]
    r = rights.select(F.col("case_id"), F.col(rid).alias("right_id"), F.col("unit_id"))
    p = parties_by_role(valid_parties(parties), role) \
        .select("party_id", "case_id", "name", "id_no")
    return p.join(r, "case_id").select(
        "party_id", "case_id", "name", "id_no", "right_id", "unit_id")


def owner_holdings(parties: DataFrame, cases: DataFrame, titles: DataFrame) -> DataFrame:
    """Valid holders joined to ownership cases and to titles of any status."""
    holders = parties_by_role(valid_parties(parties), HOLDER) \
        .select("party_id", "case_id", "name", "id_no", "share", "id_type")
    own = ownership_cases(cases).select("case_id")
    t = titles.select("case_id", "title_id", "unit_id", "price")
    return holders.join(own, "case_id", "left_semi").join(t, "case_id").select(
        "party_id", "case_id", "name", "id_no", "share", "id_type",
        "title_id", "unit_id", "price")


def completed_cases(cases: DataFrame) -> DataFrame:
    """Cases with status 1, a unit and a parseable completion time."""
    return (cases.filter(is_active("status") & F.col("unit_id").isNotNull())
                 .withColumn("completed_ts", parse_timestamp("completed_at"))
                 .filter(F.col("completed_ts").isNotNull()))


def settled_mortgages(mortgages: DataFrame, cases: DataFrame) -> DataFrame:
    """Mortgages with amount above zero whose case is completed, carrying the
    case's completion time."""
    done = completed_cases(cases).select("case_id", F.col("completed_ts").alias("completed_at"))
    m = (mortgages.withColumn("amount_v", parse_decimal("amount"))
                  .filter(F.col("amount_v") > 0)
                  .select("mortgage_id", "case_id", "unit_id",
                          parse_timestamp("start_at").alias("start_at"),
                          parse_timestamp("end_at").alias("end_at"),
                          F.col("amount_v").alias("amount")))
    return m.join(done, "case_id").select(
        "mortgage_id", "case_id", "unit_id", "start_at", "end_at", "amount", "completed_at")


def confirmed_seizures(cases: DataFrame, seizures: DataFrame) -> DataFrame:
    """Cases that match a seizure on both case id and unit id (exact text)."""
    s = seizures.select("case_id", "unit_id")
    return cases.select("case_id", "unit_id").join(s, ["case_id", "unit_id"], "left_semi")


def seizure_units(seizures: DataFrame) -> DataFrame:
    """Distinct non-null unit ids that carry a seizure."""
    return seizures.filter(F.col("unit_id").isNotNull()).select("unit_id").distinct()


def flag_by_membership(df: DataFrame, keys: DataFrame, on: list[str] | str,
                       flag: str = "seized") -> DataFrame:
    """Add an int column that is 1 when the row's key is among ``keys``.

    ``keys`` is deduplicated first, so the left side is never multiplied, and
    materialised, so a hot key on the left can be split by adaptive skew
    handling (or the key set broadcast when it is small)."""
    on = [on] if isinstance(on, str) else on
    marked = materialize(keys.select(*on).distinct().withColumn("_hit", F.lit(1)))
    return (df.join(marked, on, "left")
              .withColumn(flag, F.coalesce(F.col("_hit"), F.lit(0)).cast("int"))
              .drop("_hit"))


def case_seizure_flag(cases: DataFrame, seizures: DataFrame) -> DataFrame:
    """Each case with a unit, labelled 1 if any seizure names that unit."""
    c = cases.filter(F.col("unit_id").isNotNull()).select("case_id", "unit_id")
    return flag_by_membership(c, seizure_units(seizures), "unit_id") \
        .select("case_id", "seized").distinct()


def borrower_seizure_flag(parties: DataFrame, seizures: DataFrame) -> DataFrame:
    """Each obligor (name, id_no), labelled 1 if they are obligor on the case of
    a seizure that names a unit.  Cases are not consulted."""
    ob = parties_by_role(valid_parties(parties), OBLIGOR).select("name", "id_no", "case_id")
    seized_cases = seizures.filter(F.col("unit_id").isNotNull()).select("case_id")
    hits = ob.join(seized_cases, "case_id", "left_semi").select("name", "id_no")
    people = ob.select("name", "id_no").distinct()
    return flag_by_membership(people, hits, ["name", "id_no"])


def collateral_seizure_flag(mortgages: DataFrame, seizures: DataFrame) -> DataFrame:
    """Each mortgaged unit, labelled 1 if a seizure names it too."""
    units = mortgages.filter(F.col("unit_id").isNotNull()).select("unit_id").distinct()
    return flag_by_membership(units, seizure_units(seizures), "unit_id")


def enrich_with_default(left: DataFrame, right: DataFrame, on: list[str] | str,
                        defaults: dict[str, object] | None = None) -> DataFrame:
    """Left join; unmatched rows take ``defaults`` for the named right columns
    and stay NULL for the others."""
    out = left.join(right, on, "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out
