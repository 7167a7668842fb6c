"""Purchase risk: which mortgage financed each purchase, at what leverage, and
was the property ever seized?

A purchase is an ownership case.  The financing mortgage is the settled
mortgage on the same unit whose case was completed nearest in time, before or
after; ties are all kept and one mortgage may serve several purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import lookup_key, parse_decimal, parse_timestamp, safe_divide, term_years
from cadastra.operators.asof import nearest_gaps, nearest_in_time
from cadastra.operators.filters import ownership_cases, positive_values, valid_parties
from cadastra.operators.linking import flag_by_membership, seizure_units, settled_mortgages
from cadastra.session import materialize

PRICE_UNITS_PER_AMOUNT_UNIT = 10000.0  # mortgage amounts are in units of 10,000 yuan


def purchase_cases(cases: DataFrame) -> DataFrame:
    """Ownership cases of any status with a unit and a completion time."""
    return (ownership_cases(cases)
            .withColumn("completed_ts", parse_timestamp("completed_at"))
            .filter(F.col("completed_ts").isNotNull() & F.col("unit_id").isNotNull())
            .select("case_id", "unit_id", "completed_ts"))


def matchable_mortgages(mortgages: DataFrame, cases: DataFrame) -> DataFrame:
    """Settled mortgages with a unit and parseable start and end dates."""
    return (settled_mortgages(mortgages, cases)
            .filter(F.col("unit_id").isNotNull() & F.col("start_at").isNotNull()
                    & F.col("end_at").isNotNull())
            .withColumnRenamed("case_id", "mortgage_case_id"))


def min_gap_per_case(cases: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Smallest gap in ms between each purchase and a settled mortgage on its unit."""
    gaps = nearest_gaps(purchase_cases(cases), matchable_mortgages(mortgages, cases),
                        left_id="case_id", key="unit_id",
                        left_time="completed_ts", right_time="completed_at")
    return gaps.select("case_id", F.col("gap_ms").alias("min_gap_ms"))


def sorted_min_gaps(cases: DataFrame, mortgages: DataFrame) -> DataFrame:
    """``min_gap_per_case`` totally ordered by case id (text, by code point)."""
    return min_gap_per_case(cases, mortgages).orderBy(F.col("case_id").asc())


def nearest_mortgage_rows(cases: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Every (purchase, settled mortgage) pair at the purchase's smallest gap,
    with the mortgage's amount, start and end."""
    return nearest_in_time(purchase_cases(cases), matchable_mortgages(mortgages, cases),
                           left_id="case_id", key="unit_id",
                           left_time="completed_ts", right_time="completed_at")


def nearest_mortgage(cases: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Purchase case, unit, nearest mortgage, its case and the gap in ms."""
    return nearest_mortgage_rows(cases, mortgages).select(
        "case_id", "unit_id", "mortgage_id", "mortgage_case_id", "gap_ms")


def purchase_risk(cases: DataFrame, mortgages: DataFrame, titles: DataFrame,
                  seizures: DataFrame) -> DataFrame:
    """Per purchase title: the nearest mortgage's leverage and the unit's seizure label.

    ``price_to_loan`` is price / 10,000 / amount and ``annual_ratio`` further
    divides by the term in whole years (NULL for a zero-year term)."""
    near = nearest_mortgage_rows(cases, mortgages)
    priced = positive_values(titles, "price").select("case_id", parse_decimal("price").alias("price_v"))
    price_in_amount_units = safe_divide(F.col("price_v"), F.lit(PRICE_UNITS_PER_AMOUNT_UNIT))
    years = term_years("start_at", "end_at")
    rows = (near.join(priced, "case_id")
                .select("case_id", "unit_id", "mortgage_case_id",
                        safe_divide(price_in_amount_units, F.col("amount")).alias("price_to_loan"),
                        safe_divide(safe_divide(price_in_amount_units, years), F.col("amount"))
                        .alias("annual_ratio")))
    labelled = flag_by_membership(rows, seizure_units(seizures), "unit_id")
    return labelled.select("case_id", "seized", "unit_id", "price_to_loan",
                           "annual_ratio", "mortgage_case_id")


def purchase_risk_preview(risk: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` purchase risk rows in a fixed order (case, mortgage case,
    price-to-loan, then the other columns; NULLs first)."""
    order = ["case_id", "mortgage_case_id", "price_to_loan", "seized", "unit_id", "annual_ratio"]
    return risk.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def purchase_party_report(risk: DataFrame, parties: DataFrame, owner_scores: DataFrame) -> DataFrame:
    """Purchase risk rows with each valid party on the purchase case (any role),
    keyed by the consistent lookup key, and that key's owner score and label."""
    p = valid_parties(parties).select("case_id", lookup_key("name", "id_no").alias("person_key"))
    scores = materialize(owner_scores.select("person_key", F.col("score").alias("owner_score"),
                                             F.col("seized").alias("owner_seized")))
    return (risk.join(p, "case_id")
                .join(scores, "person_key", "left")
                .select("case_id", "seized", "unit_id", "price_to_loan", "annual_ratio",
                        "mortgage_case_id", "person_key", "owner_score", "owner_seized"))
