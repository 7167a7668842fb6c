"""Borrower features: people who own a unit and borrow against that same
unit, described by leverage, yearly repayment, weighted property count and
number of loans, with a 0/1 seizure label for modelling.

Two labels exist and stay separate: by person (ever obligor on a seizure's
case) and by unit (the unit carries both a mortgage and a seizure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import (
    documented_weight, ownership_weight, parse_decimal, parse_timestamp, safe_divide,
    term_years,
)
from cadastra.operators.filters import HOLDER, OBLIGOR, parties_by_role, valid_parties
from cadastra.operators.groups import attach_group_totals
from cadastra.operators.linking import (
    borrower_seizure_flag, collateral_seizure_flag, flag_by_membership,
)
from cadastra.operators.sampling import stratified_sample_exact
from cadastra.session import materialize

FEATURE_COLUMNS = ["raw_price_to_loan", "annual_amount", "weighted_properties", "loan_count"]
BALANCE_FRACTIONS = {1: 1.0, 0: 0.01}


def _valid(parties: DataFrame, role: str) -> DataFrame:
    return parties_by_role(valid_parties(parties, require_role=True), role)


def owned_rows(parties: DataFrame, titles: DataFrame) -> DataFrame:
    """Valid holder rows joined to titles that have a unit and a price above 0."""
    t = (titles.filter(F.col("unit_id").isNotNull())
               .withColumn("price_v", parse_decimal("price"))
               .filter(F.col("price_v") > 0)
               .select(F.col("case_id").alias("title_case_id"), "unit_id", "price", "price_v"))
    p = _valid(parties, HOLDER).select("name", "id_no", F.col("case_id").alias("title_case_id"),
                                       "co_ownership", "party_nature", "share")
    return p.join(t, "title_case_id")


def borrowed_rows(parties: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Valid obligor rows joined to the mortgages on their case."""
    m = mortgages.select(F.col("case_id").alias("mortgage_case_id"), "unit_id", "amount",
                         "start_at", "end_at")
    p = _valid(parties, OBLIGOR).select("name", "id_no", F.col("case_id").alias("mortgage_case_id"))
    return p.join(m, "mortgage_case_id")


def owner_loan_link(parties: DataFrame, titles: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Each person's titles paired with their mortgages on the same unit, across cases."""
    return (owned_rows(parties, titles)
            .join(borrowed_rows(parties, mortgages), ["name", "id_no", "unit_id"])
            .select("name", "id_no", "unit_id", "title_case_id", "mortgage_case_id",
                    "co_ownership", "party_nature", "price", "amount", "start_at", "end_at"))


def loan_rows(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
              seizures: DataFrame, label_by: str = "person",
              weights: str = "nature") -> DataFrame:
    """Distinct loan rows: (name, id_no, the holder's two weight columns, price,
    amount, start, end, seized) over owner-borrower pairs on one unit whose
    amount, start and end parse.

    Each side is reduced to its distinct typed values before the pairing
    join, so repeated party rows and repeated titles never multiply pairs."""
    if weights == "nature":
        wcols = ["co_ownership", "party_nature"]
    elif weights == "documented":
        wcols = ["co_ownership", "share"]
    else:
        raise ValueError("weights must be 'nature' or 'documented'")
    owned = owned_rows(parties, titles).select(
        "name", "id_no", "unit_id", *wcols, F.col("price_v").alias("price")).distinct()
    borrowed = (borrowed_rows(parties, mortgages)
                .select("name", "id_no", "unit_id",
                        parse_decimal("amount").alias("amount"),
                        parse_timestamp("start_at").alias("start_at"),
                        parse_timestamp("end_at").alias("end_at"))
                .dropna(subset=["amount", "start_at", "end_at"])
                .distinct())
    pairs = owned.join(borrowed, ["name", "id_no", "unit_id"])
    if label_by == "person":
        flags = borrower_seizure_flag(parties, seizures).filter(F.col("seized") == 1)
        pairs = flag_by_membership(pairs, flags.select("name", "id_no"), ["name", "id_no"])
    elif label_by == "unit":
        flags = collateral_seizure_flag(mortgages, seizures).filter(F.col("seized") == 1)
        pairs = flag_by_membership(pairs, flags.select("unit_id"), "unit_id")
    else:
        raise ValueError("label_by must be 'person' or 'unit'")
    # Loan rows feed both the per-person totals and the rows they are joined
    # back to, so they are computed once.
    return materialize(pairs.select("name", "id_no", *wcols, "price", "amount", "start_at",
                                    "end_at", "seized").distinct())


def _weight(weights: str):
    if weights == "nature":
        return ownership_weight("party_nature", "co_ownership")
    return documented_weight("co_ownership", "share")


def _person_totals(weights: str) -> dict:
    return {"weighted_properties": F.sum(_weight(weights)), "loan_count": F.count("*")}


def per_person_totals(loans: DataFrame, weights: str = "nature") -> DataFrame:
    """Per person: weighted property count (NULL weights left out) and loan count."""
    return loans.groupBy("name", "id_no").agg(
        *[expr.alias(name) for name, expr in _person_totals(weights).items()])


def person_feature_rows(loans: DataFrame, weights: str = "nature") -> DataFrame:
    """Loan rows with the person's totals and the loan term attached; the
    totals are a grouped aggregate joined back on the person."""
    return (attach_group_totals(loans, ["name", "id_no"], _person_totals(weights))
            .withColumn("years", term_years("start_at", "end_at")))


def _features(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("seized").cast("int").alias("seized"),
        safe_divide("price", "amount").alias("raw_price_to_loan"),
        safe_divide("amount", "years").alias("annual_amount"),
        F.col("weighted_properties").cast("double").alias("weighted_properties"),
        F.col("loan_count").cast("bigint").alias("loan_count")).distinct()


def borrower_features(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
                      seizures: DataFrame, label_by: str = "person",
                      weights: str = "nature") -> DataFrame:
    """Distinct (seized, raw_price_to_loan, annual_amount, weighted_properties,
    loan_count); people with equal features collapse into one row."""
    loans = loan_rows(parties, titles, mortgages, seizures, label_by, weights)
    return _features(person_feature_rows(loans, weights))


def weighted_property_count(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
                            seizures: DataFrame) -> DataFrame:
    loans = loan_rows(parties, titles, mortgages, seizures)
    return per_person_totals(loans).select("name", "id_no", "weighted_properties")


def loan_count(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
               seizures: DataFrame) -> DataFrame:
    loans = loan_rows(parties, titles, mortgages, seizures)
    return per_person_totals(loans).select("name", "id_no", "loan_count")


def people_rows(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
                seizures: DataFrame, label_by: str = "person") -> DataFrame:
    """Distinct rows of each person's loans and totals, before ratios are taken."""
    return person_feature_rows(loan_rows(parties, titles, mortgages, seizures, label_by)).select(
        "name", "id_no", "seized", "price", "amount", "years",
        "weighted_properties", "loan_count").distinct()


def balanced_borrower_features(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
                               seizures: DataFrame, seed: int = 1,
                               fractions: dict | None = None, label_by: str = "person") -> DataFrame:
    """Borrower features, labelled by person or unit, after exact class rebalancing of the
    per-person rows: all seized rows and 1% of the others by default."""
    people = people_rows(parties, titles, mortgages, seizures, label_by)
    sample = stratified_sample_exact(people, "seized", fractions or BALANCE_FRACTIONS, seed)
    return _features(sample)
