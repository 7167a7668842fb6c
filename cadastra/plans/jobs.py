"""Job entry points.

Each function takes a session and the folder that holds the registry tables
as Parquet (``<root>/<table>.parquet``), and returns the job's result as a
DataFrame.  Many compute intermediate tables when they are called.  Jobs that must write files use the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from cadastra.functions import parse_decimal, parse_timestamp
from cadastra.operators import filters, linking, quality
from cadastra.operators.chains import case_history_chain as follow_chains
from cadastra.operators.sampling import approx_stratified_sample, stratified_sample_exact
from cadastra.operators.scaling import min_max_scale, min_max_scale_vectors
from cadastra.operators.sketches import approx_distinct_by, approx_quartiles
from cadastra.plans import (
    borrowers, cleaning, histories, holdings, lenders, model, owner_scores, people, purchases, refresh, units,
)
from cadastra.session import fresh_subdir
from cadastra.sources import csv as csv_io
from cadastra.sources.csv import export_and_reload, stamped_export_and_reload
from cadastra.sources.registry import REGISTRY_TABLES, load_registry, read_table

CASE_SAMPLE_FRACTIONS = {1: 1.0, 0: 0.01}
CASE_SAMPLE_SEED = 100


def _reg(spark: SparkSession, root: str):
    return load_registry(spark, root)


# ---- purchases -------------------------------------------------------------

def purchase_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase title: nearest settled mortgage on the unit, leverage ratios and the unit's seizure label."""
    r = _reg(spark, root)
    return purchases.purchase_risk(r.cases, r.mortgages, r.titles, r.seizures)


def purchase_risk_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n purchase risk rows in a fixed order, for inspection."""
    return purchases.purchase_risk_preview(purchase_risk(spark, root), n)


def purchase_party_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchase risk rows with every valid party on the purchase case and their owner score."""
    r = _reg(spark, root)
    risk = purchases.purchase_risk(r.cases, r.mortgages, r.titles, r.seizures)
    scores = owner_scores.owner_score(r.parties, r.cases, r.titles, r.seizures)
    return purchases.purchase_party_report(risk, r.parties, scores)


def nearest_mortgage(spark: SparkSession, root: str) -> DataFrame:
    """Every settled mortgage completed nearest in time to each purchase on its unit, ties kept."""
    r = _reg(spark, root)
    return purchases.nearest_mortgage(r.cases, r.mortgages)


def min_gap_per_case(spark: SparkSession, root: str) -> DataFrame:
    """Smallest gap in ms between each purchase and a settled mortgage on its unit."""
    r = _reg(spark, root)
    return purchases.min_gap_per_case(r.cases, r.mortgages)


def sorted_min_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The per-purchase smallest gaps, totally ordered by case id."""
    r = _reg(spark, root)
    return purchases.sorted_min_gaps(r.cases, r.mortgages)


def settled_mortgages(spark: SparkSession, root: str) -> DataFrame:
    """Mortgages with a positive amount whose case is completed, with that completion time."""
    r = _reg(spark, root)
    return linking.settled_mortgages(r.mortgages, r.cases)


def case_seizure_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each case with a unit, 1 if any seizure names that unit."""
    r = _reg(spark, root)
    return linking.case_seizure_flag(r.cases, r.seizures)


def ownership_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose right type reads as an ownership code (4, 6 or 8)."""
    cases = read_table(spark, root, "cases")
    return filters.ownership_cases(cases).select(
        "case_id", "right_code", "unit_id", "status", "completed_at")


def confirmed_seizures(spark: SparkSession, root: str) -> DataFrame:
    """Cases that match a seizure on both case id and unit."""
    r = _reg(spark, root)
    return linking.confirmed_seizures(r.cases, r.seizures)


# ---- lenders ---------------------------------------------------------------

def lender_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per lender, its current mortgages and amounts, and how much is secured on units under seizure."""
    r = _reg(spark, root)
    return lenders.lender_exposure(r.parties, r.mortgages, r.seizures)


# ---- units and people -------------------------------------------------------

def unit_encumbrances(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, its current titles, owners, mortgages with the amount they secure, and seizures."""
    r = _reg(spark, root)
    return units.unit_encumbrances(r.titles, r.parties, r.mortgages, r.seizures)


def ownership_periods(spark: SparkSession, root: str) -> DataFrame:
    """Who owned each unit from when to when, and whether it was seized in that time."""
    r = _reg(spark, root)
    return histories.ownership_periods(r.cases, r.parties, r.seizures)


def mortgage_seizure_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Per year in which mortgages started, the share whose unit was seized within a number of years."""
    r = _reg(spark, root)
    return histories.mortgage_seizure_vintages(r.mortgages, r.cases, r.seizures)


def person_directory(spark: SparkSession, root: str) -> DataFrame:
    """One entry per person or organisation, whatever the spelling of its name and identity number."""
    return people.person_directory(read_table(spark, root, "parties"))


def connected_borrower_groups(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers in groups tied together by joint mortgages, with each group's debt and seizures."""
    r = _reg(spark, root)
    return people.connected_borrower_groups(r.parties, r.mortgages, r.seizures)


# ---- owners ----------------------------------------------------------------

def owner_score(spark: SparkSession, root: str) -> DataFrame:
    """Owner scores, kept as one distinct-rows CSV file and returned as read back."""
    r = _reg(spark, root)
    scores = owner_scores.owner_score(r.parties, r.cases, r.titles, r.seizures)
    return export_and_reload(scores, fresh_subdir(spark, "owner-score") + ".csv")


def consistent_owner_score(spark: SparkSession, root: str) -> DataFrame:
    """Owner scores with one consistent person key for owners and obligors."""
    r = _reg(spark, root)
    return owner_scores.owner_score(r.parties, r.cases, r.titles, r.seizures, consistent_keys=True)


def owner_score_with_mortgages(spark: SparkSession, root: str) -> DataFrame:
    """Owner scores of owners who owe active mortgages, with the mortgage count."""
    r = _reg(spark, root)
    return owner_scores.owner_score_with_mortgages(r.parties, r.cases, r.titles, r.seizures, r.mortgages)


def owner_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly owner scores, kept as one CSV file without deduplication."""
    r = _reg(spark, root)
    scores = owner_scores.owner_score_by_year(r.parties, r.cases, r.titles, r.seizures)
    return export_and_reload(scores, fresh_subdir(spark, "owner-score-by-year") + ".csv",
                             distinct=False)


def ownership_share_total(spark: SparkSession, root: str) -> DataFrame:
    """Total parsed ownership share per natural-person owner, positive totals only."""
    r = _reg(spark, root)
    return owner_scores.ownership_share_total(r.parties, r.cases, r.titles)


def active_mortgage_count(spark: SparkSession, root: str) -> DataFrame:
    """Active mortgages per obligor person."""
    r = _reg(spark, root)
    return owner_scores.active_mortgage_count(r.parties, r.mortgages)


def obligor_ever_seized(spark: SparkSession, root: str) -> DataFrame:
    """Each obligor person, 1 if obligor on a case confirmed by a seizure."""
    r = _reg(spark, root)
    return owner_scores.obligor_ever_seized(r.parties, r.cases, r.seizures)


def owner_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Valid holders joined to ownership cases and their titles of any status."""
    r = _reg(spark, root)
    return linking.owner_holdings(r.parties, r.cases, r.titles)


def owner_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per person: active titles held, active mortgages owed, confirmed-seizure label."""
    r = _reg(spark, root)
    return owner_scores.owner_portfolio(r.parties, r.titles, r.mortgages, r.cases, r.seizures)


def holdings_per_case(spark: SparkSession, root: str) -> DataFrame:
    """Each holder row of a person with active titles: its case and the person's title count."""
    r = _reg(spark, root)
    return holdings.holdings_per_case(r.parties, r.titles)


def active_title_count(spark: SparkSession, root: str) -> DataFrame:
    """Active titles per holder person."""
    r = _reg(spark, root)
    return holdings.active_title_count(r.parties, r.titles)


# ---- borrowers -------------------------------------------------------------

def _person_features(spark: SparkSession, root: str) -> DataFrame:
    r = _reg(spark, root)
    return borrowers.borrower_features(r.parties, r.titles, r.mortgages, r.seizures, "person")


def borrower_features_by_person(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    """Borrower features labelled by person, kept as a run-stamped CSV file."""
    return stamped_export_and_reload(_person_features(spark, root),
                                     fresh_subdir(spark, "borrower-features"),
                                     "borrower_features_by_person_", run_at or dt.datetime.now())


def borrower_features_by_unit(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    """Borrower features labelled by unit, kept as a run-stamped CSV file."""
    r = _reg(spark, root)
    feats = borrowers.borrower_features(r.parties, r.titles, r.mortgages, r.seizures, "unit")
    return stamped_export_and_reload(feats, fresh_subdir(spark, "borrower-features"),
                                     "borrower_features_by_unit_", run_at or dt.datetime.now())


def documented_weight_features(spark: SparkSession, root: str) -> DataFrame:
    """Borrower features by person, weighting by co-ownership code with share fallback."""
    r = _reg(spark, root)
    return borrowers.borrower_features(r.parties, r.titles, r.mortgages, r.seizures,
                                       "person", weights="documented")


def owner_loan_link(spark: SparkSession, root: str) -> DataFrame:
    """Each person's titles paired with their mortgages on the same unit."""
    r = _reg(spark, root)
    return borrowers.owner_loan_link(r.parties, r.titles, r.mortgages)


def borrower_seizure_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each obligor, 1 if obligor on the case of a seizure that names a unit."""
    r = _reg(spark, root)
    return linking.borrower_seizure_flag(r.parties, r.seizures)


def collateral_seizure_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each mortgaged unit, 1 if a seizure names it too."""
    r = _reg(spark, root)
    return linking.collateral_seizure_flag(r.mortgages, r.seizures)


def weighted_property_count(spark: SparkSession, root: str) -> DataFrame:
    """Per borrowing owner, the weighted number of loan rows."""
    r = _reg(spark, root)
    return borrowers.weighted_property_count(r.parties, r.titles, r.mortgages, r.seizures)


def loan_count(spark: SparkSession, root: str) -> DataFrame:
    """Per borrowing owner, the number of distinct loan rows."""
    r = _reg(spark, root)
    return borrowers.loan_count(r.parties, r.titles, r.mortgages, r.seizures)


def balanced_borrower_features(spark: SparkSession, root: str) -> DataFrame:
    """Borrower features after exact rebalancing: all seized rows, 1% of the rest."""
    r = _reg(spark, root)
    return borrowers.balanced_borrower_features(r.parties, r.titles, r.mortgages, r.seizures)


def balanced_borrower_features_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """As balanced_borrower_features, labelled by whether the unit was seized."""
    r = _reg(spark, root)
    return borrowers.balanced_borrower_features(r.parties, r.titles, r.mortgages, r.seizures, label_by="unit")


def scale_borrower_features(spark: SparkSession, root: str) -> DataFrame:
    """The four borrower features min-max scaled to [0, 1], with the label."""
    feats = _person_features(spark, root)
    return min_max_scale(feats, borrowers.FEATURE_COLUMNS).select(
        "seized", *[F.col(c).cast("double").alias(c) for c in borrowers.FEATURE_COLUMNS])


def party_rights(spark: SparkSession, root: str, role: str = "ywr",
                 rights_table: str = "mortgages") -> DataFrame:
    """Valid parties of one role joined to a rights table on case id, every pair kept."""
    parties = read_table(spark, root, "parties")
    return linking.party_rights(parties, read_table(spark, root, rights_table), role)


# ---- sampling and scaling --------------------------------------------------

def stratified_case_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exact stratified sample of labelled cases: all seized, exactly 1% of the rest."""
    return stratified_sample_exact(case_seizure_flag(spark, root), "seized",
                                   CASE_SAMPLE_FRACTIONS, CASE_SAMPLE_SEED)


def approx_case_sample(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli sample of labelled cases with per-class fractions."""
    return approx_stratified_sample(case_seizure_flag(spark, root), "seized",
                                    CASE_SAMPLE_FRACTIONS, CASE_SAMPLE_SEED)


def min_max_scale_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every dimension of the embedding vectors min-max scaled to [0, 1]."""
    emb = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return min_max_scale_vectors(emb, "vec_id", "embedding").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "scaled")


# ---- party and case cleaning -----------------------------------------------

def valid_parties(spark: SparkSession, root: str) -> DataFrame:
    """Party rows with a usable name, identity number and case."""
    return filters.valid_parties(read_table(spark, root, "parties"))


def natural_persons(spark: SparkSession, root: str) -> DataFrame:
    """Party rows that are not organisations (NULL identity type kept)."""
    return filters.natural_persons(read_table(spark, root, "parties"))


def full_length_ids(spark: SparkSession, root: str) -> DataFrame:
    """Party rows whose trimmed identity number has 18 characters."""
    return filters.full_length_ids(read_table(spark, root, "parties"))


def find_person(spark: SparkSession, root: str, fragment: str = "19790612") -> DataFrame:
    """Party rows whose identity number contains a fragment."""
    return filters.find_person(read_table(spark, root, "parties"), fragment)


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Party names with commas deleted, made full-width, and full-width and trimmed."""
    return cleaning.clean_names(read_table(spark, root, "parties"))


def person_keys(spark: SparkSession, root: str) -> DataFrame:
    """The five person-key styles for every party row, and the id part of the owner key."""
    return cleaning.person_keys(read_table(spark, root, "parties"))


def strip_date_tags(spark: SparkSession, root: str) -> DataFrame:
    """Party names with date tags such as <2017.01.13> removed."""
    return cleaning.strip_name_tags(read_table(spark, root, "parties"))


def normalize_right_types(spark: SparkSession, root: str) -> DataFrame:
    """Each case's right type as an integer code (4,6,8 read as 4)."""
    return cleaning.normalize_right_types(read_table(spark, root, "cases"))


def parse_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each party's ownership share as a fraction (missing share is 1)."""
    return cleaning.parse_shares(read_table(spark, root, "parties"))


def birth_periods(spark: SparkSession, root: str) -> DataFrame:
    """Birth period (yyyyMM) and year from identity numbers, with fallbacks."""
    return cleaning.birth_periods(read_table(spark, root, "parties"))


def mortgage_terms(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage terms in whole 365-day years, halves rounded up."""
    return cleaning.mortgage_terms(read_table(spark, root, "mortgages"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage start, end and cancellation times parsed without time zones."""
    return cleaning.parse_mortgage_times(read_table(spark, root, "mortgages"))


def share_note_numbers(spark: SparkSession, root: str) -> DataFrame:
    """First number in each share note and the party's name position in it."""
    return cleaning.share_note_numbers(read_table(spark, root, "parties"))


def price_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Title prices rounded to the nearest multiple of ten."""
    return cleaning.price_buckets(read_table(spark, root, "titles"))


def ownership_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each party row's ownership weight by nature code."""
    return cleaning.ownership_weights(read_table(spark, root, "parties"))


def scrub_line_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Mortgage debtor text with each CR+LF turned into a space."""
    return cleaning.scrub_debtors(read_table(spark, root, "mortgages"))


def dedupe_parties(spark: SparkSession, root: str) -> DataFrame:
    """Parties with whole-row duplicates removed."""
    return quality.dedupe_rows(read_table(spark, root, "parties"))


# ---- counts and quality ----------------------------------------------------

def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def registry_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per registry table."""
    return quality.row_counts(_tables(spark, root, REGISTRY_TABLES))


def active_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """All and active (status 1) rows of cases, titles and mortgages."""
    return quality.active_counts(_tables(spark, root, ["cases", "titles", "mortgages"]))


def registry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: rows, NULLs, parse failures and repeated rows."""
    return quality.quality_report(_tables(spark, root, REGISTRY_TABLES))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose case reference matches no case."""
    return quality.orphan_references(_tables(spark, root, REGISTRY_TABLES))


# ---- files, chains, sketches and models ------------------------------------

def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Parties written as headerless quoted CSV and read back."""
    out = fresh_subdir(spark, "parties-csv")
    csv_io.write_quoted_csv(read_table(spark, root, "parties"), out)
    return csv_io.csv_scan(spark, out, "parties")


def run_stamped_export(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    """Titles' (title_id, unit_id, price) kept as one run-stamped CSV file,
    returned as read back."""
    titles = read_table(spark, root, "titles").select("title_id", "unit_id", "price")
    path = csv_io.run_stamped_export(titles, fresh_subdir(spark, "stamped"), "titles_",
                                     run_at or dt.datetime.now())
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in titles.columns])
    return csv_io.read_quoted_csv(spark, path, schema)


def case_history_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each linked case's chain root and depth; NULL for cycles."""
    return follow_chains(read_table(spark, root, "case_links"))


def approx_distinct_persons(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people per party role (exact for small roles)."""
    valid = filters.valid_parties(read_table(spark, root, "parties"))
    return approx_distinct_by(valid, "role", ["name", "id_no"], "approx_persons")


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate price quartiles per completion year."""
    titles = read_table(spark, root, "titles").select(
        "case_id", parse_decimal("price").alias("price")).filter(F.col("price") > 0)
    cases = read_table(spark, root, "cases").select(
        "case_id", parse_timestamp("completed_at").alias("done")).filter(F.col("done").isNotNull())
    prices = titles.join(cases, "case_id").select(F.year("done").alias("year"), "price")
    return approx_quartiles(prices, "year", "price").select(
        F.col("year").cast("int"), F.col("n").cast("bigint"), "p25", "p50", "p75")


def seizure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Seizure classifier trained on scaled borrower features; every row scored."""
    return model.seizure_risk_model(_person_features(spark, root))


def seizure_risk_model_eval(spark: SparkSession, root: str) -> DataFrame:
    """Held-out precision and recall of the seizure classifier."""
    r = _reg(spark, root)
    return model.evaluate_seizure_model(borrowers.people_rows(r.parties, r.titles, r.mortgages, r.seizures))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split each typed registry table into clean typed rows and quarantined
    parse failures, write both under the shared folder, and return the
    quarantine table."""
    out = fresh_subdir(spark, "quarantine")
    bad = []
    for table in ["cases", "parties", "titles", "mortgages", "seizures"]:
        df = read_table(spark, root, table)
        quality.clean_rows(df, table).write.parquet(f"{out}/typed/{table}")
        bad.append(quality.quarantine_rows(df, table))
    union = bad[0]
    for b in bad[1:]:
        union = union.unionByName(b)
    union.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def registry_refresh(spark: SparkSession, root: str, run_at=None) -> DataFrame:
    """A full refresh into a new folder under the shared folder."""
    return refresh.registry_refresh(_reg(spark, root), fresh_subdir(spark, "refresh"),
                                    run_at or dt.datetime.now())
