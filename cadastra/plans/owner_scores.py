"""Owner scores: how much a natural person owns, scaled by age, and whether
they were ever obligor on a case confirmed by a seizure.

The registry gives people no key of their own; the jobs key a person by name
and identity number in several styles (see ``cadastra.functions.keys``).  The
standard score keys owners and obligors differently, as the registry's jobs
always have; ``consistent_owner_score`` uses one key on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import (
    birth_period, birth_year, java_trim, nested_root, parse_share, person_key,
    safe_divide,
)
from cadastra.operators.filters import (
    HOLDER, OBLIGOR, active_records, natural_persons, parties_by_role, valid_parties,
)
from cadastra.operators.linking import (
    confirmed_seizures, enrich_with_default, flag_by_membership, owner_holdings,
)
from cadastra.session import materialize

PERIOD_BASE = 190001      # score periods count from January 1900 (yyyyMM)
YEAR_BASE = 1900          # the yearly score counts from 1900
PERIOD_SCALE = 100000.0   # 10 ** (digits of a yyyyMM period - 1)
YEAR_SCALE = 1000.0       # 10 ** (digits of a year - 1)
DAMPING_SCALE = 10000.0   # rescaling between the yearly score's damping stages


def obligor_rows(parties: DataFrame, style: str = "obligor") -> DataFrame:
    """Valid obligor rows with their person key and case id."""
    return parties_by_role(valid_parties(parties), OBLIGOR).select(
        person_key(style).alias("person_key"), "case_id")


def confirmed_case_ids(cases: DataFrame, seizures: DataFrame) -> DataFrame:
    return confirmed_seizures(cases, seizures).select("case_id")


def obligor_ever_seized(parties: DataFrame, cases: DataFrame, seizures: DataFrame,
                        style: str = "obligor") -> DataFrame:
    """Each obligor person, 1 if any of their cases is confirmed by a seizure."""
    rows = obligor_rows(parties, style)
    hits = rows.join(confirmed_case_ids(cases, seizures), "case_id", "left_semi")
    return flag_by_membership(rows.select("person_key").distinct(), hits, "person_key")


def _owner_totals(parties: DataFrame, cases: DataFrame, titles: DataFrame, style: str) -> DataFrame:
    """Share total and identity number per owner.  The number is kept beside the key, as a
    name may hold the key's separator."""
    rows = natural_persons(owner_holdings(parties, cases, titles))
    ident = java_trim("id_no") if style == "lookup" else F.col("id_no")
    return (rows.groupBy(person_key(style).alias("person_key"))
                .agg(F.sum(parse_share("share")).alias("share_total"), F.min(ident).alias("_id"))
                .filter(F.col("share_total") > 0))


def ownership_share_total(parties: DataFrame, cases: DataFrame, titles: DataFrame,
                          style: str = "owner") -> DataFrame:
    """Sum of parsed shares per natural-person owner over ownership titles;
    only positive totals are kept."""
    return _owner_totals(parties, cases, titles, style).drop("_id")


def _scored_by_period(totals: DataFrame) -> DataFrame:
    ident = F.col("_id")
    period = birth_period(ident)
    return (totals.filter(F.length(java_trim(ident)) == 18)
                  .withColumn("_period", period)
                  .filter(F.col("_period") >= PERIOD_BASE)
                  .withColumn("score", nested_root(
                      safe_divide(F.col("share_total") * F.lit(PERIOD_SCALE),
                                  F.col("_period") - F.lit(PERIOD_BASE)), 3)))


def owner_score(parties: DataFrame, cases: DataFrame, titles: DataFrame,
                seizures: DataFrame, consistent_keys: bool = False) -> DataFrame:
    """Score per owner: (share total x 10^5 / (birth period - 190001)) ** (1/8),
    labelled 1 if the owner's obligor key is on a confirmed seizure case."""
    owner_style, obligor_style = ("lookup", "lookup") if consistent_keys else ("owner", "obligor")
    scored = _scored_by_period(_owner_totals(parties, cases, titles, owner_style))
    seized_keys = obligor_rows(parties, obligor_style) \
        .join(confirmed_case_ids(cases, seizures), "case_id", "left_semi")
    return flag_by_membership(scored, seized_keys, "person_key") \
        .select("person_key", "score", "seized")


def active_mortgage_count(parties: DataFrame, mortgages: DataFrame,
                          style: str = "obligor") -> DataFrame:
    """Pairs of a valid obligor row and an active mortgage on its case, per person.

    Mortgages are counted per case first, so nothing fans out before the sum."""
    per_case = active_records(mortgages).groupBy("case_id").agg(F.count("*").alias("_n"))
    return (obligor_rows(parties, style).join(per_case, "case_id")
            .groupBy("person_key").agg(F.sum("_n").cast("bigint").alias("mortgage_count")))


def owner_score_with_mortgages(parties: DataFrame, cases: DataFrame, titles: DataFrame,
                               seizures: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Owner scores of owners who owe active mortgages, with the mortgage count."""
    return (owner_score(parties, cases, titles, seizures)
            .join(active_mortgage_count(parties, mortgages), "person_key")
            .select("person_key", "seized", "score", "mortgage_count"))


def owner_score_by_year(parties: DataFrame, cases: DataFrame, titles: DataFrame,
                        seizures: DataFrame) -> DataFrame:
    """Owner score from the birth year with three damping stages.

    Labels are not reduced per person: each owner repeats once per matching
    obligor row (0 when that row's case is not confirmed), and an owner with
    no obligor row appears once with 0.  The scores are stored first, so that adaptive execution
    can split the rows of a very frequent obligor when the two are joined."""
    totals = _owner_totals(parties, cases, titles, "fullwidth")
    ident = F.col("_id")
    year = birth_year(ident)
    x = safe_divide(F.col("share_total") * F.lit(YEAR_SCALE), F.col("_year") - F.lit(YEAR_BASE))
    a = nested_root(x, 3)
    b = nested_root(a * F.lit(DAMPING_SCALE), 3)
    scored = materialize(totals.filter(F.length(java_trim(ident)) == 18)
                         .withColumn("_year", year)
                         .filter(F.col("_year") >= YEAR_BASE)
                         .select("person_key", nested_root(b * F.lit(DAMPING_SCALE), 4).alias("score")))
    confirmed = confirmed_case_ids(cases, seizures).withColumn("_hit", F.lit(1))
    obligors = enrich_with_default(obligor_rows(parties, "obligor"), confirmed, "case_id", {"_hit": 0})
    # An outer join would keep all rows of an obligor in one task.
    matched = scored.join(obligors, "person_key").select("person_key", "score", F.col("_hit").cast("int").alias("seized"))
    others = scored.join(obligor_rows(parties, "obligor").select("person_key").distinct(), "person_key", "left_anti")
    return matched.unionAll(others.select("person_key", "score", F.lit(0)))


def owner_portfolio(parties: DataFrame, titles: DataFrame, mortgages: DataFrame,
                    cases: DataFrame, seizures: DataFrame) -> DataFrame:
    """Per person (consistent key): active titles held, active mortgages owed,
    and whether ever obligor on a confirmed seizure case.

    Titles and mortgages are counted per case before joining, and the
    per-person totals are one grouped aggregation with map-side combine."""
    rows = (valid_parties(parties).filter(F.col("role").isin(HOLDER, OBLIGOR))
            .select(person_key("lookup").alias("person_key"), "role", "case_id"))
    titles_per_case = active_records(titles).groupBy("case_id").agg(F.count("*").alias("_nt"))
    loans_per_case = active_records(mortgages).groupBy("case_id").agg(F.count("*").alias("_nm"))
    confirmed = confirmed_case_ids(cases, seizures).withColumn("_conf", F.lit(1))
    joined = (rows.join(titles_per_case, "case_id", "left")
                  .join(loans_per_case, "case_id", "left")
                  .join(confirmed, "case_id", "left"))
    is_holder = F.col("role") == HOLDER
    is_obligor = F.col("role") == OBLIGOR
    return (joined.groupBy("person_key").agg(
        F.sum(F.when(is_holder, F.coalesce("_nt", F.lit(0))).otherwise(0)).cast("bigint").alias("title_count"),
        F.sum(F.when(is_obligor, F.coalesce("_nm", F.lit(0))).otherwise(0)).cast("bigint").alias("mortgage_count"),
        F.max(F.when(is_obligor & F.col("_conf").isNotNull(), 1).otherwise(0)).cast("int").alias("seized")))
