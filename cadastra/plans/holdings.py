"""Holdings: how many active titles each holder person has, and which of
their cases they hold them through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import person_key
from cadastra.operators.filters import HOLDER, active_records, parties_by_role, valid_parties
from cadastra.session import materialize


def holder_rows(parties: DataFrame) -> DataFrame:
    """Valid holder rows (the case id may be NULL) with the holder key."""
    return parties_by_role(valid_parties(parties, require_case=False), HOLDER) \
        .select("case_id", person_key("holder").alias("person_key"))


def active_title_count(parties: DataFrame, titles: DataFrame) -> DataFrame:
    """Pairs of a holder row and an active title on the same case, per person."""
    per_case = active_records(titles).groupBy("case_id").agg(F.count("*").alias("_n"))
    return (holder_rows(parties).join(per_case, "case_id")
            .groupBy("person_key").agg(F.sum("_n").cast("bigint").alias("title_count")))


def holdings_per_case(parties: DataFrame, titles: DataFrame) -> DataFrame:
    """Each holder row whose person holds an active title: its case id and the
    person's active title count.  Co-holders and repeated rows repeat."""
    # Per-person counts are materialised so the join back can split a hot
    # holder (a large lender) over many tasks.
    counts = materialize(active_title_count(parties, titles))
    return holder_rows(parties).join(counts, "person_key").select("case_id", "title_count")
