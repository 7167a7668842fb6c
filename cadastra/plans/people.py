"""People and organisations: one entry for each, and the groups that joint mortgages tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import id_fold, name_fold, person_key
from cadastra.operators.components import connected_components
from cadastra.operators.filters import MISSING, OBLIGOR, active_records, parties_by_role, valid_parties
from cadastra.operators.linking import flag_by_membership
from cadastra.plans.units import secured_amount
from cadastra.session import materialize


def person_directory(parties: DataFrame) -> DataFrame:
    """One row per person or organisation, with its number of spellings, party rows and cases.

    Letter case, white space, character width and date tags make no difference, nor does an
    identity number of the old or the new form.  Rows without a usable name or number are left out.
    """
    own = parties.withColumns({"name_key": name_fold("name"), "id_key": id_fold("id_no")})
    return own.where(~F.col("name_key").isin("", MISSING) & ~F.col("id_key").isin("", MISSING)).groupBy("name_key", "id_key").agg(
        F.count_distinct("name", "id_no").alias("spellings"), F.count_distinct("party_id").alias("party_count"),
        F.count_distinct("case_id").alias("case_count"))


def connected_borrower_groups(parties: DataFrame, mortgages: DataFrame, seizures: DataFrame) -> DataFrame:
    """Each borrower of a current mortgage with the group that chains of joint mortgages tie them to.

    A group is named by its smallest person key and comes with its persons, mortgages, their
    secured amounts, and whether any member was ever obligor on the case of a seizure.  Of each
    case, every borrower is linked to the first only, so many borrowers never make many pairs.
    """
    obligors = materialize(parties_by_role(valid_parties(parties), OBLIGOR).select(
        person_key("lookup").alias("person_key"), "case_id").distinct())
    loans = active_records(mortgages).where("case_id is not null").groupBy("case_id").agg(
        F.count("*").alias("loans"), F.sum(secured_amount()).alias("secured"))
    borrowers = obligors.join(loans, "case_id", "left_semi")
    first = materialize(borrowers.groupBy("case_id").agg(F.min("person_key").alias("first")))
    groups = materialize(connected_components(borrowers.join(first, "case_id"), "person_key", "first")
                         .select(F.col("node").alias("person_key"), F.col("component").alias("group_id")))

    seized = obligors.join(seizures.where("unit_id is not null"), "case_id", "left_semi")
    members = flag_by_membership(groups, seized, "person_key").groupBy("group_id").agg(
        F.count("*").alias("group_persons"), F.max("seized").alias("group_seized"))
    debts = loans.join(first, "case_id").join(groups.withColumnRenamed("person_key", "first"), "first").groupBy("group_id").agg(
        F.sum("loans").alias("group_mortgages"), F.sum("secured").alias("group_amount"))
    totals = materialize(members.join(debts, "group_id"))
    return groups.join(totals, "group_id").select(
        "person_key", "group_id", "group_persons", "group_mortgages", "group_amount", "group_seized")
