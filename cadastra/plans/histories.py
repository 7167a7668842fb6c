"""What happened to property units over time: who owned them when, and how soon after a mortgage they were seized.

Both jobs look for the event before or after another on the same unit with the sorted search of
``operators.asof``, so a unit with very many sales is never paired with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import millis_between, parse_timestamp, safe_divide
from cadastra.functions.measures import MS_PER_365_DAY_YEAR
from cadastra.operators.asof import nearest_gaps
from cadastra.operators.filters import HOLDER, parties_by_role, valid_parties
from cadastra.operators.linking import flag_by_membership
from cadastra.plans.purchases import purchase_cases
from cadastra.session import materialize


def seizure_times(cases: DataFrame, seizures: DataFrame) -> DataFrame:
    """The units that seizures name, with the time at which each seizure's case was completed."""
    done = cases.select("case_id", parse_timestamp("completed_at").alias("seized_at")).where("seized_at is not null")
    return (seizures.where("unit_id is not null").select("case_id", "unit_id").distinct()
            .join(done, "case_id").select("unit_id", "seized_at").distinct())


def ownership_periods(cases: DataFrame, parties: DataFrame, seizures: DataFrame) -> DataFrame:
    """Each owner's time on a unit: from a purchase to the next later one of the unit, if any.

    Every purchase ends the period before it, even one without a usable holder; purchases at the
    same instant share a period.  ``seized`` tells whether a seizure of the unit was completed in it.
    """
    purchases = materialize(purchase_cases(cases))
    sales = purchases.select("unit_id", F.col("completed_ts").alias("sold_at")).distinct()
    seized = seizure_times(cases, seizures)
    events = sales.select("unit_id", F.col("sold_at").alias("at"), F.lit(False).alias("seizure")).unionAll(
        seized.select("unit_id", "seized_at", F.lit(True)))
    # Of a sale, the next sale; of a seizure, the last sale up to it.
    found = materialize(nearest_gaps(events, sales, "seizure", "unit_id", "at", "sold_at"))
    periods = materialize(found.where("not seizure").select("unit_id", F.col("_t").alias("owned_from"), F.col("_next").alias("owned_until")))
    hit = found.where("seizure and _prev is not null").select("unit_id", F.col("_prev").alias("owned_from"))
    holders = parties_by_role(valid_parties(parties), HOLDER).select("case_id", "name", "id_no").distinct()
    return (purchases.withColumnRenamed("completed_ts", "owned_from")
            .join(flag_by_membership(periods, hit, ["unit_id", "owned_from"]), ["unit_id", "owned_from"])
            .join(holders, "case_id")
            .select("unit_id", "case_id", "name", "id_no", "owned_from", "owned_until", "seized"))


def mortgage_seizure_vintages(mortgages: DataFrame, cases: DataFrame, seizures: DataFrame) -> DataFrame:
    """Of the mortgages that started in a year, how many had their unit seized within one, two and more years.

    A mortgage's age at seizure is the time from its start to the first seizure completed on its
    unit since, in whole 365-day years.  Every age up to a year's greatest has a row, that of 0 always.
    """
    loans = mortgages.select("mortgage_id", "unit_id", parse_timestamp("start_at").alias("start")).where(
        "unit_id is not null and start is not null")
    near = nearest_gaps(loans, seizure_times(cases, seizures), "mortgage_id", "unit_id", "start", "seized_at")
    seizure = F.when(F.col("_prev") == F.col("_t"), F.col("_prev")).otherwise(F.col("_next"))
    age = F.floor(millis_between("_t", seizure) / F.lit(MS_PER_365_DAY_YEAR)).cast("int")
    seized = materialize(near.select(F.year("_t").alias("start_year"), age.alias("age_years")).where("age_years is not null")
                         .groupBy("start_year", "age_years").agg(F.count("*").alias("seized")))

    # From here on there is at most a row for each pair of years.
    oldest = seized.groupBy("start_year").agg(F.max("age_years").alias("oldest"))
    so_far = Window.partitionBy("start_year").orderBy("age_years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (loans.groupBy(F.year("start").alias("start_year")).agg(F.count("*").alias("loan_count"))
            .join(oldest, "start_year", "left")
            .select("start_year", F.explode(F.sequence(F.lit(0), F.coalesce("oldest", F.lit(0)))).alias("age_years"), "loan_count")
            .join(seized, ["start_year", "age_years"], "left")
            .withColumn("seized_count", F.coalesce(F.sum("seized").over(so_far), F.lit(0)))
            .select("start_year", "age_years", "loan_count", "seized_count",
                    safe_divide("seized_count", "loan_count").alias("seized_share")))
