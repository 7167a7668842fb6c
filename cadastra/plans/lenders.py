"""Lenders: what each holds in current mortgages, and how much of it is secured on seized units."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import java_trim, parse_decimal
from cadastra.operators.filters import HOLDER, MISSING, active_records, parties_by_role
from cadastra.session import materialize


def lender_exposure(parties: DataFrame, mortgages: DataFrame, seizures: DataFrame) -> DataFrame:
    """Per lender, the holder on a mortgage's case, its current mortgages and their amounts.

    Where a mortgage has no readable amount, its maximum claim counts.  A mortgage counts in full for
    each of its lenders; repeated party and seizure rows change nothing.
    """
    lender_id = F.translate(java_trim("id_no"), string.ascii_lowercase, string.ascii_uppercase)
    lenders = (parties_by_role(parties, HOLDER).select("case_id", "name", lender_id.alias("lender_id"))
               .where(~F.col("lender_id").isin("", MISSING))
               .groupBy("case_id", "lender_id").agg(F.max("name").alias("name")))
    # Stored, so that adaptive execution can split the mortgages of a unit that has very many.
    seized = materialize(active_records(seizures).select("unit_id").distinct().withColumn("seized", F.lit(True)))
    loans = (active_records(mortgages)
             .select("case_id", "unit_id", F.coalesce(parse_decimal("amount"), parse_decimal("max_claim")).alias("secured"))
             .join(seized, "unit_id", "left"))
    return loans.join(lenders, "case_id").groupBy("lender_id").agg(
        F.max("name").alias("lender_name"), F.count("*").alias("mortgage_count"), F.sum("secured").alias("total_amount"),
        F.count("seized").alias("seized_count"), F.sum(F.when(F.col("seized"), F.col("secured"))).alias("seized_amount"))
