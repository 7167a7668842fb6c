"""The current state of property units."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import is_active, parse_decimal
from cadastra.operators.filters import HOLDER, active_records, parties_by_role, valid_parties


def secured_amount():
    """What a mortgage secures: its amount or, where that isn't a number, its maximum claim."""
    return F.coalesce(parse_decimal("amount"), parse_decimal("max_claim"))


def unit_encumbrances(titles: DataFrame, parties: DataFrame, mortgages: DataFrame, seizures: DataFrame) -> DataFrame:
    """Per unit, its current titles, their owners, the current mortgages and what they secure, and current seizures.

    Every unit that a title, mortgage or seizure names has a row.  The four tables are counted in
    one aggregation, which adds up each unit's rows before they are shuffled.
    """
    holders = parties_by_role(valid_parties(parties), HOLDER).select("case_id", "name", "id_no").distinct()
    owned = active_records(titles).select("case_id", "unit_id").distinct()
    now = is_active("status")
    measures = [
        titles.select("unit_id", now.cast("int").alias("title_count")),
        owned.join(holders, "case_id").select("unit_id", "name", "id_no").distinct().select("unit_id", F.lit(1).alias("owner_count")),
        mortgages.select("unit_id", now.cast("int").alias("mortgage_count"), F.when(now, secured_amount()).alias("secured_amount")),
        seizures.select("unit_id", "seizure_id", now.cast("int").alias("seizure_count")).distinct().drop("seizure_id")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures).where("unit_id is not null")
    counts = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("title_count", "owner_count", "mortgage_count", "seizure_count")}
    return rows.groupBy("unit_id").agg(*counts.values(), F.sum("secured_amount").alias("secured_amount")).select(
        "unit_id", "title_count", "owner_count", "mortgage_count", "secured_amount", "seizure_count",
        ((F.col("mortgage_count") > 0) | (F.col("seizure_count") > 0)).cast("int").alias("encumbered"))
