"""Registry refresh: export the six tables, run the scoring, purchase and
borrower jobs, and keep each result as a run-stamped file.

Every output of one run sits under paths stamped with the run time, so
earlier runs stay in place and a rerun with the same stamp fails instead of
overwriting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cadastra.plans import borrowers, owner_scores, purchases
from cadastra.sources import csv, extracts
from cadastra.sources.registry import REGISTRY_TABLES, Registry

SUMMARY_SCHEMA = T.StructType([
    T.StructField("output", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def refresh_results(r: Registry) -> dict[str, DataFrame]:
    """The results a refresh keeps, by name."""
    return {
        "owner_score": owner_scores.owner_score(r.parties, r.cases, r.titles, r.seizures),
        "purchase_risk": purchases.purchase_risk(r.cases, r.mortgages, r.titles, r.seizures),
        "borrower_features_by_person": borrowers.borrower_features(
            r.parties, r.titles, r.mortgages, r.seizures, "person"),
        "borrower_features_by_unit": borrowers.borrower_features(
            r.parties, r.titles, r.mortgages, r.seizures, "unit"),
    }


def registry_refresh(r: Registry, out_root: str, run_at: dt.datetime) -> DataFrame:
    """Run a full refresh into ``out_root``; returns one summary row per
    output (name, path, rows as read back)."""
    spark = r.cases.sparkSession
    stamp = f"{run_at:%Y%m%d%H%M%S}"
    written = []
    for table in REGISTRY_TABLES:
        path = f"{out_root.rstrip('/')}/extracts/{table}_{stamp}"
        n = extracts.extract_table(r.table(table), table, path).count()
        written.append((f"extract_{table}", path, n))
    for name, df in refresh_results(r).items():
        path = f"{out_root.rstrip('/')}/{name}/{name}_{stamp}"
        csv.write_quoted_csv(df.distinct(), path)
        n = csv.read_quoted_csv(spark, path, df.schema).count()
        written.append((name, path, n))
    return spark.createDataFrame(written, SUMMARY_SCHEMA)
