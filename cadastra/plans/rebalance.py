"""Class rebalancing of a labelled feature file: keep every class-1 line and
an exact 1% of class-0 lines (seeded), remove duplicates, and write the result
as one headerless CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import parse_integer
from cadastra.operators.sampling import stratified_sample_exact
from cadastra.sources.csv import read_quoted_csv, single_file_export, text_scan

FRACTIONS = {1: 1.0, 0: 0.01}
SEED = 100
FEATURE_FILE_COLUMNS = ["seized", "raw_price_to_loan", "annual_amount",
                        "weighted_properties", "loan_count"]


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Comma-joined lines: an integer label, then four values kept as text."""
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(parse_integer(parts[0]).alias("seized"),
                        *[parts[i].alias(c) for i, c in enumerate(FEATURE_FILE_COLUMNS) if i > 0])


def rebalance_lines(features: DataFrame, fractions: dict | None = None,
                    seed: int = SEED) -> DataFrame:
    sample = stratified_sample_exact(features, "seized", fractions or FRACTIONS, seed)
    return sample.distinct()


def rebalance_feature_file(spark: SparkSession, path: str, out_path: str,
                           fractions: dict | None = None, seed: int = SEED) -> DataFrame:
    """Read ``path`` as text lines, rebalance, write one CSV file at
    ``out_path`` and return it as read back."""
    rows = rebalance_lines(parse_feature_lines(text_scan(spark, path)), fractions, seed)
    single_file_export(rows, out_path, distinct=False)
    schema = T.StructType([T.StructField("seized", T.IntegerType(), True)] + [
        T.StructField(c, T.StringType(), True) for c in FEATURE_FILE_COLUMNS[1:]])
    return read_quoted_csv(spark, out_path, schema)
