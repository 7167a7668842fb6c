"""The six registry tables: their fixed column layouts and loaders.

Every column is nullable text, as exported from the registry database.  The
positional order below is the extract's column order; CSV extracts carry no
header and are read by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names of each registry table, in extract order.
LAYOUTS: dict[str, list[str]] = {
    "cases": [
        "case_id", "case_no", "right_type", "registration_type", "separate_certificates",
        "status", "origin", "completed_at", "serial_no", "application_type", "unit_id",
        "mortgage_registration_type", "property_type", "workflow_id", "prior_case_no",
        "registration_subtype", "certificate_date", "certificate_id",
    ],
    "parties": [
        "party_id", "case_id", "name", "id_no", "role", "share", "co_ownership",
        "party_nature", "sequence_no", "share_note", "area", "id_type",
    ],
    "titles": ["title_id", "unit_id", "case_id", "planned_use", "price", "status"],
    "mortgages": [
        "mortgage_id", "unit_id", "debtor", "mortgage_type", "start_at", "end_at",
        "cancellation_no", "cancelled_at", "business_no", "case_id", "status", "amount",
        "max_claim",
    ],
    "seizures": [
        "seizure_id", "unit_id", "scope", "seizure_type", "document_no", "released_at",
        "business_no", "case_id", "status", "issx",
    ],
    "case_links": [
        "link_id", "case_id", "cadastre_id", "prior_case_id", "prior_origin", "prior_right_id",
    ],
}

REGISTRY_TABLES = tuple(LAYOUTS)

# Typed columns of each table: times and decimal numbers.  Everything else
# stays text.
TIME_COLUMNS: dict[str, list[str]] = {
    "cases": ["completed_at"],
    "mortgages": ["start_at", "end_at", "cancelled_at"],
    "seizures": ["released_at"],
}
DECIMAL_COLUMNS: dict[str, list[str]] = {
    "parties": ["area"],
    "titles": ["price"],
    "mortgages": ["amount", "max_claim"],
}


def text_schema(table: str) -> T.StructType:
    """All-text schema of a registry table in extract order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in LAYOUTS[table]])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one registry table stored as Parquet at ``root/<table>.parquet``
    with its declared all-text layout (no schema inference, columns in
    extract order; only the columns a job uses are read)."""
    return spark.read.schema(text_schema(table)).parquet(f"{root.rstrip('/')}/{table}.parquet")


class Registry:
    """The registry tables under one folder, each read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._tables = spark, root, {}

    def table(self, name: str) -> DataFrame:
        if name not in LAYOUTS:
            raise KeyError(f"unknown registry table {name!r}")
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._root, name)
        return self._tables[name]

    cases = property(lambda self: self.table("cases"))
    parties = property(lambda self: self.table("parties"))
    titles = property(lambda self: self.table("titles"))
    mortgages = property(lambda self: self.table("mortgages"))
    seizures = property(lambda self: self.table("seizures"))
    case_links = property(lambda self: self.table("case_links"))


def load_registry(spark: SparkSession, root: str) -> Registry:
    """The registry tables of a folder of Parquet files, read lazily."""
    return Registry(spark, root)
