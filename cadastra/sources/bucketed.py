"""A bucketed copy of the registry for repeated jobs.

Nearly every join in the jobs is on ``case_id``.  Writing the registry tables
as catalog tables bucketed (and sorted) by ``case_id`` with one bucket count
lets Spark join them bucket by bucket, without shuffling either side, for as
long as the copy is reused.  The copy needs a persistent catalog (a Hive
metastore or equivalent) to be shared between applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.sources.registry import REGISTRY_TABLES, Registry

BUCKET_KEY = "case_id"


def write_bucketed_registry(registry: Registry, database: str, buckets: int,
                            tables: tuple[str, ...] = REGISTRY_TABLES) -> None:
    """Save the registry tables as ``database.<table>`` bucketed by case id."""
    spark = registry.cases.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in tables:
        (registry.table(table).write.mode("errorifexists").format("parquet")
         .bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY)
         .saveAsTable(f"{database}.{table}"))


class CatalogRegistry(Registry):
    """The registry tables read from catalog tables (e.g. a bucketed copy)."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._spark.table(f"{self._root}.{name}")
        return self._tables[name]


def load_bucketed_registry(spark: SparkSession, database: str) -> Registry:
    return CatalogRegistry(spark, database)
