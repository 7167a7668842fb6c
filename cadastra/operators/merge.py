"""Stored tables that are changed by key.

A keyed table's rows lie in hash buckets of the key.  A change reads and writes only the buckets
it touches.  It writes them to a new folder and then adds an index that names the current folder of
every bucket, so a change that breaks off leaves the table as it was, and readers of the state
before are not disturbed.  Folders that no index names any more can be deleted at leisure.

    <table>/rows/<change>/key_bucket=<n>/...    the rows
    <table>/index/<number>                      one row per bucket; the highest number counts
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadastra.session import materialize
from cadastra.sources import files

BUCKET_COLUMN = "key_bucket"
INDEX = "bucket int, folder string, schema string"
ROWS_PER_BUCKET = 1_000_000


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


@dataclass
class _Index:
    """The state of a keyed table after a change."""

    number: int
    folders: dict[int, str | None]  #: each bucket's folder under ``rows``; none if it is empty
    schema: StructType

    def read(self, spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
        """The rows of some buckets, or of all; no other files are opened."""
        own = [f"{path}/rows/{self.folders[b]}" for b in (self.folders if buckets is None else buckets) if self.folders[b]]
        return spark.read.schema(self.schema).parquet(*own) if own else spark.createDataFrame([], self.schema)


def _latest(spark: SparkSession, path: str) -> _Index | None:
    done = [int(n) for n in files.list_folders(spark, f"{path}/index") if files.exists(spark, f"{path}/index/{n}/_SUCCESS")]
    if not done:
        return None
    rows = spark.read.schema(INDEX).parquet(f"{path}/index/{max(done)}").collect()
    return _Index(max(done), {r["bucket"]: r["folder"] for r in rows}, StructType.fromJson(json.loads(rows[0]["schema"])))


def _replace(path: str, before: _Index, rows: DataFrame, key: str) -> None:
    """Write the new contents of some buckets and let the next index name them."""
    spark, change = rows.sparkSession, uuid.uuid4().hex
    # Rebalancing gives a small bucket one file and splits a large one over several tasks.
    (rows.withColumn(BUCKET_COLUMN, bucket_of(key, len(before.folders))).hint("rebalance", BUCKET_COLUMN)
     .write.partitionBy(BUCKET_COLUMN).parquet(f"{path}/rows/{change}"))
    written = {int(name.split("=")[1]): f"{change}/{name}" for name in files.list_folders(spark, f"{path}/rows/{change}")}
    index = [(b, folder, before.schema.json()) for b, folder in (before.folders | written).items()]
    spark.createDataFrame(index, INDEX).coalesce(1).write.parquet(f"{path}/index/{before.number + 1}")


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    return _latest(spark, path) is not None


def write_keyed_table(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Store ``df`` as a new keyed table.  By default there is a bucket for each million rows."""
    if is_keyed_table(df.sparkSession, path):
        raise ValueError(f"there is a table at {path} already")
    buckets = buckets or 1 + df.count() // ROWS_PER_BUCKET
    _replace(path, _Index(0, dict.fromkeys(range(buckets)), df.schema), df, key)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current rows."""
    index = _latest(spark, path)
    if index is None:
        raise ValueError(f"there is no keyed table at {path}")
    return index.read(spark, path)


def _buckets(keys: DataFrame, key: str, count: int) -> list[int]:
    return [r[0] for r in keys.select(bucket_of(key, count)).distinct().collect()]


def merge_by_key(spark: SparkSession, path: str, changes: DataFrame, key: str, buckets: int | None = None) -> None:
    """Upsert ``changes`` into the keyed table at ``path``: each change row replaces the stored row
    with its key, new keys are added, and no key is lost or duplicated.  A null key is a key like any
    other.  Applying the same changes again leaves the same table.  Repeated change keys are an
    error, as is a number of buckets other than the stored table's.  A missing table is created."""
    if changes.groupBy(key).count().where("count > 1").limit(1).count():
        raise ValueError(f"the changes have rows with equal {key}")
    index = _latest(spark, path)
    if index is None:
        write_keyed_table(changes, path, key, buckets)
        return
    if buckets not in (None, len(index.folders)):
        raise ValueError(f"the table has {len(index.folders)} buckets, not {buckets}")
    new = changes.select(*index.schema.names)
    stored = index.read(spark, path, _buckets(new, key, len(index.folders)))
    keys = new.select(F.col(key).alias("_key"))
    kept = stored.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    _replace(path, index, kept.unionByName(new), key)


def update_by_key(spark: SparkSession, path: str, keys: DataFrame, key: str, columns: dict[str, Column], where: Column) -> None:
    """Give columns new values in the stored rows that have one of the ``keys`` and meet a
    condition.  Only buckets with such rows are written; without any, the table stays as it is."""
    index = _latest(spark, path)
    keys = materialize(keys.select(key).distinct())
    likely = index.read(spark, path, _buckets(keys, key, len(index.folders)))
    touched = _buckets(likely.where(where).join(keys, key, "left_semi"), key, len(index.folders))
    if not touched:
        return
    rows = index.read(spark, path, touched).join(keys.withColumn("_hit", F.lit(True)), key, "left")
    hit = F.col("_hit").isNotNull() & where
    _replace(path, index, rows.select(
        *(F.when(hit, columns[c]).otherwise(F.col(c)).alias(c) if c in columns else c for c in index.schema.names)), key)
