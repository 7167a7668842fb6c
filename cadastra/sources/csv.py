"""Headerless CSV extracts: readers with fixed layouts and quoted writers.

Registry extracts are headerless, comma-separated and every field quoted,
with inner quotes doubled.  Fields may hold commas, quotes, padding, CR and LF
and any Unicode text; the options below keep all of them intact across a
write and a read.  Only the empty string changes: it reads back as NULL.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadastra.functions import parse_decimal, parse_timestamp
from cadastra.sources import files
from cadastra.sources.registry import DECIMAL_COLUMNS, LAYOUTS, TIME_COLUMNS, text_schema

# Quote and escape are both '"' (quotes doubled); no whitespace trimming; an
# explicit line separator so CR+LF inside quoted fields is kept as is.
CSV_FORMAT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "header": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists",
                     quote_all: bool = True) -> None:
    """Write headerless CSV, every field quoted by default, quotes doubled."""
    df.write.mode(mode).options(**CSV_FORMAT).option("quoteAll", quote_all).csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV with an explicit schema (no inference).  Quoted
    fields may span lines, so each file is read by one task; extracts are
    written as many part files, which keeps the read parallel."""
    return (spark.read.schema(schema).options(**CSV_FORMAT)
            .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))


def csv_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A registry table's CSV extract as text columns in its fixed layout."""
    return read_quoted_csv(spark, path, text_schema(table))


def typed_projection(df: DataFrame, table: str) -> DataFrame:
    """Parse a registry table's typed columns: times to timestamp_ntz, decimal
    numbers to double; unparseable values become NULL, the rest stays text."""
    times = set(TIME_COLUMNS.get(table, []))
    numbers = set(DECIMAL_COLUMNS.get(table, []))
    return df.select(*[
        parse_timestamp(c).alias(c) if c in times
        else parse_decimal(c).alias(c) if c in numbers
        else F.col(c)
        for c in LAYOUTS[table]])


def load_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a registry table's CSV extract into typed rows."""
    return typed_projection(csv_scan(spark, path, table), table)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read files as raw lines (one ``value`` column)."""
    return spark.read.text(path)


def single_file_export(df: DataFrame, path: str, distinct: bool = True,
                       quote_all: bool = False) -> str:
    """Write ``df`` (distinct rows by default) as exactly one headerless CSV
    file at ``path``.  Fails if ``path`` exists.

    Deduplication runs in parallel; only the final write is one task.  The
    file is written to a sibling temporary folder and then moved into place."""
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    out = df.distinct() if distinct else df
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    write_quoted_csv(out.repartition(1), tmp, quote_all=quote_all)
    parts = [f for f in files.list_files(spark, tmp) if f.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {tmp}, found {len(parts)}")
    files.rename(spark, parts[0], path)
    files.remove_own_folder(spark, tmp)
    return path


def stamped_path(root: str, prefix: str, run_at: dt.datetime) -> str:
    """``root/prefix + yyyyMMddHHmmss + .csv``."""
    return f"{root.rstrip('/')}/{prefix}{run_at:%Y%m%d%H%M%S}.csv"


def run_stamped_export(df: DataFrame, root: str, prefix: str, run_at: dt.datetime) -> str:
    """Keep each run's result as its own distinct-rows CSV file named by the
    run time.  An existing stamp is an error and is left untouched."""
    return single_file_export(df, stamped_path(root, prefix, run_at), distinct=True)


def export_and_reload(df: DataFrame, path: str, distinct: bool = True) -> DataFrame:
    """Write ``df`` as one headerless CSV file at ``path`` and return the file
    read back with ``df``'s own schema."""
    single_file_export(df, path, distinct=distinct)
    return read_quoted_csv(df.sparkSession, path, df.schema)


def stamped_export_and_reload(df: DataFrame, root: str, prefix: str,
                              run_at: dt.datetime) -> DataFrame:
    """Keep ``df``'s distinct rows as a run-stamped CSV file and return them as read back."""
    path = run_stamped_export(df, root, prefix, run_at)
    return read_quoted_csv(df.sparkSession, path, df.schema)
