"""Data-quality operators: counts, parse failures, duplicates and dangling
references across the registry tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import is_active, parse_decimal, parse_timestamp
from cadastra.sources.registry import DECIMAL_COLUMNS, LAYOUTS, TIME_COLUMNS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_parsers(table: str) -> dict[str, object]:
    """Parser expression per typed column of a registry table."""
    out = {c: parse_timestamp(c) for c in TIME_COLUMNS.get(table, [])}
    out.update({c: parse_decimal(c) for c in DECIMAL_COLUMNS.get(table, [])})
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeated rows included."""
    return _union_all([df.agg(F.count("*").alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count")
                       for name, df in tables.items()])


def active_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows and rows whose status reads as 1, per table."""
    return _union_all([
        df.agg(F.count_if(is_active("status")).alias("active_rows"), F.count("*").alias("all_rows"))
          .select(F.lit(name).alias("table_name"), "active_rows", "all_rows")
        for name, df in tables.items()])


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; NULL equals NULL."""
    return df.distinct()


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, values that fail to parse as their
    type, and the table's count of repeated rows.

    Column counts need no shuffle of rows; repeated rows are counted apart from
    them, so the shuffled rows carry no counters."""
    frames = []
    for name, df in tables.items():
        parsers = typed_parsers(name)
        cols = LAYOUTS.get(name, df.columns)
        distinct = df.select(*cols).distinct().agg(F.count("*")).scalar()
        aggs = [F.count("*").alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            if c in parsers:
                aggs.append(F.count_if(F.col(c).isNotNull() & parsers[c].isNull()).alias(f"_u{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"_u{i}"))
        both = df.agg(*aggs).withColumn("_distinct", distinct)
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                     F.col(f"_u{i}").cast("bigint").alias("unparseable_count"))
            for i, c in enumerate(cols)])).alias("_c")
        frames.append(both.select(F.col("_rows"), F.col("_distinct"), pairs).select(
            F.lit(name).alias("table_name"), F.col("_c.column_name").alias("column_name"),
            F.col("_rows").alias("row_count"), F.col("_c.null_count").alias("null_count"),
            F.col("_c.unparseable_count").alias("unparseable_count"),
            (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows")))
    return _union_all(frames)


def with_parse_failures(df: DataFrame, table: str, id_col: str | None = None) -> DataFrame:
    """The table's rows with ``_failures``: an array of (column_name, raw_value)
    for every typed column whose non-null value does not parse."""
    parsers = typed_parsers(table)
    checks = [F.when(F.col(c).isNotNull() & p.isNull(),
                     F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
              for c, p in parsers.items()]
    failures = F.array_compact(F.array(*checks)) if checks else F.array().cast(
        "array<struct<column_name:string,raw_value:string>>")
    return df.withColumn("_failures", failures)


def quarantine_rows(df: DataFrame, table: str) -> DataFrame:
    """One row per source row and failing typed column: table, the row's first
    column, column name and the raw text."""
    id_col = df.columns[0]
    marked = with_parse_failures(df, table)
    return marked.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                         F.explode("_failures").alias("_f")).select(
        "table_name", "row_id", F.col("_f.column_name").alias("column_name"),
        F.col("_f.raw_value").alias("raw_value"))


def clean_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows with no parse failure, with their typed columns parsed."""
    parsers = typed_parsers(table)
    marked = with_parse_failures(df, table).filter(F.size("_failures") == 0).drop("_failures")
    return marked.select(*[parsers[c].alias(c) if c in parsers else F.col(c) for c in df.columns])


# Case references checked for dangling values: (table, column).
CASE_REFERENCES = [
    ("parties", "case_id"), ("titles", "case_id"), ("mortgages", "case_id"),
    ("seizures", "case_id"), ("case_links", "case_id"), ("case_links", "prior_case_id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose case reference is non-null and matches no case id.

    One join compares the references of all tables, so each table is read once and
    the case ids are shuffled and sorted once.  Until then a reference carries its
    place in ``CASE_REFERENCES`` instead of the table's and column's names."""
    rows = []
    for table in dict.fromkeys(t for t, _ in CASE_REFERENCES):
        df = tables[table]
        refs = [F.struct(F.lit(i).cast("tinyint").alias("place"), F.col(column).alias("ref_value"))
                for i, (t, column) in enumerate(CASE_REFERENCES) if t == table]
        rows.append(df.select(F.col(df.columns[0]).alias("row_id"), F.array(*refs).alias("refs")))
    refs = _union_all(rows).select("row_id", F.inline("refs")).filter(F.col("ref_value").isNotNull())
    known = tables["cases"].select(F.col("case_id").alias("_ref"))
    orphans = refs.join(known, refs["ref_value"] == known["_ref"], "left_anti")
    table_names, column_names = (F.array(*map(F.lit, names)) for names in zip(*CASE_REFERENCES))
    return orphans.select(table_names[F.col("place")].alias("table_name"),
                          column_names[F.col("place")].alias("column_name"), "row_id", "ref_value")
