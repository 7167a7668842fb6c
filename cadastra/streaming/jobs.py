"""Streaming registry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.operators.merge import is_keyed_table, read_keyed_table, update_by_key, write_keyed_table
from cadastra.sources.csv import CSV_FORMAT, typed_projection
from cadastra.sources.registry import text_schema


def read_extract_stream(spark: SparkSession, folder: str, table: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A registry table's CSV extract files as a stream, with the fixed layout."""
    reader = (spark.readStream.schema(text_schema(table)).options(**CSV_FORMAT)
              .option("multiLine", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def ingest_cases(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving cases line to a typed Parquet table.

    Nothing is dropped for lateness: old completion times at the end of the
    stream are kept.  The file sink and checkpoint give exactly-once output."""
    rows = typed_projection(read_extract_stream(spark, source, "cases", max_files_per_trigger), "cases")
    q = (rows.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    return _finish(q, wait)


def dedupe_parties(spark: SparkSession, source: str, sink: str, checkpoint: str,
                   wait: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each party id once across all batches.

    The set of seen party ids is kept in the checkpointed state store, so a
    copy that arrives much later, or after a restart, is still removed."""
    rows = read_extract_stream(spark, source, "parties", max_files_per_trigger)
    q = (rows.dropDuplicates(["party_id"]).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    return _finish(q, wait)


def track_seizure_flags(spark: SparkSession, cases: DataFrame, source: str, flags_path: str,
                        checkpoint: str, wait: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """As seizures arrive, label the cases on their units in a stored table.

    The table at ``flags_path`` is keyed by unit and starts with every case that has a unit
    at 0.  Each micro-batch rewrites only the buckets in which a label changes.  A batch that
    is repeated after a restart finds its labels set already, and so changes nothing."""
    if not is_keyed_table(spark, flags_path):
        unlabelled = cases.filter(F.col("unit_id").isNotNull()).select("case_id", "unit_id", F.lit(0).alias("seized"))
        write_keyed_table(unlabelled, flags_path, "unit_id")

    def flag_batch(batch: DataFrame, _: int) -> None:
        update_by_key(batch.sparkSession, flags_path, batch, "unit_id", {"seized": F.lit(1)}, F.col("seized") == 0)

    units = read_extract_stream(spark, source, "seizures", max_files_per_trigger).filter(
        F.col("unit_id").isNotNull()).select("unit_id")
    q = (units.writeStream.foreachBatch(flag_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return _finish(q, wait)


def current_seizure_flags(spark: SparkSession, flags_path: str) -> DataFrame:
    """The stored labels: each case with a unit, 1 once any seizure on its unit has arrived, else 0."""
    return read_keyed_table(spark, flags_path).select("case_id", "seized")
