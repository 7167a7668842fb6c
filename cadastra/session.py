"""Session helpers: a tuned session for local runs and the shared folder for
checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the package is written for: adaptive execution so
# joins pick broadcast or sort-merge from runtime sizes, skew splitting for the
# hot registry keys (bulk units, the large lenders), and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    # Checkpoint files of materialised intermediates are removed once no
    # DataFrame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps one entry per distinct key; RocksDB keeps
    # that state on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cadastra", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  On a cluster the session must name one, because executor-local
    folders do not survive a lost executor.  A local-mode session without one
    gets a new temporary folder: there, the one machine is the whole cluster.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; give the session a shared folder")
        path = tempfile.mkdtemp(prefix="cadastra-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder.

    Used where a plan reads one intermediate result several times (a count
    pass and a pick pass, a total joined back to its rows): without it each
    consumer would recompute the whole upstream plan.  The result survives
    lost executors, unlike cached blocks."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once like ``materialize``, but into Parquet files.

    For loops that join a result with itself.  A checkpoint keeps the size that Spark had estimated, for a
    join the product of both sides, so that number's digits double with every pass until planning takes
    minutes.  The size of files is their own."""
    folder = fresh_subdir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
