"""File-system helpers through Hadoop's FileSystem API, so they work the same
on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    p, fs = _path(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in a folder; none if it doesn't exist."""
    p, fs = _path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run created itself (a temporary write target)."""
    p, fs = _path(spark, folder)
    fs.delete(p, True)
