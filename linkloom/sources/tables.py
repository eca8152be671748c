"""Tables of a run: its inputs, one Parquet file or folder each, and folders that jobs write once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that file system names it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed (their ``_SUCCESS`` marker exists)."""
    fs, p = hadoop_path(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(p) or [])


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """``path``, or a later attempt at it, if one of them was written to the end."""
    found = finished_folders(spark, path) or finished_folders(spark, f"{path}-retry-*")
    return found[0] if found else None


def unused_path(spark: SparkSession, path: str) -> str:
    """``path``, or a new name beside it where a stopped job left a part of its output.

    Nothing is ever deleted: :func:`finished_copy` finds the attempt that was completed.
    """
    fs, p = hadoop_path(spark, path)
    return f"{path}-retry-{uuid.uuid4().hex}" if fs.exists(p) else path
