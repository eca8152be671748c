"""Streaming jobs over the view log and the revision feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from linkloom.session import checkpoint_root
from linkloom.sources.releases import read_release, release
from linkloom.sources.tables import hadoop_path, table_path
from linkloom.streaming import jobs


FILE_SCHEMA = "file string, size bigint, modified bigint, generation int"


def _files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Size and time of change of every file of a table. Spark's file stream lists them in the same way."""
    fs, p = hadoop_path(spark, path)
    found, out = fs.listFiles(p, True), {}
    while found.hasNext():
        f = found.next()
        if not f.getPath().getName().startswith(("_", ".")):
            out[f.getPath().toString()] = f.getLen(), f.getModificationTime()
    return out


def _paths(spark: SparkSession, data_dir: str, table: str, job: str) -> jobs.StreamPaths:
    """Where ``job`` keeps its progress over ``table``.

    Files that were added carry on from there. If a file that was read has changed
    or is gone, what it added cannot be taken back, so the job starts afresh.
    """
    path = table_path(data_dir, table)
    root = f"{checkpoint_root(spark)}/linkloom-streams/{job}-{hashlib.sha1(path.encode()).hexdigest()[:20]}"
    files, last = _files(spark, path), read_release(spark, f"{root}/files")
    seen = last.collect() if last is not None else []  # one row per file
    generation = max((r["generation"] for r in seen), default=1)
    if any(files.get(r["file"]) != (r["size"], r["modified"]) for r in seen):
        generation += 1
    # Noted before they are read: a stop in between leaves no file unnoticed.
    release(spark.createDataFrame([(f, *state, generation) for f, state in files.items()], FILE_SCHEMA), f"{root}/files")
    return jobs.StreamPaths(checkpoint=f"{root}/{generation}/checkpoint", output=f"{root}/{generation}/result")


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The input table as a file stream: its folder, or its single file within the data folder."""
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    fs, p = hadoop_path(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return jobs.file_stream(spark, path, schema)
    return jobs.file_stream(spark, data_dir, schema, file_glob=f"{table}.parquet")


def streaming_pageview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """View totals per raw title kept up to date as view files arrive."""
    return jobs.streaming_view_totals(spark, table_stream(spark, data_dir, "view_log"),
                                      _paths(spark, data_dir, "view_log", "pageview-totals"))


def streaming_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit counts per title kept up to date from the revision feed, redeliveries counted once."""
    return jobs.streaming_edit_counts(spark, table_stream(spark, data_dir, "revisions"),
                                      _paths(spark, data_dir, "revisions", "edit-counts"))


def streaming_hourly_views_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly views per raw title from arriving view files, dropping files more than a day behind."""
    return jobs.streaming_hourly_views_watermarked(spark, table_stream(spark, data_dir, "view_log"),
                                                   _paths(spark, data_dir, "view_log", "hourly-watermarked"))


def streaming_late_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour that :func:`streaming_hourly_views_watermarked` drops for coming too late."""
    paths = _paths(spark, data_dir, "view_log", "hourly-watermarked")
    jobs.streaming_hourly_views_watermarked(spark, table_stream(spark, data_dir, "view_log"), paths)
    return jobs.late_rows_per_hour(spark, paths)


def streaming_edits_per_hour_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct edits per namespace from the revision feed, with a one-hour lateness bound."""
    return jobs.streaming_edits_per_hour_watermarked(spark, table_stream(spark, data_dir, "revisions"),
                                                     _paths(spark, data_dir, "revisions", "edits-watermarked"))
