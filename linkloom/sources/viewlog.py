"""Hourly page-view files: ``project title views bytes`` lines split on single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.common import try_cast


def parse_view_lines(view_log: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``project``, ``title``, ``views`` and ``reason`` to each view-log row.

    Fields are split on single spaces, keeping empty fields. A line counts when
    it has at least three fields, a non-empty title and a views field made of
    ASCII digits; otherwise ``reason`` is ``short``, ``no_title`` or
    ``bad_views`` (the first that applies) and ``views`` is null.
    """
    fields = F.split(F.col(line_col), " ", -1)
    with_fields = view_log.withColumn("_f", fields)
    f = F.col("_f")
    reason = (
        F.when(F.size(f) < 3, F.lit("short"))
        .when(F.get(f, 1) == "", F.lit("no_title"))
        .when(~F.get(f, 2).rlike("^[0-9]+$"), F.lit("bad_views"))
    )
    return with_fields.select(
        "*",
        F.get(f, 0).alias("project"),
        F.get(f, 1).alias("title"),
        F.when(reason.isNull(), try_cast(F.get(f, 2), "bigint")).alias("views"),
        reason.alias("reason"),
    ).drop("_f")


def counted_view_lines(view_log: DataFrame) -> DataFrame:
    """Rows of :func:`parse_view_lines` that count, with their parsed fields."""
    return parse_view_lines(view_log).where(F.col("reason").isNull()).drop("reason")


def malformed_view_lines(view_log: DataFrame) -> DataFrame:
    """Quarantine of the lines view totals skip: ``file_hour, line, loaded_at, reason``."""
    return parse_view_lines(view_log).where(F.col("reason").isNotNull()).select(
        "file_hour", "line", "loaded_at", "reason")


def read_view_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw hourly view files as ``file_hour, line, loaded_at``.

    The hour is in the file's name (``pageviews-20260201-130000.gz``), else null; a
    file was loaded when it was last changed.
    """
    stamp = F.regexp_extract("_metadata.file_name", r"([0-9]{8}-[0-9]{6})", 1)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.try_to_timestamp(stamp, F.lit("yyyyMMdd-HHmmss")).alias("file_hour"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("loaded_at"))
