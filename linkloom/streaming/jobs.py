"""Continuously maintained totals with Structured Streaming.

Each job reads a table folder as a file stream (new files are new arrivals)
and keeps its progress in a checkpoint folder, so a stopped job carries on
with the files it has not read. What a batch adds is written once, under the
batch's number; a batch replayed after a stop is written only if its folder is
incomplete. Results are sums over the batch folders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.sources.tables import finished_copy, finished_folders, unused_path
from linkloom.sources.viewlog import counted_view_lines


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and writes its result."""

    checkpoint: str
    output: str


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int = 1000) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def append_batches(stream: DataFrame, paths: StreamPaths, parts: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Process everything available now: each named part of a batch goes to ``output/<name>/batch-<id>``."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, part in parts.items():
            folder = f"{paths.output}/{name}/batch-{batch_id}"
            if not finished_copy(spark, folder):
                part(batch).write.parquet(unused_path(spark, folder))

    stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write).trigger(
        availableNow=True).start().awaitTermination()


def read_batches(spark: SparkSession, paths: StreamPaths, name: str, schema: str) -> DataFrame:
    """All batches of one part; no rows if nothing has arrived yet."""
    batches = finished_folders(spark, f"{paths.output}/{name}/batch-*")
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


def streaming_view_totals(spark: SparkSession, lines: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running ``title, pageview`` totals over a stream of view-log rows."""
    total = F.sum("views").cast("bigint")
    append_batches(lines, paths, {
        "views": lambda batch: counted_view_lines(batch).groupBy("title").agg(total.alias("views"))})
    return read_batches(spark, paths, "views", "title string, views bigint").groupBy("title").agg(
        total.alias("pageview"))


def streaming_edit_counts(spark: SparkSession, revs: DataFrame, paths: StreamPaths) -> DataFrame:
    """Running ``title, editcount`` over a revision feed; a redelivered revision counts once."""
    append_batches(revs, paths, {"edits": lambda batch: batch.select("rev_id", "title").dropDuplicates(["rev_id"])})
    edits = read_batches(spark, paths, "edits", "rev_id bigint, title string").dropDuplicates(["rev_id"])
    return edits.groupBy("title").agg(F.count(F.lit(1)).cast("bigint").alias("editcount"))


def latest_before(arrivals: DataFrame, arrival: str, event: str) -> DataFrame:
    """``arrival, latest``: the largest ``event`` among rows that arrived strictly earlier, null for the first.

    ``arrivals`` has any number of rows per arrival time. The running maximum
    is taken inside each day of arrival and over the days before it, so no
    task holds all arrival times.
    """
    day = F.floor(F.unix_seconds(arrival) / 86_400)
    times = arrivals.groupBy(arrival).agg(F.max(event).alias("_top")).withColumn("_day", day)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("_day").agg(F.max("_top").alias("_top")).select(
        F.col("_day").alias("_of"), F.max("_top").over(earlier.orderBy("_day")).alias("_before"))  # one row per day
    inside = times.withColumn("_inside", F.max("_top").over(earlier.partitionBy("_day").orderBy(arrival)))
    return inside.join(days, F.col("_day") == F.col("_of")).select(arrival, F.greatest("_before", "_inside").alias("latest"))


def _on_time(rows: DataFrame, arrivals: DataFrame, arrival: str, event: str, lateness_hours: int) -> DataFrame:
    """Rows whose event is at most ``lateness_hours`` behind the latest event that arrived before them."""
    prior = latest_before(arrivals, arrival, event).withColumnRenamed(arrival, "_arrival")
    behind: Column = F.unix_micros(event) < F.unix_micros("latest") - F.lit(lateness_hours * 3_600_000_000)
    return rows.join(prior, F.col(arrival).eqNullSafe(F.col("_arrival"))).where(
        F.col("latest").isNull() | ~behind).drop("latest", "_arrival")


def _arrived_hours(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths, "arrived", "loaded_at timestamp, file_hour timestamp, rows bigint")


def streaming_hourly_views_watermarked(spark: SparkSession, lines: DataFrame, paths: StreamPaths,
                                       lateness_hours: int = 24) -> DataFrame:
    """Hourly views per title, dropping rows that arrive too far behind.

    A row is late when its ``file_hour`` is more than ``lateness_hours``
    before the largest ``file_hour`` among rows with a strictly earlier
    ``loaded_at``. Batches keep their sums per arrival time, so the rule holds
    however the rows are spread over files and in whatever order these come.
    """
    total = F.sum("views").cast("bigint").alias("views")
    append_batches(lines, paths, {
        "views": lambda batch: counted_view_lines(batch).groupBy("title", "file_hour", "loaded_at").agg(total),
        "arrived": lambda batch: batch.groupBy("loaded_at", "file_hour").agg(F.count(F.lit(1)).alias("rows"))})
    views = read_batches(spark, paths, "views", "title string, file_hour timestamp, loaded_at timestamp, views bigint")
    return _on_time(views, _arrived_hours(spark, paths), "loaded_at", "file_hour", lateness_hours).groupBy(
        "title", F.col("file_hour").alias("hour")).agg(total)


def late_rows_per_hour(spark: SparkSession, paths: StreamPaths, lateness_hours: int = 24) -> DataFrame:
    """``file_hour, late_rows``: what :func:`streaming_hourly_views_watermarked` has dropped so far, malformed lines included."""
    arrived = _arrived_hours(spark, paths)
    on_time = _on_time(arrived, arrived, "loaded_at", "file_hour", lateness_hours)
    dropped = arrived.groupBy("file_hour").agg(F.sum("rows").alias("all")).join(
        on_time.groupBy(F.col("file_hour").alias("_hour")).agg(F.sum("rows").alias("kept")), F.col("file_hour") == F.col("_hour"), "left")
    late = F.col("all") - F.coalesce("kept", F.lit(0))
    return dropped.select("file_hour", late.cast("bigint").alias("late_rows")).where("late_rows > 0")


def streaming_edits_per_hour_watermarked(spark: SparkSession, revs: DataFrame, paths: StreamPaths,
                                         lateness_hours: int = 1) -> DataFrame:
    """Distinct edits per (hour, ns), dropping revisions delivered too far behind.

    A row is late when its ``rev_ts`` is more than ``lateness_hours`` before
    the largest ``rev_ts`` among rows with a strictly earlier ``seen_at``.
    Redelivered revisions count once.
    """
    append_batches(revs, paths, {
        "edits": lambda batch: batch.select("rev_id", "ns", "rev_ts", "seen_at").distinct(),
        "arrivals": lambda batch: batch.groupBy("seen_at").agg(F.max("rev_ts").alias("rev_ts"))})
    edits = read_batches(spark, paths, "edits", "rev_id bigint, ns int, rev_ts timestamp, seen_at timestamp")
    arrivals = read_batches(spark, paths, "arrivals", "seen_at timestamp, rev_ts timestamp")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("rev_ts") / 3600) * 3600)
    return _on_time(edits, arrivals, "seen_at", "rev_ts", lateness_hours).select(
        hour.alias("hour"), "ns", "rev_id").distinct().groupBy("hour", "ns").agg(
        F.count(F.lit(1)).cast("bigint").alias("edits"))
