"""Page-view and edit activity reports.

Days, hours and months are computed from epoch seconds, so they are UTC
buckets whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import normalize_title
from linkloom.operators.ordering import top_per_group
from linkloom.sources.viewlog import counted_view_lines


def utc_day(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def utc_month(ts: Column | str) -> Column:
    return F.trunc(utc_day(ts), "month")


def hourly_views(view_log: DataFrame) -> DataFrame:
    """``title, hour, views`` over counted lines, each ``(file_hour, line)`` once."""
    lines = counted_view_lines(view_log.dropDuplicates(["file_hour", "line"]))
    return lines.groupBy("title", F.col("file_hour").alias("hour")).agg(
        F.sum("views").cast("bigint").alias("views"))


def daily_trending(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` titles whose views grew most over the previous day (growth > 0)."""
    daily = hourly.groupBy("title", utc_day("hour").alias("day")).agg(F.sum("views").alias("views"))
    first_day = daily.agg(F.min("day").alias("_first"))
    prev = daily.select(F.col("title").alias("_pt"), F.date_add("day", 1).alias("_pd"),
                        F.col("views").alias("prev_views"))
    both = daily.join(prev, (F.col("title") == F.col("_pt")) & (F.col("day") == F.col("_pd")), "left")
    growth = both.withColumn("prev_views", F.coalesce("prev_views", F.lit(0)).cast("bigint")).withColumn(
        "growth", (F.col("views") - F.col("prev_views")).cast("bigint"))
    after_first = growth.join(F.broadcast(first_day), F.col("day") > F.col("_first"), "inner")
    rising = after_first.where(F.col("growth") > 0)
    top = top_per_group(rising, ["day"], [F.col("growth").desc(), F.col("title").asc()], k)
    return top.select("day", F.col("pos").cast("int").alias("pos"), "title",
                      F.col("views").cast("bigint").alias("views"), "prev_views", "growth")


def article_views(totals: DataFrame, articles: DataFrame) -> DataFrame:
    """``page_id, title, pageview`` per distinct article title with views (largest id per title)."""
    views = totals.groupBy(normalize_title("title").alias("_vt")).agg(F.sum("pageview").alias("pageview"))
    titles = articles.groupBy("title").agg(F.max("page_id").alias("page_id"))
    return titles.join(views, F.col("title") == F.col("_vt"), "inner").select(
        "page_id", "title", F.col("pageview").cast("bigint").alias("pageview"))


def view_file_loads(view_log: DataFrame) -> DataFrame:
    """Per hourly file: distinct loads, first load, delay after the hour ends and lines of the first load."""
    per_load = view_log.groupBy("file_hour", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_load.groupBy("file_hour").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min("loaded_at").alias("first_load"),
        F.min_by("n", "loaded_at").alias("lines"))
    delay_us = F.unix_micros("first_load") - F.unix_micros("file_hour") - F.lit(3_600_000_000)
    return per_file.select(
        "file_hour", F.col("loads").cast("bigint").alias("loads"), "first_load",
        F.floor(delay_us / F.lit(60_000_000)).cast("bigint").alias("delay_minutes"),
        F.col("lines").cast("bigint").alias("lines"))


def distinct_titles_per_day(view_log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """``day, project, titles_est``: HyperLogLog++ estimate of distinct raw titles per day and project."""
    lines = counted_view_lines(view_log)
    return lines.groupBy(utc_day("file_hour").alias("day"), "project").agg(
        F.approx_count_distinct("title", relative_sd).cast("double").alias("titles_est"))


def edit_activity_by_month(revisions: DataFrame) -> DataFrame:
    """Per UTC month and namespace: edits, distinct editors, anonymous and minor edits."""
    revs = revisions.dropDuplicates(["rev_id"])
    return revs.groupBy(utc_month("rev_ts").alias("month"), "ns").agg(
        F.count(F.lit(1)).alias("edits"),
        F.countDistinct("user_text").alias("editors"),
        F.count(F.when(F.col("user_id").isNull(), F.lit(1))).alias("anon_edits"),
        F.count(F.when(F.col("minor"), F.lit(1))).alias("minor_edits"))


def most_edited(revisions: DataFrame, k: int = 100, namespace: int = 0) -> DataFrame:
    """The ``k`` pages of ``namespace`` with most edits, with editors, last edit and latest title."""
    revs = revisions.where(F.col("ns") == namespace).dropDuplicates(["rev_id"])
    per_page = revs.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.countDistinct("user_text").alias("editors"),
        F.max("rev_ts").alias("last_edit"),
        F.max_by("title", F.struct("rev_ts", "rev_id")).alias("title"))
    ranked = number_top(per_page, [F.col("edits").desc(), F.col("page_id").asc()], k)
    return ranked.select(F.col("pos").cast("int").alias("pos"), "page_id", "title",
                         F.col("edits").cast("bigint").alias("edits"),
                         F.col("editors").cast("bigint").alias("editors"), "last_edit")


def number_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` numbered ``pos`` = 1..k (top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top_per_group(top.withColumn("_all", F.lit(1)), ["_all"], order, k).drop("_all")
