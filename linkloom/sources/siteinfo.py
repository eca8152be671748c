"""Namespace names from site-info JSON (``query.namespaces``) or ``id=name`` property files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.common import try_cast

# Values are read as text: a JSON number becomes its digits, so ids and flags
# of any JSON type fit one map type.
SITEINFO_SCHEMA = "query STRUCT<namespaces: MAP<STRING, MAP<STRING, STRING>>>"


def namespace_names(siteinfo: DataFrame) -> DataFrame:
    """One row per namespace: ``ns`` (the entry key as an integer) and ``name`` (its ``*`` value).

    Namespace 0 has the empty name. With several site-info rows, the entries
    of the row with the latest ``fetched_at`` are used. The result has one row
    per namespace of a single wiki (tens of rows), so it is safe to broadcast.
    """
    latest = siteinfo.agg(F.max_by("body", "fetched_at").alias("body"))
    entries = latest.select(
        F.explode(F.from_json("body", SITEINFO_SCHEMA)["query"]["namespaces"]).alias("key", "entry"))
    return entries.select(
        try_cast(F.trim("key"), "int").alias("ns"),
        F.col("entry")["*"].alias("name"),
    ).where(F.col("ns").isNotNull())


def read_siteinfo_files(spark: SparkSession, path: str) -> DataFrame:
    """Site-info JSON files as ``body, fetched_at``; a file was fetched when it was last changed."""
    return spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("fetched_at"))


def read_namespace_properties(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id=name`` lines (the name of namespace 0 is blank) as ``ns, name``."""
    lines = spark.read.text(path)
    kv = lines.where(F.col("value").contains("=")).select(
        F.split(F.col("value"), "=", 2).alias("kv"))
    return kv.select(
        try_cast(F.trim(F.get("kv", 0)), "int").alias("ns"),
        F.coalesce(F.get("kv", 1), F.lit("")).alias("name"),
    ).where(F.col("ns").isNotNull())
