"""Tables that take the place of an earlier one without a gap for their readers.

A place is a folder with one subfolder per version and an empty marker file per
release, ``released-<number>-<version>``. Readers use the version that the highest
number names. A marker is made after its version is complete, in one step that
file systems and object stores do whole or not at all, so a release that breaks
off changes nothing. Versions stay where they are: a reader that has started on
one can finish.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.tables import hadoop_path

_MARKER = re.compile(r"released-([0-9]{9})-([0-9a-f]{32})")


def released_versions(spark: SparkSession, place: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of all releases at ``place``, oldest first."""
    fs, p = hadoop_path(spark, f"{place}/released-*")
    names = [_MARKER.fullmatch(s.getPath().getName()) for s in fs.globStatus(p) or []]
    return sorted((int(m[1]), f"{place}/{m[2]}") for m in names if m)


def read_release(spark: SparkSession, place: str) -> DataFrame | None:
    """The table released last at ``place``, or None before the first release."""
    versions = released_versions(spark, place)
    return spark.read.parquet(versions[-1][1]) if versions else None


def content_digest(rows: DataFrame) -> tuple:
    """Columns, row count and two sums over hashed rows: equal for the same rows in any order."""
    whole = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    number = "decimal(38,0)"
    got = rows.select(F.xxhash64(whole).alias("a"), F.xxhash64(whole, F.lit(1)).alias("b")).agg(
        F.count(F.lit(1)), F.sum(F.col("a").cast(number)), F.sum(F.col("b").cast(number))).first()
    return rows.dtypes, *got


def release(rows: DataFrame, place: str) -> bool:
    """Make ``rows`` the table at ``place``; False if that already holds the same rows."""
    spark = rows.sparkSession
    version = uuid.uuid4().hex
    rows.write.parquet(f"{place}/{version}")
    before = released_versions(spark, place)
    new = spark.read.parquet(f"{place}/{version}")
    if before and content_digest(new) == content_digest(spark.read.parquet(before[-1][1])):
        fs, written = hadoop_path(spark, f"{place}/{version}")
        fs.delete(written, True)  # written above, and no marker names it
        return False
    number = before[-1][0] + 1 if before else 1
    while True:  # a number that another job took in the meantime is left to it
        fs, marker = hadoop_path(spark, f"{place}/released-{number:09d}-{version}")
        taken = fs.globStatus(hadoop_path(spark, f"{place}/released-{number:09d}-*")[1])
        if not taken and fs.createNewFile(marker):
            return True
        number += 1
