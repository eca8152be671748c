"""Shortest click paths over an edge table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.pagerank import BucketedTables, default_buckets
from linkloom.session import checkpoint_root


def click_levels(edges: DataFrame, start: int) -> DataFrame:
    """``id, clicks``: the fewest links from ``start`` to each page that can be reached from it.

    Each round follows the links of the pages found in the round before and
    writes the new pages to the checkpoint folder. The links are written once,
    bucketed by source, so no round moves them.
    """
    spark = edges.sparkSession
    folder = f"{checkpoint_root(spark)}/linkloom-clicks/{uuid.uuid4().hex}"
    tables = BucketedTables(spark, default_buckets(spark))
    found = spark.read.schema("id BIGINT, clicks INT")
    try:
        links = spark.table(tables.write(edges.where("src <> dst").select("src", "dst").distinct(),
                                         f"{folder}/links", "src", "links"))
        level, clicks = spark.range(start, start + 1), 0
        while True:
            level.write.parquet(f"{folder}/levels/clicks={clicks}")
            seen = found.parquet(f"{folder}/levels")
            newest = seen.where(F.col("clicks") == clicks)
            if newest.isEmpty():
                return seen
            level = links.join(newest, F.col("src") == F.col("id")).select(F.col("dst").alias("id")).distinct().join(
                seen.select("id"), "id", "left_anti")
            clicks += 1
    finally:
        tables.drop_all()
