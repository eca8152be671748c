"""Global order without a single-partition window.

``row_number() over (order by ...)`` without a partition moves every row into
one task. Here the rows are range-partitioned and sorted instead; each row
gets its position inside its partition, the per-partition counts (one row per
partition, so a bounded table) give each partition's offset, and the two add
up to the global position. The sorted rows are written to the shared
checkpoint folder first, so both uses see the same partitioning even if an
executor is lost in between.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from linkloom.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def number_rows(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos`` = 1, 2, ... in the total order ``order`` (which must break all ties)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the window below is cheap.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"), "inner").select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint").alias(pos_col),
        *[F.col(c) for c in df.columns])
    return numbered


def cumulative_counts(values: DataFrame, value_col: str) -> tuple[DataFrame, int]:
    """``(v, c, cum)`` per distinct non-null value and the total count N.

    ``c`` is the number of rows holding ``v`` and ``cum`` the number of rows
    with a value <= ``v``. Values are first collapsed to distinct values with
    counts (partial aggregation), so a value held by a large share of the rows
    is one row; running counts then come from range partitions plus
    per-partition offsets, never from a single-partition window.
    """
    spark = values.sparkSession
    distinct = values.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    checkpoint_root(spark)
    sorted_rows = distinct.orderBy("v").withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    per_part = sorted_rows.groupBy(part.alias("_part")).agg(F.sum("c").alias("_n"))
    total = per_part.agg(F.sum("_n")).first()[0] or 0
    # One row per partition: a bounded table, so this window is cheap.
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # Running count inside each range partition of distinct values.
    within = Window.partitionBy("_part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = (sorted_rows.withColumn("_part", part)
                  .join(F.broadcast(offsets), "_part", "inner")
                  .select("v", "c", (F.col("_offset") + F.sum("c").over(within)).alias("cum")))
    return cumulative, int(total)


def exact_percentiles(values: DataFrame, value_col: str, ps: list[float]) -> DataFrame:
    """``p, value``: for each p the smallest value v with at least ``ceil(p*N)`` values <= v.

    ``p = 0`` gives the minimum. No rows when there are no values.
    """
    spark = values.sparkSession
    cumulative, total = cumulative_counts(values, value_col)
    if total == 0:
        return spark.createDataFrame([], "p double, value double")
    # One row per requested percentile: a bounded table.
    targets = spark.createDataFrame([(float(p), ceil_position(p, total)) for p in ps], "p double, k bigint")
    hits = cumulative.join(F.broadcast(targets), F.col("cum") >= F.col("k"), "inner")
    return hits.groupBy("p").agg(F.min("v").alias("value"))


def mean_ranks(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Attach the 1-based rank of ``value_col``; tied values share their mean rank."""
    cumulative, _ = cumulative_counts(df, value_col)
    ranks = cumulative.select(F.col("v").alias("_rv"),
                              (F.col("cum") - (F.col("c") - 1) / 2.0).alias(rank_col))
    return df.join(ranks, F.col(value_col) == F.col("_rv"), "inner").drop("_rv")


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered ``pos`` = 1..k.

    A ``row_number`` filter lets Spark insert a partial per-group limit before
    the shuffle, so at most ``k`` rows per group and map partition move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).where(F.col(pos_col) <= k)


def ceil_position(p: float, n: int) -> int:
    """``max(1, ceil(p * n))`` with ``p`` read as the decimal it is written as."""
    return max(1, math.ceil(Fraction(repr(p)) * n))
