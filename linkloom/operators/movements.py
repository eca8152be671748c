"""How the entries of a ranking moved since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.ordering import cumulative_counts

DECIMALS = 9


def positions(ranking: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """``id, title, pos``: one more than the number of entries ranked higher; ranks equal when rounded share it."""
    keyed = ranking.select("id", "title", (-F.round("rank", decimals)).alias("_key"))
    counts, _ = cumulative_counts(keyed, "_key")
    return keyed.join(counts, F.col("_key") == F.col("v")).select(
        "id", "title", (F.col("cum") - F.col("c") + 1).cast("bigint").alias("pos"))


def ranking_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, title, old_pos, new_pos, change`` for every id in either ranking (``id, title, rank``)."""
    before = positions(old).select("id", F.col("title").alias("_title"), F.col("pos").alias("old_pos"))
    after = positions(new).withColumnRenamed("pos", "new_pos")
    change = (F.when(F.col("old_pos").isNull(), "new").when(F.col("new_pos").isNull(), "gone")
              .when(F.col("new_pos") < F.col("old_pos"), "up").when(F.col("new_pos") > F.col("old_pos"), "down")
              .otherwise("same"))
    return after.join(before, "id", "full_outer").select(
        "id", F.coalesce("title", "_title").alias("title"), "old_pos", "new_pos", change.alias("change"))
