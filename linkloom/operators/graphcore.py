"""Shape of a link graph: groups of pages that all reach each other, and how they lie around the largest one."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.session import checkpoint_root


class _Tables:
    """Intermediate tables in the checkpoint folder; Spark knows their size, so it broadcasts only small ones."""

    def __init__(self, folder: str):
        self.folder, self.numbers = folder, itertools.count()

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def spread(self, state: DataFrame, links: DataFrame) -> DataFrame:
        """``id, label``: the smallest label of a page and of all pages that lead to it; null if none has one.

        Only pages whose label changed in the last round hand it on.
        """
        state = state.select("id", "label", F.col("label").isNotNull().alias("fresh"))
        while not state.where("fresh").isEmpty():
            sent = links.join(state.where("fresh"), F.col("src") == F.col("id")).groupBy(
                F.col("dst").alias("_to")).agg(F.min("label").alias("_label"))
            smaller = F.col("_label").isNotNull() & (F.col("label").isNull() | (F.col("_label") < F.col("label")))
            state = self.keep(state.join(sent, F.col("id") == F.col("_to"), "left").select(
                "id", F.least("label", "_label").alias("label"), smaller.alias("fresh")))
        return state.select("id", "label")

    def without_ends(self, links: DataFrame) -> DataFrame:
        """The links between pages that have links both to and from them, until all that are left do."""
        before, left = None, links.count()
        while left and left != before:
            both = links.select(F.col("src").alias("_id")).intersect(links.select("dst"))
            links = self.keep(links.join(both, F.col("src") == F.col("_id"), "left_semi").join(
                both, F.col("dst") == F.col("_id"), "left_semi"))
            before, left = left, links.count()
        return links

    def groups(self, links: DataFrame) -> DataFrame:
        """``id, label``: the smallest id of each page's group; pages without a row are groups of their own.

        Each page takes the smallest id that leads to it. Where that is its own, the
        pages that took the same id and lead back to it are its group. The links
        between other pages that took the same id go into the next pass.
        """
        found = self.keep(links.select(F.col("src").alias("id"), F.col("src").alias("label")).limit(0))
        while not (links := self.without_ends(links)).isEmpty():
            ids = links.select(F.col("src").alias("id")).distinct()
            taken = self.spread(ids.withColumn("label", F.col("id")), links)
            source, target = (taken.select(F.col("id").alias(f"_{x}"), F.col("label").alias(f"_{x}_label")) for x in "st")
            inside = self.keep(links.join(source, F.col("src") == F.col("_s")).join(
                target, F.col("dst") == F.col("_t")).where("_s_label = _t_label").select("src", "dst"))
            roots = taken.select("id", F.when(F.col("id") == F.col("label"), F.col("id")).alias("label"))
            new = self.keep(self.spread(roots, turned(inside)).where("label IS NOT NULL"))
            found = found.unionByName(new)
            links = inside.join(new, F.col("src") == F.col("id"), "left_anti").join(
                new, F.col("dst") == F.col("id"), "left_anti")
        return found


def turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def link_graph_core(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, group_id, group_size, part`` for each of ``pages`` (``page_id``) and each end of ``links``.

    A group holds the pages that can all be reached from each other; its id is the
    smallest of theirs. The largest group (ties: the smallest id) is the ``core``.
    ``in`` leads to it, ``out`` can be reached from it, other pages are ``apart``.
    A round follows one link, so a long chain of pages takes as many rounds.
    """
    tables = _Tables(f"{checkpoint_root(pages.sparkSession)}/linkloom-graph-core/{uuid.uuid4().hex}")
    stored = tables.keep(links.select("src", "dst").distinct())
    ids = pages.select(F.col("page_id").alias("id")).union(stored.select("src")).union(stored.select("dst"))
    links = stored.where("src <> dst")
    grouped = tables.keep(ids.where("id IS NOT NULL").distinct().join(tables.groups(links), "id", "left").select(
        "id", F.coalesce("label", "id").alias("group_id")))
    sizes = tables.keep(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    largest = sizes.orderBy(F.desc("group_size"), "group_id").first()
    core = F.col("group_id") == F.lit(largest["group_id"] if largest else None)
    start = grouped.select("id", F.when(core, F.col("group_id")).alias("label"))
    after = tables.spread(start, links).where("label IS NOT NULL").select("id", F.lit(True).alias("_after"))
    ahead = tables.spread(start, turned(links)).where("label IS NOT NULL").select("id", F.lit(True).alias("_ahead"))
    part = F.when(core, "core").when(F.col("_ahead"), "in").when(F.col("_after"), "out").otherwise("apart")
    return grouped.join(sizes, "group_id").join(after, "id", "left").join(ahead, "id", "left").select(
        F.col("id").alias("page_id"), "group_id", "group_size", part.alias("part"))
