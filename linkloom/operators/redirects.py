"""Redirect chains: where each redirect page ends, and links that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import normalize_title
from linkloom.session import checkpoint_root


def _ids_by_title(pages: DataFrame) -> DataFrame:
    named = pages.where("title <> ''").groupBy(F.col("title").alias("_title"))
    return named.agg(F.max("page_id").alias("_page_id"))


def redirect_targets(pages: DataFrame, redirects: DataFrame, titles: DataFrame) -> DataFrame:
    """``page_id, title, article_id, hops, status`` per redirect page among ``pages`` (``page_id, title``).

    ``redirects`` has ``from_id, to_title`` (the largest title counts) and
    ``titles`` the id of each article title. A chain ends at an ``article``, at
    a title that no page has (``missing``), or never (``loop``, without hops).

    Every round, each page still on its way takes over what the page ahead of
    it knows, so the distance covered doubles: a chain of a million redirects
    takes twenty rounds. Pages left when a round settles none lead into a loop.
    """
    checkpoint_root(pages.sparkSession)
    to = redirects.groupBy(F.col("from_id").alias("_from")).agg(normalize_title(F.max("to_title")).alias("target"))
    sources = pages.groupBy("page_id").agg(F.max("title").alias("title")).join(
        to, F.col("page_id") == F.col("_from")).select(
        "page_id", "title", F.when(F.col("target") != "", F.col("target")).alias("target")).checkpoint()
    # One table of all titles, written first, so that Spark can split the redirects to a popular one.
    articles = titles.select("_title", F.col("_title_id").alias("article_id"), F.lit(None).cast("bigint").alias("next"))
    onward = _ids_by_title(sources).join(titles, "_title", "left_anti").select(
        "_title", F.lit(None).cast("bigint").alias("article_id"), F.col("_page_id").alias("next"))
    known = articles.unionByName(onward).checkpoint()
    status = F.when(F.col("article_id").isNotNull(), "article").when(F.col("next").isNull(), "missing")
    state = sources.join(known, F.col("target") == F.col("_title"), "left").select(
        "page_id", "title", "article_id", "next", F.lit(1).cast("bigint").alias("hops"),
        status.alias("status")).checkpoint()
    left = state.where("next is not null").count()
    while left:
        ahead = state.select(F.col("page_id").alias("_id"), F.col("article_id").alias("_article"),
                             F.col("next").alias("_next"), F.col("hops").alias("_hops"),
                             F.col("status").alias("_status"))
        moved = state.where("next is not null").join(ahead, F.col("next") == F.col("_id")).select(
            "page_id", "title", F.col("_article").alias("article_id"), F.col("_next").alias("next"),
            (F.col("hops") + F.col("_hops")).alias("hops"), F.col("_status").alias("status"))
        state = state.where("next is null").unionByName(moved).checkpoint()
        before, left = left, state.where("next is not null").count()
        if left == before:
            break
    looped = F.col("next").isNotNull()
    return state.select("page_id", "title", "article_id", F.when(~looped, F.col("hops")).cast("int").alias("hops"),
                        F.when(looped, "loop").otherwise(F.col("status")).alias("status"))


def followed_titles(titles: DataFrame, targets: DataFrame) -> DataFrame:
    """``titles`` plus the titles of redirect pages that end at an article, with ``redirected``.

    An article's own title comes first. Of several redirect pages with one
    title, the one with the largest id counts.
    """
    last = F.max_by(F.struct("status", "article_id"), "page_id").alias("_end")
    via = targets.where("title <> ''").groupBy(F.col("title").alias("_title")).agg(last).where(
        "_end.status = 'article'").join(titles, "_title", "left_anti")
    return titles.select("_title", "_title_id", F.lit(False).alias("redirected")).unionByName(
        via.select("_title", F.col("_end.article_id").alias("_title_id"), F.lit(True).alias("redirected")))
