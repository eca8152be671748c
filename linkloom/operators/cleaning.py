"""Cleaning steps of the ranking run: namespace filters, redirect removal, malformed rows.

All steps are filters, projections and anti or semi joins. Anti joins against
the redirect table let the optimizer pick the strategy; with AQE on, a
redirect table that turns out small at run time is broadcast (a size-checked
broadcast), otherwise both sides are shuffled on the key and skewed keys are
split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import namespace_prefix
from linkloom.session import checkpoint_root


def extract_articles(pages: DataFrame, namespace: int = 0) -> DataFrame:
    """Articles ``page_id, title``: page records of one namespace; redirects and repeats stay."""
    return pages.where(F.col("ns") == namespace).select("page_id", "title")


def filter_namespace(links: DataFrame, namespace: int = 0) -> DataFrame:
    """Rows whose ``ns`` is ``namespace`` (rows with null ``ns`` are dropped)."""
    return links.where(F.col("ns") == namespace)


def link_rows(pagelinks: DataFrame) -> DataFrame:
    """Rename the link export's columns to ``from_id, to_title, ns``."""
    return pagelinks.select(F.col("pl_from").alias("from_id"), F.col("pl_title").alias("to_title"),
                            F.col("pl_namespace").alias("ns"))


def _named_namespaces(namespaces: DataFrame) -> DataFrame:
    # One row per namespace of a wiki: bounded by the site configuration, so broadcast.
    return F.broadcast(namespaces.where(F.col("name").isNotNull() & (F.col("name") != ""))
                       .select(F.col("name").alias("_prefix"), F.col("ns").alias("_prefix_ns")))


def drop_namespaced_titles(links: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Drop rows whose title prefix before the first ``:`` (underscores as spaces) is a namespace name.

    Titles without ``:`` and titles whose prefix is no namespace name stay;
    null or empty titles pass through unchanged.
    """
    named = _named_namespaces(namespaces)
    return links.join(named, namespace_prefix("to_title") == F.col("_prefix"), "left_anti")


def namespaced_title_rows(links: DataFrame, namespaces: DataFrame) -> DataFrame:
    """The rows :func:`drop_namespaced_titles` removes, with ``prefix`` and ``ns_id``."""
    named = _named_namespaces(namespaces)
    return links.join(named, namespace_prefix("to_title") == F.col("_prefix"), "inner").select(
        "from_id", "to_title", F.col("_prefix").alias("prefix"), F.col("_prefix_ns").alias("ns_id"))


def article_links(pagelinks: DataFrame, namespaces: DataFrame, namespace: int = 0) -> DataFrame:
    """Links into the article namespace whose titles carry no namespace prefix."""
    return drop_namespaced_titles(filter_namespace(link_rows(pagelinks), namespace), namespaces)


def drop_redirect_pages(articles: DataFrame, redirects: DataFrame) -> DataFrame:
    """Articles whose ``page_id`` is no redirect's ``from_id``; repeated rows stay."""
    keys = redirects.select(F.col("from_id").alias("_rd_from"))
    return articles.join(keys, F.col("page_id") == F.col("_rd_from"), "left_anti")


def drop_redirect_sources(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Links whose source is not a redirect page; rows with null ``from_id`` stay."""
    keys = redirects.select(F.col("from_id").alias("_rd_from"))
    return links.join(keys, F.col("from_id") == F.col("_rd_from"), "left_anti")


def drop_redirect_pairs(links: DataFrame, redirects: DataFrame,
                        matched_titles_only: bool = False) -> DataFrame:
    """Links minus every row equal to a redirect's ``(from_id, to_title)`` pair.

    Titles compare exactly as stored. With ``matched_titles_only``, only links
    to titles where some link matched a redirect pair are emitted, and links
    with null ``from_id`` or empty titles are left out first. The matched titles
    are written before the join, so that Spark can split a hub title's links.
    """
    pairs = redirects.select(F.col("from_id").alias("_rd_from"), F.col("to_title").alias("_rd_title"))
    same_pair = (F.col("from_id") == F.col("_rd_from")) & (F.col("to_title") == F.col("_rd_title"))
    if not matched_titles_only:
        return links.join(pairs, same_pair, "left_anti")
    checkpoint_root(links.sparkSession)
    usable = links.where(F.col("from_id").isNotNull() & F.col("to_title").isNotNull()
                         & (F.col("to_title") != ""))
    matched_titles = (usable.join(pairs, same_pair, "left_semi")
                      .select(F.col("to_title").alias("_matched")).distinct().checkpoint())
    kept = usable.join(pairs, same_pair, "left_anti")
    return kept.join(matched_titles, F.col("to_title") == F.col("_matched"), "left_semi")


def split_malformed_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(well_formed, malformed)`` links; malformed rows get ``reason`` ``missing_id`` or ``missing_title``.

    A title of only white space is not empty. Nothing fails the job.
    """
    missing_id = F.col("from_id").isNull()
    missing_title = F.col("to_title").isNull() | (F.col("to_title") == "")
    ok = links.where(~missing_id & ~missing_title)
    bad = links.where(missing_id | missing_title).withColumn(
        "reason", F.when(missing_id, F.lit("missing_id")).otherwise(F.lit("missing_title")))
    return ok, bad
