"""Link resolution and link-graph reports.

Edges are kept as an ``(src, dst)`` table throughout; adjacency arrays are
only built where a caller asks for them (:func:`build_adjacency`). Counting
reports group on the edge table with partial aggregation before the shuffle,
so a hub target holding a large share of all links never gathers its raw
edges in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.titles import normalize_title
from linkloom.operators.cleaning import split_malformed_links


def title_ids(articles: DataFrame) -> DataFrame:
    """One id per article title: the largest ``page_id`` with that title."""
    return articles.groupBy(F.col("title").alias("_title")).agg(F.max("page_id").alias("_title_id"))


def _link_key(normalize: bool):
    return normalize_title("to_title") if normalize else F.col("to_title")


def resolve_links(links: DataFrame, titles: DataFrame, normalize: bool = True) -> DataFrame:
    """Edges ``src, dst``: each well-formed link whose title matches an article title.

    With ``normalize`` the link title has ``_`` read as a space; otherwise it
    is compared exactly as stored. ``dst`` is the largest page id with that
    title, as :func:`title_ids` gives it in ``titles``; further columns of
    ``titles`` are kept. Repeated links give repeated edges and self-links stay.
    """
    ok, _ = split_malformed_links(links)
    keyed = ok.select(F.col("from_id").alias("src"), _link_key(normalize).alias("_key"))
    further = [c for c in titles.columns if c not in ("_title", "_title_id")]
    return keyed.join(titles, F.col("_key") == F.col("_title"), "inner").select(
        "src", F.col("_title_id").alias("dst"), *further)


def unresolved_titles(links: DataFrame, articles: DataFrame, normalize: bool = True) -> DataFrame:
    """Each normalized link title with no article, once (``title``)."""
    ok, _ = split_malformed_links(links)
    titles = ok.select(_link_key(normalize).alias("title")).distinct()
    known = articles.select(F.col("title").alias("_known"))
    return titles.join(known, F.col("title") == F.col("_known"), "left_anti")


def build_adjacency(edges: DataFrame, initial: float = 1.0) -> DataFrame:
    """Initial rank snapshot ``id, rank, links``: one row per source with all its targets."""
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.lit(initial).alias("rank"), F.collect_list("dst").alias("links"))


def in_link_counts(edges: DataFrame) -> DataFrame:
    """Per target: ``in_links`` (all edges) and ``linking_pages`` (distinct other sources)."""
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy(F.col("dst").alias("page_id")).agg(
        F.sum("n").alias("in_links"),
        F.count(F.when(F.col("src") != F.col("dst"), F.lit(1))).alias("linking_pages"))


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """Number of edge sources per out-degree."""
    return out_degrees(edges).groupBy("out_degree").agg(F.count(F.lit(1)).alias("nodes"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree`` per edge source (repeats and self-links counted)."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def dead_end_targets(edges: DataFrame) -> DataFrame:
    """Targets that are never a source, with their ``in_links``."""
    sources = edges.select(F.col("src").alias("_s")).distinct()
    targets = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    return targets.join(sources, F.col("id") == F.col("_s"), "left_anti")


def orphan_articles(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Articles no other page links to (self-links do not count), with their largest title."""
    linked = edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("_d")).distinct()
    per_page = articles.groupBy("page_id").agg(F.max("title").alias("title"))
    return per_page.join(linked, F.col("page_id") == F.col("_d"), "left_anti")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` with edges both ways."""
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b")).distinct()
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b")).distinct()
    return forward.join(backward, ["a", "b"], "inner")


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Distinct edges that repeat or are self-links: ``src, dst, copies, self``."""
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where((F.col("copies") > 1) | (F.col("src") == F.col("dst"))).withColumn(
        "self", F.col("src") == F.col("dst"))


def link_counts_by_title(links: DataFrame) -> DataFrame:
    """Per normalized title of well-formed links: ``linking_pages`` (distinct sources) and ``links``."""
    ok, _ = split_malformed_links(links)
    per_pair = ok.groupBy(normalize_title("to_title").alias("title"), "from_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("title").agg(
        F.count(F.lit(1)).alias("linking_pages"), F.sum("n").alias("links"))


def wanted_pages(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Missing titles with ``linking_pages`` and ``links`` (unordered; see the ranking report)."""
    missing = unresolved_titles(links, articles)
    return link_counts_by_title(links).join(missing, "title", "inner")


def links_into_redirects(pages_ns0: DataFrame, redirects: DataFrame, links: DataFrame) -> DataFrame:
    """Redirect pages with the number of links that point at them instead of their target."""
    rd = redirects.select(F.col("from_id").alias("page_id"), F.col("to_title").alias("target"))
    redirect_pages = pages_ns0.join(rd, "page_id", "inner").groupBy("page_id").agg(
        F.max("title").alias("title"), F.max("target").alias("target"))
    counts = link_counts_by_title(links).select(F.col("title").alias("_t"), F.col("links").alias("_n"))
    return redirect_pages.join(counts, F.col("title") == F.col("_t"), "left").select(
        "page_id", "title", "target", F.coalesce("_n", F.lit(0)).cast("bigint").alias("lost_links"))
