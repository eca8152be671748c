"""Ranking jobs: dump to articles, links to edges, edges to named, ordered ranks.

Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame; :mod:`linkloom.plans.run` writes the
results in the jobs' text formats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkloom.functions.wikilinks import page_categories
from linkloom.operators import cleaning, graphcore, linkgraph, pagerank as pr
from linkloom.operators.activity import number_top
from linkloom.operators.clicks import click_levels
from linkloom.operators.ordering import number_rows, top_per_group
from linkloom.plans.inputs import WikiRun, ranked_titles
from linkloom.sources import dump


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed page records of the XML dump; malformed records are left out (see :func:`page_quarantine`)."""
    return WikiRun(spark, data_dir).pages


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed dump records with ``rec_id`` and ``reason``."""
    return dump.quarantined_records(WikiRun(spark, data_dir).table("dump_pages"))


def articles_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace-0 page records as ``page_id, title``; redirects and repeated records stay."""
    return WikiRun(spark, data_dir).pages_ns0


def namespace_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace id to local name, from the latest site info."""
    return WikiRun(spark, data_dir).namespaces


def redirects_from_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirects into namespace 0 parsed from the redirect SQL dump."""
    return WikiRun(spark, data_dir).redirects


def article_namespace_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links into namespace 0 whose titles carry no namespace prefix."""
    return WikiRun(spark, data_dir).links_ns0


def articles_without_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles minus redirect pages (by page id)."""
    return WikiRun(spark, data_dir).articles


def links_without_redirect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace-0 links minus links whose source page is a redirect."""
    return WikiRun(spark, data_dir).links


def links_without_redirect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace-0 links minus rows that repeat a redirect's own (source, target) pair."""
    run = WikiRun(spark, data_dir)
    return cleaning.drop_redirect_pairs(run.links_ns0, run.redirects)


def links_without_redirect_pairs_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair removal that only emits links to titles where some link matched a redirect pair."""
    run = WikiRun(spark, data_dir)
    return cleaning.drop_redirect_pairs(run.links_ns0, run.redirects, matched_titles_only=True)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-id edges of links whose normalized title matches an article title."""
    return WikiRun(spark, data_dir).edges


def link_edges_raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from titles compared exactly as stored (underscores kept)."""
    return WikiRun(spark, data_dir).edges_for(normalize=False)


def malformed_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned link rows without a source id or target title, with the reason."""
    return cleaning.split_malformed_links(WikiRun(spark, data_dir).links)[1]


def unresolved_link_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized link titles with no article, once each."""
    run = WikiRun(spark, data_dir)
    return linkgraph.unresolved_titles(run.links, run.articles)


def links_dropped_by_namespace_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace-0 links dropped because their title starts with a namespace name."""
    run = WikiRun(spark, data_dir)
    ns0 = cleaning.filter_namespace(cleaning.link_rows(run.table("pagelinks")))
    return cleaning.namespaced_title_rows(ns0, run.namespaces)


def namespace_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw links and distinct sources per target namespace, with the namespace name."""
    run = WikiRun(spark, data_dir)
    per_ns = run.table("pagelinks").groupBy(F.col("pl_namespace").alias("ns")).agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("pl_from").alias("sources"))
    names = F.broadcast(run.namespaces.select(F.col("ns").alias("_ns"), "name"))
    return per_ns.join(names, F.col("ns") == F.col("_ns"), "left").select("ns", "name", "links", "sources")


def rank_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial rank snapshot: ``id, rank = 1.0, links`` per edge source."""
    return WikiRun(spark, data_dir).adjacency


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round shares sent along each link."""
    return pr.first_contributions(WikiRun(spark, data_dir).edges)


def rank_single_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rank round from the initial snapshot, link lists carried forward."""
    return pr.rank_step(WikiRun(spark, data_dir).adjacency)


def pagerank_ten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-10 rank of every edge source (snapshots ``iter00`` to ``iter10`` are kept)."""
    return WikiRun(spark, data_dir).ranks


def pagerank_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds where link targets without out-links are ranked too."""
    return WikiRun(spark, data_dir).rank_run(include_targets=True).ranks()


def pagerank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds until the largest relative change is under 10 percent (at most ten)."""
    run = WikiRun(spark, data_dir).rank_run(tolerance=0.10)
    return run.ranks().select("id", "rank", F.lit(run.rounds).cast("int").alias("rounds"))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each redirect page finally leads: an article, a missing page or a loop."""
    return WikiRun(spark, data_dir).redirect_targets.select("page_id", "title", "article_id", "hops", "status")


def redirect_resolved_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-id edges where a link to a redirect page counts for the article behind it."""
    return WikiRun(spark, data_dir).followed_edges


def redirect_rank_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every link source with and without following redirects."""
    run = WikiRun(spark, data_dir)
    followed = run.rank_run(follow_redirects=True).ranks().select("id", F.col("rank").alias("rank_followed"))
    literal = run.ranks.select("id", F.col("rank").alias("rank_literal"))
    titles = run.articles.groupBy(F.col("page_id").alias("id")).agg(F.max("title").alias("title"))
    return followed.join(literal, "id", "left").join(titles, "id", "left").select(
        "id", "title", "rank_literal", "rank_followed")


def link_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages all reach each other, and which lead to the largest such group or follow from it."""
    run = WikiRun(spark, data_dir)
    return graphcore.link_graph_core(run.articles.select("page_id"), run.followed_edges)


def click_depth(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    """Fewest clicks from ``start`` (by default the page with most in-links) to every article."""
    run = WikiRun(spark, data_dir)
    if start is None:
        most = run.edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dst").first()
        start = most["dst"] if most else None
    pages = run.articles.select("page_id").distinct()
    if start is None:
        return pages.select("page_id", F.lit(None).cast("int").alias("clicks"))
    levels = click_levels(run.followed_edges, start)
    return pages.join(levels, F.col("page_id") == F.col("id"), "left").select("page_id", "clicks")


def category_top_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked articles of every category; ranks equal to nine decimals go by page id."""
    run = WikiRun(spark, data_dir)
    members = run.pages.select("page_id", F.explode(page_categories("wikitext")).alias("category")).distinct()
    named = ranked_titles(run.ranks, run.articles)
    ranked = members.join(named, F.col("page_id") == F.col("id"))
    top = top_per_group(ranked, ["category"], [F.round("rank", 9).desc(), F.col("page_id").asc()], k)
    return top.select("category", F.col("pos").cast("int").alias("pos"), "page_id", "title", "rank")


def rank_change_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round: largest relative rank change, rank total and node count."""
    run = WikiRun(spark, data_dir).rank_run()
    return pr.change_by_round(run).select(
        F.col("round").cast("int").alias("round"), "max_change", "rank_sum",
        F.col("nodes").cast("bigint").alias("nodes"))


def ranks_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ranked node, highest rank first (ties by id), numbered ``pos``."""
    ranks = WikiRun(spark, data_dir).ranks
    return number_rows(ranks.select("rank", "id"), [F.col("rank").desc(), F.col("id").asc()])


@F.pandas_udf(StringType())
def shortest_decimal(x: pd.Series) -> pd.Series:
    """Shortest round-trip decimal text of each double, in plain notation with a digit after the point."""
    def fmt(v: float) -> str:
        s = np.format_float_positional(v, unique=True, trim="-")
        return s if "." in s else s + ".0"
    return x.map(lambda v: None if pd.isna(v) else fmt(float(v)))


def ranks_sorted_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks ordered by their decimal text in code-point order (so 10.5 precedes 2.0)."""
    ranks = WikiRun(spark, data_dir).ranks
    texts = ranks.select(shortest_decimal("rank").alias("rank_text"), "rank", "id")
    # Binary collation orders UTF-8 bytes, which for this ASCII text is code-point order.
    return number_rows(texts, [F.col("rank_text").asc(), F.col("id").asc()]).select(
        "pos", "rank_text", "rank", "id")


def ranks_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked articles with their titles (largest title per id)."""
    run = WikiRun(spark, data_dir)
    return ranked_titles(run.ranks, run.articles)


def article_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end named ranking, highest first, numbered ``pos``."""
    run = WikiRun(spark, data_dir)
    return named_ranking(run.ranks, run.articles)


def named_ranking(ranks: DataFrame, articles: DataFrame) -> DataFrame:
    """``pos, title, id, rank``: the ranked articles in order."""
    named = ranked_titles(ranks, articles)
    return number_rows(named, [F.col("rank").desc(), F.col("id").asc()]).select("pos", "title", "id", "rank")


def top_ranked_articles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important articles by link rank, with titles."""
    run = WikiRun(spark, data_dir)
    named = ranked_titles(run.ranks, run.articles)
    top = number_top(named, [F.col("rank").desc(), F.col("id").asc()], k)
    return top.select(F.col("pos").cast("bigint").alias("pos"), "title", "id", "rank")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each cleaning step of the ranking run."""
    run = WikiRun(spark, data_dir)
    stages = [
        ("redirects_ns0", run.redirects),
        ("pages_ns0", run.pages_ns0),
        ("articles_no_redirects", run.articles),
        ("ranked_nodes", run.ranks),
    ]
    out = run.link_counts()
    for name, rows in stages:
        out = out.unionByName(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows"))
    return out
