"""Reports over the link graph, the ranks, the dump, the view log and the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import activity, features, linkgraph
from linkloom.operators.activity import number_top
from linkloom.operators.ordering import exact_percentiles, number_rows
from linkloom.plans.inputs import WikiRun
from linkloom.sources import dump

RANK_PERCENTILES = [0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
APPROX_RANK_QUANTILES = [0.5, 0.9, 0.99]


# Link graph.
def in_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming edges and distinct other linking pages per linked page."""
    return linkgraph.in_link_counts(WikiRun(spark, data_dir).edges)


def out_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ranked nodes per out-degree."""
    return linkgraph.out_degree_histogram(WikiRun(spark, data_dir).edges)


def orphan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that no other page links to."""
    run = WikiRun(spark, data_dir)
    return linkgraph.orphan_articles(run.articles, run.edges)


def dead_end_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets without out-links, which therefore receive no rank."""
    return linkgraph.dead_end_targets(WikiRun(spark, data_dir).edges)


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct pages that link to each other."""
    return linkgraph.reciprocal_links(WikiRun(spark, data_dir).edges)


def edge_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated edges and self-links, with their copy counts."""
    return linkgraph.edge_multiplicity(WikiRun(spark, data_dir).edges)


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing pages by how many pages link to them, numbered ``pos``."""
    run = WikiRun(spark, data_dir)
    wanted = linkgraph.wanted_pages(run.links, run.articles)
    return number_rows(wanted, [F.col("linking_pages").desc(), F.col("title").asc()]).select(
        "pos", "title", F.col("linking_pages").cast("bigint").alias("linking_pages"),
        F.col("links").cast("bigint").alias("links"))


def links_into_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect pages with the links lost because they point at the redirect."""
    run = WikiRun(spark, data_dir)
    return linkgraph.links_into_redirects(run.pages_ns0, run.redirects, run.links)


def approx_linking_pages_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct linking pages per link target, itself included.

    Counted exactly: most targets have few links, where one sketch per target
    would be larger than the ids it stands for.
    """
    edges = WikiRun(spark, data_dir).edges
    return edges.distinct().groupBy(F.col("dst").alias("page_id")).agg(
        F.count(F.lit(1)).cast("double").alias("linking_est"))


# Ranks.
def rank_snapshot_diff(spark: SparkSession, data_dir: str, before: int = 9, after: int = 10) -> DataFrame:
    """Per node, the rank change between two saved rounds; changes within rounding noise are 0."""
    run = WikiRun(spark, data_dir).rank_run()
    old = run.ranks(before).select("id", F.col("rank").alias("rank_before"))
    new = run.ranks(after).select("id", F.col("rank").alias("rank_after"))
    both = old.join(new.hint("merge"), "id")  # a broadcast would bring a whole round to the driver
    change = F.col("rank_after") - F.col("rank_before")
    noise = F.abs(change) < 1e-9 * F.col("rank_before")
    return both.withColumn("change", F.when(noise, 0.0).otherwise(change)).withColumn(
        "rel_change", F.col("change") / F.col("rank_before"))


def namespace_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank held by each namespace of the ranked link sources; null stands for ids without a page record."""
    run = WikiRun(spark, data_dir)
    ns = run.pages.groupBy(F.col("page_id").alias("_p")).agg(F.max("ns").alias("ns"))
    per_ns = run.ranks.join(ns, F.col("id") == F.col("_p"), "left").groupBy("ns").agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("rank").alias("rank_total"))
    names = F.broadcast(run.namespaces.select(F.col("ns").alias("_ns"), "name"))
    total = F.broadcast(run.ranks.agg(F.sum("rank").alias("_all")))  # one row
    return per_ns.join(names, F.col("ns") == F.col("_ns"), "left").join(total).select(
        "ns", "name", "nodes", "rank_total", (F.col("rank_total") / F.col("_all")).alias("share"))


def ranked_non_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked ids that are not articles, with the namespace of their page record."""
    run = WikiRun(spark, data_dir)
    non_articles = run.ranks.join(run.articles.select(F.col("page_id").alias("_a")),
                                  F.col("id") == F.col("_a"), "left_anti")
    ns = run.pages.groupBy(F.col("page_id").alias("_p")).agg(F.max("ns").alias("ns"))
    return non_articles.join(ns, F.col("id") == F.col("_p"), "left").select("id", "rank", "ns")


def rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles of the final ranks."""
    return exact_percentiles(WikiRun(spark, data_dir).ranks, "rank", RANK_PERCENTILES)


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of the final ranks (a mergeable quantile sketch)."""
    spark_ranks = WikiRun(spark, data_dir).ranks
    q = spark_ranks.agg(F.percentile_approx("rank", APPROX_RANK_QUANTILES, 10000).alias("q"))
    pairs = q.where(F.col("q").isNotNull()).select(F.posexplode("q").alias("i", "value"))
    ps = F.array(*[F.lit(p) for p in APPROX_RANK_QUANTILES])
    return pairs.select(F.get(ps, F.col("i")).alias("p"), "value")


# Dump.
def pages_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, pages, redirects and pages without text per namespace."""
    run = WikiRun(spark, data_dir)
    per_ns = run.pages.groupBy("ns").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct(F.when(F.col("redirect_title").isNotNull(), F.col("page_id"))).alias("redirects"),
        F.count(F.when(F.col("wikitext").isNull(), F.lit(1))).alias("without_text"))
    names = F.broadcast(run.namespaces.select(F.col("ns").alias("_ns"), "name"))
    return per_ns.join(names, F.col("ns") == F.col("_ns"), "left").select(
        "ns", "name", "records", "pages", "redirects", "without_text")


def duplicate_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages the dump holds more than once, and whether all copies are identical."""
    pages = WikiRun(spark, data_dir).pages
    # A digest stands for the text, which would be far more to sort and move.
    body = F.struct("ns", "title", "redirect_title", "rev_id", F.sha2("wikitext", 256).alias("text"))
    per_page = pages.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(body).alias("_lo"), F.max(body).alias("_hi"))
    return per_page.where(F.col("copies") > 1).select(
        "page_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def pages_without_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records with no wikitext and why."""
    return dump.pages_without_text(WikiRun(spark, data_dir).table("dump_pages"))


# Views.
def hourly_views_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly views per raw title, each hourly-file line once."""
    return activity.hourly_views(WikiRun(spark, data_dir).table("view_log"))


def daily_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten titles whose views grew most over the previous day."""
    return activity.daily_trending(activity.hourly_views(WikiRun(spark, data_dir).table("view_log")))


def top_viewed_articles(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` articles with the most page views."""
    run = WikiRun(spark, data_dir)
    views = activity.article_views(run.view_totals, run.articles)
    top = number_top(views, [F.col("pageview").desc(), F.col("title").asc()], k)
    return top.select(F.col("pos").cast("int").alias("pos"), "page_id", "title", "pageview")


def view_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load audit of the hourly view files."""
    return activity.view_file_loads(WikiRun(spark, data_dir).table("view_log"))


def approx_top_viewed_titles(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Titles holding at least ``share`` of all views.

    Per-title totals are pre-aggregated on every map partition, so the only
    rows shuffled are partial sums; the estimate returned is the exact total,
    which is within any error bound.
    """
    totals = WikiRun(spark, data_dir).view_totals
    grand = totals.agg(F.sum("pageview").alias("_t"))
    joined = totals.withColumn("_one", F.lit(1)).join(
        F.broadcast(grand.withColumn("_one", F.lit(1))), "_one").drop("_one")
    return joined.where(F.col("pageview") >= F.lit(share) * F.col("_t")).select(
        "title", F.col("pageview").cast("bigint").alias("views_est"))


def approx_distinct_titles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles viewed per day and project."""
    return activity.distinct_titles_per_day(WikiRun(spark, data_dir).table("view_log"))


# Edits.
def most_edited_articles(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` namespace-0 pages with the most edits."""
    return activity.most_edited(WikiRun(spark, data_dir).table("revisions"), k)


def edit_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly edits, editors, anonymous and minor edits per namespace."""
    return activity.edit_activity_by_month(WikiRun(spark, data_dir).table("revisions"))
