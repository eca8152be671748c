"""Document jobs: plain text, view totals, edit counts, features, search documents and search."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import wikilinks
from linkloom.operators import features, search, suggestions
from linkloom.operators.ordering import mean_ranks
from linkloom.plans import ranking
from linkloom.plans.inputs import WikiRun
from linkloom.session import checkpoint_root
from linkloom.sources.viewlog import malformed_view_lines as _malformed_view_lines

DEFAULT_INDEX = "wiki"


def descriptions_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered plain text of each namespace-0 page with wikitext, keyed by page id."""
    return WikiRun(spark, data_dir).descriptions


def pageview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed views per raw title over all projects and files."""
    return WikiRun(spark, data_dir).view_totals


def pageview_totals_by_project(spark: SparkSession, data_dir: str, project: str = "ko") -> DataFrame:
    """Summed views per raw title for one project (``ko`` by default)."""
    return features.pageview_totals(WikiRun(spark, data_dir).table("view_log"), project=project)


def pageview_totals_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed views per raw title, each hourly-file line counted once."""
    return features.pageview_totals(WikiRun(spark, data_dir).table("view_log"), dedup=True)


def malformed_view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-log lines the view totals skip, with the reason."""
    return _malformed_view_lines(WikiRun(spark, data_dir).table("view_log"))


def edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions per full page title."""
    return WikiRun(spark, data_dir).edit_counts


def page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with view totals and edit counts (missing counts are 0)."""
    return WikiRun(spark, data_dir).features()


def page_features_without_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with view totals and edit counts, missing counts left null."""
    return WikiRun(spark, data_dir).features(fill=False)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents: features joined with ranks, measured, emoji stripped."""
    return WikiRun(spark, data_dir).search_docs


def search_document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked ids that could not become documents, with the reason."""
    return WikiRun(spark, data_dir).documents()[1]


def search_docs_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents computed from the raw tables in one job (rejects via :func:`search_document_rejects`)."""
    return WikiRun(spark, data_dir).search_docs


def search_index_bulk_export(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Bulk index actions keyed by page id with each document's body."""
    return features.bulk_actions(WikiRun(spark, data_dir).search_docs, index)


def write_search_index(run: WikiRun, out: str, index: str = DEFAULT_INDEX) -> None:
    """The whole run from raw tables to a search index, written below the new folder ``out``.

    ``ranking`` (articles by rank), ``documents``, ``actions`` (bulk actions
    keyed by page id), ``rejects``, ``quarantine`` (malformed pages, links and
    view lines with their reasons) and ``stage-counts``. After a stop, a new
    run carries on from the last rank snapshot and the stored relations.
    """
    spark, data_dir = run.spark, run.data_dir
    docs, rejects = run.documents()
    parts = {
        "ranking": lambda: ranking.article_ranking(spark, data_dir),
        "documents": lambda: docs,
        "actions": lambda: features.bulk_actions(spark.read.parquet(f"{out}/documents"), index),
        "rejects": lambda: rejects,
        "quarantine/pages": lambda: ranking.page_quarantine(spark, data_dir),
        "quarantine/links": lambda: ranking.malformed_link_rows(spark, data_dir),
        "quarantine/view-lines": lambda: malformed_view_lines(spark, data_dir),
        "stage-counts": lambda: ranking.stage_row_counts(spark, data_dir),
    }
    for name, rows in parts.items():
        rows().write.parquet(f"{out}/{name}")


def dump_to_search_index(spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Bulk actions of a whole run, whose other results lie beside them in the checkpoint folder."""
    out = f"{checkpoint_root(spark)}/linkloom-search-index/{uuid.uuid4().hex}"
    write_search_index(WikiRun(spark, data_dir), out, index)
    return spark.read.parquet(f"{out}/actions")


def anchor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words by which pages link to each article, with the number of pages that use them."""
    run = WikiRun(spark, data_dir)
    linking = run.pages.join(run.articles.select("page_id"), "page_id", "left_semi")
    links = linking.select(F.col("page_id").alias("_from"), F.explode(wikilinks.page_links("wikitext")).alias("_link"))
    named = links.select("_from", wikilinks.link_title("_link").alias("_to"),
                         wikilinks.link_anchor("_link").alias("anchor")).where("anchor <> ''")
    found = named.join(run.titles, F.col("_to") == F.col("_title")).select(
        "_from", F.col("_title_id").alias("page_id"), "anchor").distinct()
    return found.groupBy("page_id", "anchor").agg(F.count(F.lit(1)).alias("pages"))


def article_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and edits of each article, also those under a redirect, a percent-encoded or a former title."""
    run = WikiRun(spark, data_dir)
    return suggestions.article_popularity(run.articles, run.followed_titles, run.view_totals, run.table("revisions"))


def title_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most popular articles for everything a reader may have typed so far."""
    run = WikiRun(spark, data_dir)
    titles = run.articles.groupBy("page_id").agg(F.max("title").alias("title"))
    popular = search.composite_scores(run.stored_docs).join(titles.select("page_id"), "page_id", "left_semi")
    names = run.articles.select("page_id", F.col("title").alias("name")).unionByName(
        run.redirect_targets.select(F.col("article_id").alias("page_id"), F.col("title").alias("name")))
    found = suggestions.title_suggestions(names, popular, k)
    return found.join(titles, "page_id").select("prefix", "pos", "page_id", "title", "composite")


def search_word_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely meant word for each searched word that no document holds."""
    run = WikiRun(spark, data_dir)
    return suggestions.word_corrections(run.table("search_queries"), run.stored_terms, run.articles)


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles that each page names in its text without linking to them, for editors to link."""
    run = WikiRun(spark, data_dir)
    redirected = run.pages.where("redirect_title IS NOT NULL").select("page_id")
    pages = run.described.join(run.articles.select("page_id"), "page_id", "left_semi").join(
        redirected, "page_id", "left_anti")
    return suggestions.link_suggestions(pages, run.articles, run.followed_edges)


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity blend of rank, views, edits and description size per document."""
    return search.composite_scores(WikiRun(spark, data_dir).search_docs)


def term_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency per page over title and description."""
    return WikiRun(spark, data_dir).stored_terms


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency, collection frequency and idf per term."""
    run = WikiRun(spark, data_dir)
    return search.term_statistics(run.stored_terms, run.stored_docs)


def keyword_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` pages per logged query by BM25 times popularity."""
    run = WikiRun(spark, data_dir)
    return search.keyword_search(run.table("search_queries"), run.stored_blocks, k=k)


def search_queries_without_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged queries the index cannot answer (no terms, or no document holds a term)."""
    run = WikiRun(spark, data_dir)
    return search.queries_without_results(run.table("search_queries"), run.stored_terms)


def rank_view_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of log rank and log views over ranked documents."""
    docs = WikiRun(spark, data_dir).stored_docs.where(F.col("score") > 0)
    logs = docs.select(F.log1p("score").alias("x"), F.log1p("pageview").alias("y"))
    return correlations(logs)


def _defined(c):
    return F.when(~F.isnan(c), c)


def correlations(logs: DataFrame) -> DataFrame:
    """``pages, pearson, spearman`` for columns ``x`` and ``y`` (null below two rows or without variance)."""
    ranked = mean_ranks(mean_ranks(logs, "x", "rx"), "y", "ry")
    stats = logs.agg(F.count(F.lit(1)).cast("bigint").alias("pages"), F.corr("x", "y").alias("pearson"))
    spear = ranked.agg(F.corr("rx", "ry").alias("spearman"))
    one = stats.withColumn("_one", F.lit(1)).join(spear.withColumn("_one", F.lit(1)), "_one").drop("_one")
    return one.select("pages", _defined(F.col("pearson")).alias("pearson"),
                      _defined(F.col("spearman")).alias("spearman"))
