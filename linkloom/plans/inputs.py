"""The relations of one run, derived lazily from the input tables of a data folder.

:class:`WikiRun` names every intermediate relation of the ranking and
document jobs once, so each job is a composition of the same DataFrame
definitions. Only the rank rounds materialise data (their snapshots).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import cleaning, features, linkgraph, redirects, search
from linkloom.operators.counting import RowCounts
from linkloom.operators.pagerank import RankRun, default_buckets, links_path, pagerank
from linkloom.session import checkpoint_root
from linkloom.sources import dump, siteinfo, sqldump
from linkloom.sources.tables import finished_copy, hadoop_path, read_table, table_path, unused_path

RANK_INPUTS = ("dump_pages", "pagelinks", "redirect_sql", "siteinfo")
DOCUMENT_INPUTS = (*RANK_INPUTS, "view_log", "revisions")
# Part of the name of every stored relation; raise it when a stored relation gets other columns or rows.
PLAN_VERSION = 4


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the path, size and modification time of every file below ``paths``, and of the plan version."""
    parts = [str(PLAN_VERSION)]
    for path in paths:
        fs, pattern = hadoop_path(spark, path)
        for found in fs.globStatus(pattern) or []:
            files = fs.listFiles(found.getPath(), True)
            while files.hasNext():
                f = files.next()
                parts.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:20]


class WikiRun:
    """Relations of a run over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 10):
        self.spark = spark
        self.data_dir = data_dir
        self.damping = damping
        self.iterations = iterations

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, names: tuple[str, ...]) -> str:
        return input_fingerprint(self.spark, [self.path(name) for name in names])

    def stored(self, name: str, inputs: tuple[str, ...], rows: Callable[[], DataFrame]) -> DataFrame:
        """``rows()`` from the shared checkpoint folder, written there first if these inputs are new."""
        key = self.fingerprint(inputs)
        path = f"{checkpoint_root(self.spark)}/linkloom-stored/{name}-{key}"
        if not finished_copy(self.spark, path):
            rows().write.parquet(unused_path(self.spark, path))
        return self.spark.read.parquet(finished_copy(self.spark, path))

    # Parsed inputs.
    @cached_property
    def pages(self) -> DataFrame:
        """The page dump, parsed once for all jobs.

        Records are dealt out first: parsing, and later the conversion to plain text, takes far longer than moving
        them, and a dump may come as one block that a single task reads.
        """
        return self.stored("pages", ("dump_pages",), lambda: dump.page_records(
            self.table("dump_pages").repartition("rec_id")))

    @property
    def namespaces(self) -> DataFrame:
        return siteinfo.namespace_names(self.table("siteinfo"))

    @property
    def redirects(self) -> DataFrame:
        return sqldump.redirects_from_sql(self.table("redirect_sql"))

    # Cleaning.
    @property
    def pages_ns0(self) -> DataFrame:
        return cleaning.extract_articles(self.pages)

    @property
    def articles(self) -> DataFrame:
        return cleaning.drop_redirect_pages(self.pages_ns0, self.redirects)

    @property
    def links_ns0(self) -> DataFrame:
        return cleaning.article_links(self.table("pagelinks"), self.namespaces)

    @property
    def links(self) -> DataFrame:
        return cleaning.drop_redirect_sources(self.links_ns0, self.redirects)

    # Graph.
    def edges_for(self, normalize: bool = True) -> DataFrame:
        return linkgraph.resolve_links(self.links, self.titles, normalize=normalize)

    @cached_property
    def titles(self) -> DataFrame:
        """One page id per article title. Stored, so that Spark can split a hub title's links in the join."""
        return self.stored("titles", ("dump_pages", "redirect_sql"), lambda: linkgraph.title_ids(self.articles))

    @property
    def edges(self) -> DataFrame:
        return self.edges_for(True)

    @cached_property
    def redirect_targets(self) -> DataFrame:
        """Where each redirect page leads in the end."""
        return self.stored("redirect-targets", ("dump_pages", "redirect_sql"),
                           lambda: redirects.redirect_targets(self.pages_ns0, self.redirects, self.titles))

    @property
    def followed_titles(self) -> DataFrame:
        """The article behind each title, its own or that of a redirect page."""
        return self.stored("followed-titles", ("dump_pages", "redirect_sql"),
                           lambda: redirects.followed_titles(self.titles, self.redirect_targets))

    @property
    def followed_edges(self) -> DataFrame:
        """Edges ``src, dst, redirected`` where links to a redirect page go on to its article."""
        return linkgraph.resolve_links(self.links, self.followed_titles)

    @property
    def adjacency(self) -> DataFrame:
        return linkgraph.build_adjacency(self.edges)

    def run_dir(self, variant: str) -> str:
        key = self.fingerprint(RANK_INPUTS)
        buckets = default_buckets(self.spark)
        return (f"{checkpoint_root(self.spark)}/linkloom-rank-runs/"
                f"{key}-{variant}-d{self.damping}-b{buckets}")

    def rank_run(self, include_targets: bool = False, tolerance: float | None = None,
                 follow_redirects: bool = False) -> RankRun:
        """Ten rounds (or until ``tolerance``) with snapshots; resumes a run already on disk."""
        variant = ("all" if include_targets else "src") + ("-followed" if follow_redirects else "")
        run_dir = self.run_dir(variant)

        def run(edges: DataFrame) -> RankRun:
            return pagerank(edges, self.iterations, self.damping, run_dir=run_dir, include_targets=include_targets,
                            tolerance=tolerance)

        if follow_redirects:
            return run(self.followed_edges)
        if finished_copy(self.spark, links_path(run_dir)):
            return run(self.edges)
        with RowCounts(self.spark, f"link-counts-{uuid.uuid4().hex}") as counts:
            result = run(self._link_stages(counts.watch)["edges"])
            self._keep_link_counts(counts.rows())
        return result

    def _link_stages(self, watch: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
        """The links after each cleaning step, every one passed through ``watch`` before the next step takes it."""
        out = {"links_raw": watch("links_raw", self.table("pagelinks"))}
        out["links_ns0"] = watch("links_ns0", cleaning.article_links(out["links_raw"], self.namespaces))
        out["links_no_redirects"] = watch(
            "links_no_redirects", cleaning.drop_redirect_sources(out["links_ns0"], self.redirects))
        out["edges"] = watch("edges", linkgraph.resolve_links(out["links_no_redirects"], self.titles))
        return out

    def _keep_link_counts(self, counts: dict[str, int] | None) -> DataFrame:
        def rows() -> DataFrame:
            if counts is not None:
                return self.spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
            stages = self._link_stages(lambda _, relation: relation)
            parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
                     for name, df in stages.items()]
            return reduce(DataFrame.unionByName, parts)

        return self.stored("link-counts", RANK_INPUTS, rows)

    def link_counts(self) -> DataFrame:
        """``stage, rows`` of the links after each cleaning step, as counted when the rank run first wrote them."""
        self.rank_run()
        return self._keep_link_counts(None)

    @cached_property
    def ranks(self) -> DataFrame:
        return self.rank_run().ranks()

    # Documents.
    @property
    def descriptions(self) -> DataFrame:
        return features.descriptions(self.pages)

    @cached_property
    def described(self) -> DataFrame:
        """One description per page. Stored, so that counts and ranks meet its ids and titles without the text.

        Pages are gathered by id before the conversion, which spreads that work and moves the text once.
        """
        return self.stored("descriptions", ("dump_pages",), lambda: features.one_per_page(
            features.descriptions(self.pages.repartition("page_id"))))

    @property
    def view_totals(self) -> DataFrame:
        return features.pageview_totals(self.table("view_log"))

    @property
    def edit_counts(self) -> DataFrame:
        return features.edit_counts(self.table("revisions"))

    def features(self, fill: bool = True, revisions: DataFrame | None = None) -> DataFrame:
        edits = self.edit_counts if revisions is None else features.edit_counts(revisions)
        return features.join_features(self.described, self.view_totals, edits, fill=fill)

    def documents(self, fill: bool = True, revisions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        return features.join_scores(self.features(fill, revisions), self.ranks)

    @property
    def search_docs(self) -> DataFrame:
        return self.documents()[0]

    @cached_property
    def stored_docs(self) -> DataFrame:
        """Search documents written once to the checkpoint folder, for jobs that read them several times."""
        return self.stored("documents", DOCUMENT_INPUTS, lambda: self.search_docs)

    @cached_property
    def stored_terms(self) -> DataFrame:
        """The term index of the search documents, written once for all search jobs."""
        return self.stored("terms", DOCUMENT_INPUTS, lambda: search.term_index(self.stored_docs))

    @cached_property
    def stored_blocks(self) -> DataFrame:
        """The scored postings in blocks, written once for all searches."""
        return self.stored("blocks", DOCUMENT_INPUTS, lambda: search.posting_blocks(
            self.stored_docs, self.stored_terms, search.composite_scores(self.stored_docs)))


def ranked_titles(ranks: DataFrame, articles: DataFrame) -> DataFrame:
    """``title, id, rank``: ranks with the largest article title of the same id."""
    titles = articles.groupBy("page_id").agg(F.max("title").alias("title"))
    return ranks.join(titles, F.col("id") == F.col("page_id"), "inner").select("title", "id", "rank")
