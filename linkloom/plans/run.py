"""Run a job and write its output.

    python -m linkloom.plans.run <job> --data <folder of input tables> --out <output folder>

Jobs and what they write (output folders must be new):

* ``pages``: parsed page records as Parquet, plus ``quarantine`` (rec_id, reason)
* ``articles``, ``articles-no-redirects``: ``id<TAB>title``
* ``redirects``, ``links``, ``links-no-redirects``, ``links-no-redirect-pairs``:
  ``from_id<TAB>to_title<TAB>ns``
* ``edges``: ``src<TAB>dst``, plus ``malformed`` links and ``unresolved`` titles
* ``adjacency``: rank snapshot ``id<TAB>rank<TAB>a,b,c``
* ``ranking``: ten rank rounds (snapshots under the checkpoint folder), then
  ``sorted`` (``rank<TAB>id``), ``named`` (``title<TAB>id<TAB>rank``) and
  ``stage-counts``
* ``descriptions``, ``features``: ``id<TAB>{json}``
* ``views``: ``title<TAB>count``
* ``documents``: bulk index lines (``action`` and ``source`` per document)
  and ``rejects`` (``page_id<TAB>reason``)
* ``merge``: the search index in ``--into`` with the current documents merged
  in by page id, as Parquet
* ``index``: the whole run, with ranking, documents, bulk actions, rejects,
  quarantined records and stage counts as Parquet
* ``documents-from-files``: documents, rejects and quarantined pages as Parquet, from the
  raw files below ``--data`` (``dump``, ``pagelinks``, ``redirect``, ``siteinfo``,
  ``views``) and ``revisions.parquet`` beside them
* ``release``: the article ranking in place of the last one at ``--into``, and how
  each article moved as Parquet
* ``search``: the top pages of each logged query as Parquet
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkloom.operators import cleaning, features
from linkloom.plans import documents, ranking
from linkloom.plans.inputs import WikiRun
from linkloom.plans.rawfiles import RawFiles, write_search_documents
from linkloom.plans.releases import release_ranking
from linkloom.session import build_session
from linkloom.sources import dump
from linkloom.sources.textfiles import adjacency_line, write_keyed_json, write_tsv


def run_job(spark: SparkSession, job: str, data_dir: str, out: str, index: str = "wiki",
            into: str | None = None) -> None:
    run = WikiRun(spark, data_dir)
    if job == "pages":
        run.pages.write.parquet(f"{out}/pages")
        dump.quarantined_records(run.table("dump_pages")).write.parquet(f"{out}/quarantine")
    elif job == "articles":
        write_tsv(run.pages_ns0, out, ["page_id", "title"])
    elif job == "articles-no-redirects":
        write_tsv(run.articles, out, ["page_id", "title"])
    elif job == "redirects":
        write_tsv(run.redirects, out, ["from_id", "to_title", "ns"])
    elif job == "links":
        write_tsv(run.links_ns0, out, ["from_id", "to_title", "ns"])
    elif job == "links-no-redirects":
        write_tsv(run.links, out, ["from_id", "to_title", "ns"])
    elif job == "links-no-redirect-pairs":
        write_tsv(ranking.links_without_redirect_pairs(spark, data_dir), out, ["from_id", "to_title", "ns"])
    elif job == "views":
        write_tsv(run.view_totals, out, ["title", "pageview"])
    elif job == "merge":
        if not into:
            raise ValueError("the merge job needs the folder of the existing index")
        features.upsert_documents(spark.read.parquet(into), run.search_docs).write.parquet(out)
    elif job == "index":
        documents.write_search_index(run, out, index)
    elif job == "edges":
        write_tsv(run.edges, f"{out}/edges", ["src", "dst"])
        bad = cleaning.split_malformed_links(run.links)[1]
        write_tsv(bad, f"{out}/malformed", ["from_id", "to_title", "ns", "reason"])
        write_tsv(ranking.unresolved_link_titles(spark, data_dir), f"{out}/unresolved", ["title"])
    elif job == "adjacency":
        adjacency_line(run.adjacency).write.text(out)
    elif job == "ranking":
        write_tsv(ranking.ranks_sorted(spark, data_dir).orderBy("pos"), f"{out}/sorted", ["rank", "id"])
        write_tsv(ranking.article_ranking(spark, data_dir).orderBy("pos"), f"{out}/named",
                  ["title", "id", "rank"])
        write_tsv(ranking.stage_row_counts(spark, data_dir), f"{out}/stage-counts", ["stage", "rows"])
    elif job == "descriptions":
        write_keyed_json(run.descriptions, out, "page_id", ["title", "description"])
    elif job == "features":
        write_keyed_json(run.features(), out, "page_id", ["title", "description", "pageview", "editcount"])
    elif job == "documents":
        docs, rejects = run.documents()
        features.write_bulk_file(features.bulk_actions(docs, index), f"{out}/bulk")
        write_tsv(rejects, f"{out}/rejects", ["page_id", "reason"])
    elif job == "documents-from-files":
        write_search_documents(spark, RawFiles.in_folder(data_dir), out)
    elif job == "release":
        if not into:
            raise ValueError("the release job needs the place that readers use")
        release_ranking(ranking.article_ranking(spark, data_dir), into).write.parquet(out)
    elif job == "search":
        documents.keyword_search(spark, data_dir).write.parquet(out)
    else:
        raise ValueError(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a linkloom job and write its output.")
    parser.add_argument("job")
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", required=True, help="output folder, which must not exist yet")
    parser.add_argument("--index", default="wiki", help="search index name for bulk actions")
    parser.add_argument("--into", help="folder of the existing search documents (merge) or of the released ranking (release)")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run_job(spark, args.job, args.data, args.out, args.index, args.into)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
