"""A term index kept in segments, so that changed pages do not rebuild it.

Each batch of documents becomes a segment of its own: the terms of its pages, and
the ids of all pages it replaces. A page counts in the newest segment that names
it. Small new segments are merged as they pile up, so every posting is rewritten
only a few times however many batches come. The list of segments is released in
one step (:mod:`linkloom.sources.releases`), so readers see a batch whole or not
at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.search import term_index
from linkloom.sources.releases import read_release, release

LIST_SCHEMA = "number bigint, folder string, pages bigint"
TERM_SCHEMA = "term string, page_id bigint, tf bigint"


def segment_list(spark: SparkSession, place: str) -> list:
    """Segments of the index at ``place``, oldest first."""
    listed = read_release(spark, f"{place}/list")
    return sorted(listed.collect(), key=lambda r: r["number"]) if listed is not None else []  # a few rows


def _pages(spark: SparkSession, parts: list) -> DataFrame:
    return spark.read.schema("page_id bigint").parquet(*[f"{s['folder']}/pages" for s in parts])


def _live_terms(spark: SparkSession, parts: list) -> DataFrame:
    """Terms of ``parts``, each page's from the newest of them that names it."""
    out = None
    for k, segment in enumerate(parts):
        terms = spark.read.schema(TERM_SCHEMA).parquet(f"{segment['folder']}/terms")
        if parts[k + 1:]:
            terms = terms.join(_pages(spark, parts[k + 1:]), "page_id", "left_anti").select("term", "page_id", "tf")
        out = terms if out is None else out.unionByName(terms)
    return out


def read_terms(spark: SparkSession, place: str) -> DataFrame:
    """``term, page_id, tf`` of the whole index."""
    parts = segment_list(spark, place)
    return _live_terms(spark, parts) if parts else spark.createDataFrame([], TERM_SCHEMA)


def _write(spark: SparkSession, place: str, number: int, terms: DataFrame, pages: DataFrame) -> tuple:
    folder = f"{place}/segment-{uuid.uuid4().hex}"
    terms.write.parquet(f"{folder}/terms")
    pages.select("page_id").distinct().write.parquet(f"{folder}/pages")
    return number, folder, spark.read.parquet(f"{folder}/pages").count()


def add_documents(docs: DataFrame, place: str, removed: DataFrame | None = None) -> None:
    """Put ``docs`` (``page_id, title, description``, each page once) into the index, in place of earlier versions.

    Pages named in ``removed`` (``page_id``) leave the index. Segments that together
    are as large as the next older one are merged with it.
    """
    spark = docs.sparkSession
    parts = [tuple(s) for s in segment_list(spark, place)]
    ids = docs.select("page_id")
    ids = ids if removed is None else ids.unionByName(removed.select("page_id"))
    parts.append(_write(spark, place, parts[-1][0] + 1 if parts else 1, term_index(docs), ids))
    first = len(parts) - 1
    while first and parts[first - 1][2] <= sum(p[2] for p in parts[first:]):
        first -= 1
    if first < len(parts) - 1:
        merged = spark.createDataFrame(parts[first:], LIST_SCHEMA).collect()
        parts[first:] = [_write(spark, place, parts[-1][0], _live_terms(spark, merged), _pages(spark, merged))]
    release(spark.createDataFrame(parts, LIST_SCHEMA), f"{place}/list")
