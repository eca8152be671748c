"""Popularity features and search documents.

View totals and edit counts are grouped with partial aggregation before the
shuffle, so a title holding a large share of the views never brings its raw
lines into one task. Features join descriptions by title and ranks by page
id; every join is an equi-join whose strategy the optimizer and AQE choose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import strip_emoji, utf16_length
from linkloom.functions.titles import normalize_title
from linkloom.functions.wikitext import with_plain_text
from linkloom.sources.viewlog import counted_view_lines

DOCUMENT_COLUMNS = ["page_id", "title", "description", "score", "descriptionsize", "pageview", "editcount"]
SOURCE_FIELDS = ["title", "description", "score", "descriptionsize", "pageview", "editcount"]


def pageview_totals(view_log: DataFrame, project: str | None = None, dedup: bool = False) -> DataFrame:
    """``title, pageview``: summed views per raw title over all counted lines.

    ``project`` keeps only lines of that project. With ``dedup``, rows equal in
    ``(file_hour, line)`` count once (hourly files loaded twice).
    """
    src = view_log.dropDuplicates(["file_hour", "line"]) if dedup else view_log
    lines = counted_view_lines(src)
    if project is not None:
        lines = lines.where(F.col("project") == project)
    return lines.groupBy("title").agg(F.sum("views").cast("bigint").alias("pageview"))


def unique_revisions(revisions: DataFrame) -> DataFrame:
    """One row per ``rev_id`` (redelivered copies are identical rows)."""
    return revisions.dropDuplicates(["rev_id"])


def edit_counts(revisions: DataFrame) -> DataFrame:
    """``title, editcount``: distinct revision ids per full title as written."""
    return (revisions.select("title", "rev_id").distinct()
            .groupBy("title").agg(F.count("rev_id").cast("bigint").alias("editcount")))


def descriptions(pages: DataFrame, namespace: int = 0) -> DataFrame:
    """``page_id, title, description``: plain text of each page of ``namespace`` with wikitext.

    The conversion yields text for every non-null wikitext, so no page is
    dropped after it (a filter on the result would also be pushed below the
    conversion and run it twice).
    """
    texts = pages.where((F.col("ns") == namespace) & F.col("wikitext").isNotNull()).select(
        "page_id", "title", "wikitext")
    return with_plain_text(texts, "wikitext", "description").select("page_id", "title", "description")


def one_per_page(descs: DataFrame) -> DataFrame:
    """One description per page id: the largest title, then the largest description."""
    return descs.groupBy("page_id").agg(F.max(F.struct("title", "description")).alias("d")).select(
        "page_id", F.col("d.title").alias("title"), F.col("d.description").alias("description"))


def join_features(descs: DataFrame, views: DataFrame, edits: DataFrame, fill: bool = True) -> DataFrame:
    """``page_id, title, description, pageview, editcount`` for each row of ``descs`` (one per page id).

    View totals are matched on their title with ``_`` read as a space
    (colliding titles are summed); edit counts on the identical title. Missing
    counts are 0, or null when ``fill`` is false. Counts of titles without a
    page drop out. The counts are joined to ids and titles first, so the texts
    move once.
    """
    one = descs.select(F.col("page_id").alias("_id"), F.col("title").alias("_name"))
    v = views.groupBy(normalize_title("title").alias("_vt")).agg(F.sum("pageview").alias("_pv"))
    e = edits.select(F.col("title").alias("_et"), F.col("editcount").alias("_ec"))
    counts = (one.join(v, F.col("_name") == F.col("_vt"), "left")
              .join(e, F.col("_name") == F.col("_et"), "left"))
    pv, ec = F.col("_pv").cast("bigint"), F.col("_ec").cast("bigint")
    if fill:
        pv, ec = F.coalesce(pv, F.lit(0)).cast("bigint"), F.coalesce(ec, F.lit(0)).cast("bigint")
    counts = counts.select("_id", pv.alias("pageview"), ec.alias("editcount"))
    return descs.join(counts, F.col("page_id") == F.col("_id")).select(
        "page_id", "title", "description", "pageview", "editcount")


def shape_documents(scored: DataFrame) -> DataFrame:
    """Measure the description in UTF-16 units, then strip emoji and cast the features to double."""
    return scored.select(
        "page_id",
        strip_emoji("title").alias("title"),
        strip_emoji("description").alias("description"),
        F.col("score").cast("double").alias("score"),
        utf16_length("description").cast("double").alias("descriptionsize"),
        F.col("pageview").cast("double").alias("pageview"),
        F.col("editcount").cast("double").alias("editcount"),
    )


def join_scores(features: DataFrame, ranks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents, rejects)`` from features and ``id, rank``.

    A page without rank scores 0.0. Ranked ids without features are rejected
    with reason ``no_page``; pages with a missing count (features built without
    filling) are rejected with ``missing_feature``.
    """
    r = ranks.select(F.col("id").alias("_rid"), F.col("rank").alias("_rank"))
    complete = F.col("pageview").isNotNull() & F.col("editcount").isNotNull()
    scored = features.join(r, F.col("page_id") == F.col("_rid"), "left").withColumn(
        "score", F.coalesce(F.col("_rank"), F.lit(0.0)))
    docs = shape_documents(scored.where(complete))
    no_page = ranks.join(features.select(F.col("page_id").alias("_fid")),
                         F.col("id") == F.col("_fid"), "left_anti").select(
        F.col("id").alias("page_id"), F.lit("no_page").alias("reason"))
    missing = features.where(~complete).select("page_id", F.lit("missing_feature").alias("reason"))
    return docs, no_page.unionByName(missing)


def bulk_actions(docs: DataFrame, index: str) -> DataFrame:
    """``page_id, action, source``: a bulk index action keyed by page id and its document body."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("page_id").cast("string").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in SOURCE_FIELDS]))
    return docs.select("page_id", action.alias("action"), source.alias("source"))


def write_bulk_file(actions: DataFrame, path: str) -> None:
    """Write newline-delimited action and source lines (a bulk request body per part file) to a new folder."""
    actions.select(F.concat_ws("\n", "action", "source").alias("value")).write.text(path)


def push_bulk(actions: DataFrame, sender, batch_size: int = 500) -> None:
    """Send action and source lines in batches through ``sender(lines: list[str])`` per partition.

    There is no default endpoint: the caller supplies the sender (for example
    an HTTP bulk client). Documents carry their page id as ``_id``, so a retry
    replaces documents instead of duplicating them.
    """
    def send_partition(rows):
        batch: list[str] = []
        for row in rows:
            batch += [row["action"], row["source"]]
            if len(batch) >= 2 * batch_size:
                sender(batch)
                batch = []
        if batch:
            sender(batch)

    actions.select("action", "source").foreachPartition(send_partition)


def upsert_documents(index: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``index`` by page id, marking rows ``upserted`` or ``kept``.

    Batch rows replace index rows with the same page id; merging the same
    batch again gives the same result.
    """
    cols = DOCUMENT_COLUMNS
    new = batch.select(*cols).withColumn("change", F.lit("upserted"))
    keys = batch.select(F.col("page_id").alias("_bid"))
    old = index.select(*cols).join(keys, F.col("page_id") == F.col("_bid"), "left_anti").withColumn(
        "change", F.lit("kept"))
    return new.unionByName(old)
