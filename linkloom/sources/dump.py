"""XML page dump: one typed row per ``<page>`` record, malformed records quarantined.

A dump file is stored as records cut at ``</page>`` (``rec_id`` orders the
records of a file). The first record of a file also carries the
``<mediawiki>`` preamble and ``<siteinfo>`` block, and the last one holds only
the ``</mediawiki>`` trailer. Each record is parsed on its own with
``from_xml``, so the parse is a narrow, shuffle-free map over the records and
splits across as many tasks as the input has.

:func:`read_dump_records` produces the same record layout from raw dump files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.common import try_cast

# Only the fields the jobs use are declared; from_xml skips everything else.
# id and ns are read as text so that a non-integer value can be reported
# instead of silently becoming null. Revisions are an array so that the first
# one can be taken when a record holds several.
PAGE_XML_SCHEMA = (
    "id STRING, ns STRING, title STRING, redirect STRUCT<_title: STRING>, "
    "revision ARRAY<STRUCT<id: STRING, text: STRUCT<_VALUE: STRING>>>, "
    "_corrupt_record STRING"
)

PAGE_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Wikitext must come through unchanged, leading and trailing blanks included.
    "ignoreSurroundingSpaces": "false",
}

PAGE_RECORD_COLUMNS = ["rec_id", "page_id", "ns", "title", "redirect_title", "rev_id", "wikitext"]


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _integer_text(c: Column) -> Column:
    return _trim_ws(c).rlike(r"^[+-]?[0-9]{1,18}$")


def _fits_int(c: Column) -> Column:
    return _integer_text(c) & try_cast(_trim_ws(c), "int").isNotNull()


def parse_page_records(dump: DataFrame) -> DataFrame:
    """Parse every record that holds a ``<page>`` element.

    Returns the page columns plus ``reason``: null for a usable record, else
    ``malformed_xml``, ``missing_id``, ``bad_id``, ``missing_ns`` or ``bad_ns``.
    Records without ``<page>`` (a trailer) are not pages and give no row.
    """
    start = F.instr(F.col("xml"), "<page>")
    body = dump.where(start > 0).select(
        "rec_id", F.expr("substr(xml, instr(xml, '<page>'))").alias("page_xml"))
    # The parse goes through a one-element generator so that later filters on
    # the parsed fields cannot be pushed below it and re-parse the XML once
    # per field they read.
    parsed = body.select(
        "rec_id", F.explode(F.array(F.from_xml("page_xml", PAGE_XML_SCHEMA, PAGE_XML_OPTIONS))).alias("p"))
    p = F.col("p")
    first_rev = p["revision"][0]
    text = first_rev["text"]["_VALUE"]
    reason = (
        F.when(p["_corrupt_record"].isNotNull(), F.lit("malformed_xml"))
        .when(p["id"].isNull(), F.lit("missing_id"))
        .when(~_integer_text(p["id"]), F.lit("bad_id"))
        .when(p["ns"].isNull(), F.lit("missing_ns"))
        .when(~_fits_int(p["ns"]), F.lit("bad_ns"))
    )
    return parsed.select(
        "rec_id",
        try_cast(_trim_ws(p["id"]), "bigint").alias("page_id"),
        try_cast(_trim_ws(p["ns"]), "int").alias("ns"),
        _trim_ws(p["title"]).alias("title"),
        p["redirect"]["_title"].alias("redirect_title"),
        try_cast(_trim_ws(first_rev["id"]), "bigint").alias("rev_id"),
        F.when(text != "", text).alias("wikitext"),
        F.when(first_rev.isNull(), F.lit("no_revision")).otherwise(F.lit("empty_text")).alias("_no_text_kind"),
        reason.alias("reason"),
    )


def page_records(dump: DataFrame) -> DataFrame:
    """Well-formed page records: ``rec_id, page_id, ns, title, redirect_title, rev_id, wikitext``."""
    return parse_page_records(dump).where(F.col("reason").isNull()).select(*PAGE_RECORD_COLUMNS)


def quarantined_records(dump: DataFrame) -> DataFrame:
    """Records left out of :func:`page_records`, with ``rec_id`` and ``reason``."""
    return parse_page_records(dump).where(F.col("reason").isNotNull()).select("rec_id", "reason")


def pages_without_text(dump: DataFrame) -> DataFrame:
    """Well-formed page records with no wikitext and why: ``no_revision`` or ``empty_text``."""
    parsed = parse_page_records(dump)
    return parsed.where(F.col("reason").isNull() & F.col("wikitext").isNull()).select(
        "rec_id", "page_id", "ns", "title", F.col("_no_text_kind").alias("reason"))


def read_dump_records(spark: SparkSession, path: str) -> DataFrame:
    """Cut raw dump files (plain or compressed) into ``rec_id, dump_file, xml`` records.

    The text source splits on ``</page>``, so large files are read in
    parallel; the delimiter is put back so every record is a complete element.
    ``rec_id`` increases with the position in the file.
    """
    raw = spark.read.option("lineSep", "</page>").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("rec_id"),
        F.input_file_name().alias("dump_file"),
        F.when(F.col("value").contains("<page>"), F.concat(F.col("value"), F.lit("</page>")))
        .otherwise(F.col("value")).alias("xml"),
    )
