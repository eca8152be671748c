"""SQL dumps of wiki tables (``INSERT INTO `t` VALUES (...),(...);`` lines) as DataFrames.

Each ``INSERT`` line holds many tuples. Tuples are cut out with a quote-aware
pattern (possessive quantifiers keep it linear), exploded into rows and split
into fields, all with JVM-side regular expressions; lines are independent, so
the scan is a narrow map. Gzip dumps are not splittable; a caller reading one
such file should repartition the lines before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.common import try_cast

# A single-quoted SQL string with backslash escapes.
_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
# One field: a quoted string or a bare token (number or NULL).
_FIELD = rf"(?:{_QUOTED}|[^,'()]++)"
# One tuple of fields.
_TUPLE = rf"\({_FIELD}(?:,{_FIELD})*+\)"

REDIRECT_COLUMNS = [
    ("rd_from", "bigint"), ("rd_namespace", "int"), ("rd_title", "string"),
    ("rd_interwiki", "string"), ("rd_fragment", "string"),
]

PAGELINKS_COLUMNS = [("pl_from", "bigint"), ("pl_namespace", "int"), ("pl_title", "string")]


def read_sql_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of SQL dump files (``line``), cut at line feeds alone: titles may hold other line breaks."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def unescape_sql_string(c: Column) -> Column:
    """Decode backslash escapes: ``\\'`` gives ``'``, ``\\\\`` gives ``\\``, ``\\"`` gives ``"``."""
    return F.regexp_replace(c, r"\\(.)", "$1")


def _field_value(raw: Column, sql_type: str) -> Column:
    quoted = raw.startswith("'")
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    text = F.when(quoted, unescape_sql_string(inner)).when(raw == "NULL", F.lit(None)).otherwise(raw)
    if sql_type == "string":
        return text
    return try_cast(text, sql_type)


def parse_sql_inserts(lines: DataFrame, table: str, columns: list[tuple[str, str]],
                      line_col: str = "line") -> DataFrame:
    """Rows of every tuple on lines starting ``INSERT INTO `table` VALUES``.

    ``columns`` lists ``(name, type)`` in the table's column order; extra
    trailing fields are ignored. Other lines (comments, DDL, locks) are skipped.
    """
    prefix = f"INSERT INTO `{table}` VALUES"
    tuples = lines.where(F.col(line_col).startswith(prefix)).select(
        F.explode(F.regexp_extract_all(F.col(line_col), F.lit(_TUPLE), F.lit(0))).alias("t"))
    fields = tuples.select(
        F.regexp_extract_all(F.expr("substr(t, 2, length(t) - 2)"), F.lit(rf"{_QUOTED}|[^,'()]++"), F.lit(0))
        .alias("f"))
    return fields.select(*[
        _field_value(F.get(F.col("f"), i), sql_type).alias(name)
        for i, (name, sql_type) in enumerate(columns)
    ])


def redirects_from_sql(lines: DataFrame, namespace: int | None = 0) -> DataFrame:
    """Redirect rows ``from_id, to_title, ns`` from a ``redirect`` table dump.

    Titles keep their underscores. With ``namespace`` set, only redirects into
    that namespace are kept (the article namespace by default).
    """
    rows = parse_sql_inserts(lines, "redirect", REDIRECT_COLUMNS)
    out = rows.select(F.col("rd_from").alias("from_id"), F.col("rd_title").alias("to_title"),
                      F.col("rd_namespace").alias("ns"))
    if namespace is not None:
        out = out.where(F.col("ns") == namespace)
    return out


def links_from_sql(lines: DataFrame) -> DataFrame:
    """Link rows ``from_id, to_title, ns`` from a ``pagelinks`` table dump."""
    rows = parse_sql_inserts(lines, "pagelinks", PAGELINKS_COLUMNS)
    return rows.select(F.col("pl_from").alias("from_id"), F.col("pl_title").alias("to_title"),
                       F.col("pl_namespace").alias("ns"))
