"""Tab-separated and keyed-JSON text files, the interchange format of the jobs' outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from linkloom.functions.common import try_cast


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def tsv_line(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``value`` text column with the given columns joined by tabs (nulls as empty fields)."""
    return df.select(F.concat_ws("\t", *[_as_text(F.col(c)) for c in columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None,
              partitions: int | None = None) -> None:
    """Write rows as tab-separated text part files to a new folder (an existing one is left alone: it fails).

    ``partitions`` optionally sets the number of part files.
    """
    out = tsv_line(df, columns or df.columns)
    if partitions:
        out = out.repartition(partitions)
    out.write.text(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Positional tab-separated scan: no header and no quoting; empty fields are kept."""
    fields = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
    parts = spark.read.text(path).select(F.split("value", "\t", -1).alias("parts"))
    return parts.select(*(try_cast(F.get("parts", k), f.dataType.simpleString()).alias(f.name)
                          for k, f in enumerate(fields)))


def keyed_json_line(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``key<TAB>{json}`` lines; null fields are left out of the JSON object."""
    return df.select(F.concat_ws("\t", F.col(key).cast("string"),
                                 F.to_json(F.struct(*[F.col(c) for c in fields]))).alias("value"))


def write_keyed_json(df: DataFrame, path: str, key: str, fields: list[str]) -> None:
    """Write ``key<TAB>{json}`` text part files to a new folder."""
    keyed_json_line(df, key, fields).write.text(path)


def read_keyed_json(spark: SparkSession, path: str, key: str, schema: str) -> DataFrame:
    """Read ``key<TAB>{json}`` lines into the key and typed fields of ``schema``."""
    lines = spark.read.text(path).select(F.split("value", "\t", 2).alias("kv"))
    return lines.select(
        try_cast(F.get("kv", 0), "bigint").alias(key),
        F.from_json(F.get("kv", 1), schema).alias("j"),
    ).select(key, "j.*")


def adjacency_line(adjacency: DataFrame) -> DataFrame:
    """``id<TAB>rank<TAB>a,b,c`` lines of a rank snapshot; no third field without links."""
    links = F.array_join(F.transform("links", lambda x: x.cast("string")), ",")
    return adjacency.select(
        F.when(F.size("links") > 0,
               F.concat_ws("\t", F.col("id").cast("string"), F.col("rank").cast("string"), links))
        .otherwise(F.concat_ws("\t", F.col("id").cast("string"), F.col("rank").cast("string")))
        .alias("value"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id<TAB>rank[<TAB>a,b,c]`` lines; a missing or empty third field means no links."""
    parts = spark.read.text(path).select(F.split("value", "\t", -1).alias("p"))
    links_text = F.get("p", 2)
    return parts.select(
        try_cast(F.get("p", 0), "bigint").alias("id"),
        try_cast(F.get("p", 1), "double").alias("rank"),
        F.when((links_text.isNull()) | (links_text == ""), F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.split(links_text, ","), lambda x: try_cast(x, "bigint")))
        .alias("links"),
    )
