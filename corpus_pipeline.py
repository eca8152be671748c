"""Prepare a training corpus: filter, remove copies, decontaminate and mix documents.

``run`` applies the stages of ``STAGES`` in order. Each stage reads what the
one before it wrote, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm import decontaminate, mixture, runindex, simhash, toxicity
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

PASSAGE_WORDS = 51  # the shortest passage that may not repeat


def _besides_text(docs: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in docs.columns if c != "text")


def _as_documents(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from an operator's result that carries them."""
    return found.select(*(F.col("text" if c == "text" else f"others.`{c}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; each row is judged by its own text."""
    scores = toxicity.toxicity_scores(
        docs, read_table(spark, sf_dir, "labels"), keep_text=True, others=_besides_text(docs))
    return _as_documents(scores.where(F.col("score") < toxicity.THRESHOLD), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Null ids come last. Of rows with one id, those with different texts are
    documents of their own and repeated ones count once.
    """
    content = F.xxhash64("text").alias("content")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content).alias("key")
    groups = simhash.near_copies(docs.select(key, "text"), id_col="key")
    counted = groups.groupBy("id", (F.col("id") == F.col("component_id")).alias("first")).agg(
        F.count(F.lit(1)).alias("rows")).where("NOT first OR rows > 1").select(
        F.col("id.doc_id").alias("_id"), F.col("id.content").alias("_content"), "first").checkpoint()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), content)
    same = (F.col("content") == F.col("_content")) & F.col("id").eqNullSafe(F.col("_id"))
    single = rows.join(counted, same, "left_anti")
    repeated = counted.where("first")
    if not repeated.isEmpty():  # else the texts need not be read and moved once more
        single = single.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["id", "content"]))
    return single.select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of over 50 words that occur more than once."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = runindex.cut_repeats(docs, others=others, words=PASSAGE_WORDS)
    size = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("others.n_chars"))
    values = {"doc_id": F.col("id"), "text": F.col("kept"),
              "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(values.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    found = decontaminate.benchmark_passages(
        docs, read_table(spark, sf_dir, "benchmark"), keep_text=True, others=_besides_text(docs))
    return _as_documents(found.where("n_hit = 0"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixture.mixture_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
