"""Draws documents that look like a target set, by the frequency of hashed word n-grams.

Each n-gram falls into one of a fixed number of buckets. A bucket's gain says how
much more common it is in the target texts than in the corpus; a document weighs
the mean gain of its n-grams. Adding noise of the right shape to the weights and
keeping the highest draws without replacement, in proportion to the likelihood
ratio (Xie et al., 2023).

Within a block of texts every n-gram is entered once in a hash table kept in numpy
arrays, so its bucket is computed once however often it occurs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.simhash import xxh64
from linkloom.llm.textblocks import blocks, texts
from linkloom.llm.wordhash import word_lines
from linkloom.operators.ordering import number_rows
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 2
MIN_WORDS = 20
PERCENT = 25
SEED = 7


def equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``length`` bytes of ``data`` from ``a`` equal those from ``b``; eight zero bytes end ``data``."""
    at8 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    left = np.flatnonzero(length > 0)
    done = 0
    while len(left):
        rest = np.minimum(length[left] - done, 8).astype(np.uint64)
        cut = np.uint64(64) - np.uint64(8) * rest
        same[left] = (at8[a[left] + done] << cut) == (at8[b[left] + done] << cut)
        done += 8
        left = left[same[left] & (length[left] > done)]
    return same


class NgramTable:
    """Open-addressed table of the different spans of a text block.

    A span starts at the slot its XXH64 names and moves on while another span
    holds the slot; it is known by its bytes, not by its hash alone.
    """

    def __init__(self, line: bytes, start: np.ndarray, end: np.ndarray, buckets: int):
        hashes, length = xxh64(line, start, end), end - start
        data = np.frombuffer(line + bytes(8), np.uint8)
        size = 1 << max(4, int(2 * len(start)).bit_length())
        owner = np.full(size, -1, np.int64)
        self.slots = np.empty(len(start), np.int64)
        at = (hashes & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(start))
        while len(left):
            free = owner[at] < 0
            owner[at[free]] = left[free]
            held = owner[at]
            same = (hashes[held] == hashes[left]) & (length[held] == length[left])
            same[same] = equal_spans(data, start[held[same]], start[left[same]], length[left[same]])
            self.slots[left[same]] = at[same]
            left, at = left[~same], (at[~same] + 1) & (size - 1)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        used = np.flatnonzero(owner >= 0)
        firsts = owner[used]
        self.bucket[used] = [zlib.crc32(line[a:b]) % buckets
                             for a, b in zip(start[firsts].tolist(), end[firsts].tolist(), strict=True)]


def block_ngrams(column: list[bytes], longest: int, buckets: int) -> tuple[NgramTable, np.ndarray, np.ndarray]:
    """Table of all n-grams of the texts, each n-gram's text, and the number of words per text."""
    line, starts, ends, first = word_lines(column)
    words = np.diff(first)
    doc = np.repeat(np.arange(len(column)), words)
    begin, end, owner = [], [], []
    for n in range(longest):
        k = np.arange(max(0, len(starts) - n))
        k = k[doc[k] == doc[k + n]]
        begin.append(starts[k])
        end.append(ends[k + n])
        owner.append(doc[k])
    return NgramTable(line, np.concatenate(begin), np.concatenate(end), buckets), np.concatenate(owner), words


def bucket_counts(rows: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """Number of n-grams of all texts per bucket. Every task sends one row per bucket at most."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in blocks(batches):
            table, _, _ = block_ngrams(texts(batch.column("text")), longest, buckets)
            np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = rows.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the corpus, with one added to all."""
    n = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                     longest: int = LONGEST) -> DataFrame:
    """``id, n_words, n_features, weight``: the floored mean gain of each document's n-grams, 0 without any."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)] + [
        T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")])

    def run(batches):
        for batch in blocks(batches):
            table, owner, words = block_ngrams(texts(batch.column("text")), longest, len(gains))
            gain = gains[table.bucket][table.slots]
            n = np.bincount(owner, minlength=len(batch))
            total = np.zeros(len(batch), np.int64)
            np.add.at(total, owner, gain)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              target_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS,
              longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """``id, n_features, weight, score, rank`` per document; ``rank`` is null for documents that are not drawn.

    Of the documents with ``min_words`` words, ``percent`` percent are drawn, highest
    score first, ties by id. The noise comes from ``seed`` and the id, so reruns draw
    alike; a null id reads as empty there and comes last among ties. Null texts
    have no words. Repeated rows are drawn one by one.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_col, buckets, longest))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    weighed = document_weights(docs, gains, id_col, text_col, longest).select(
        "id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible")).checkpoint()
    drawn = percent * weighed.where("eligible").count() // 100
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("id").asc_nulls_last()]
    return number_rows(weighed, order).select(
        "id", "n_features", "weight", "score", F.when(F.col("pos") <= drawn, F.col("pos")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).withColumnRenamed(
        "id", "doc_id")
