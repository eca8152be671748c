"""Quartile bucket digests: short fingerprints of texts that stay close when a text is edited.

Every window of five bytes yields byte triplets, each hashed to one of 256
buckets. A bucket's digit says between which quartiles of all bucket counts
its own count lies, so the digest describes the mix of triplets and not the
length, which has a code of its own. Two digests differ by a bounded score:
each digit adds its distance, and the length codes add up to a fixed most.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.textblocks import blocks, texts
from linkloom.sources.tables import read_table

BUCKETS = 256
_TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
_WINDOW = 5
_MOST_LENGTH = 32  # length codes further apart than this count the same
_MOST = BUCKETS * 3 + _MOST_LENGTH


def bucket_digests(column: list[bytes]) -> np.ndarray:
    """A row per text: its length code, then a digit from 0 to 3 for each bucket."""
    sizes = np.array([len(x) for x in column], np.int64)
    data = np.frombuffer(b"".join(column) + bytes(_WINDOW), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(column), dtype=np.int64) * BUCKETS, sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(owner))
    counts = np.zeros(len(column) * BUCKETS, np.int64)
    for k, (a, b, c) in enumerate(_TRIPLETS):
        n = len(owner)
        h = (data[a:a + n] * np.uint32(0x9E3779B1)) ^ (data[b:b + n] * np.uint32(0x85EBCA77))
        h = (h + data[c:c + n] + np.uint32(k)) * np.uint32(0xC2B2AE3D)
        inside = left > c
        counts += np.bincount((owner + (h >> np.uint32(24)))[inside], minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    ranked = np.sort(counts, axis=1)
    digits = sum((counts > ranked[:, [q * BUCKETS // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    length = np.minimum(255, np.rint(8 * np.log2(1.0 + sizes))).astype(np.uint8)
    return np.concatenate([length[:, None], digits], axis=1)


def digest_text(row: np.ndarray) -> str:
    """Hex: two characters for the length code, then two buckets to a character."""
    digits = row[1:].reshape(-1, 4)
    packed = digits[:, 0] << 6 | digits[:, 1] << 4 | digits[:, 2] << 2 | digits[:, 3]
    return bytes([row[0], *packed.tolist()]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for the largest possible difference; row by row."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    apart = np.abs(a[:, 1:] - b[:, 1:]).sum(axis=1) + np.minimum(_MOST_LENGTH, np.abs(a[:, 0] - b[:, 0]))
    return 1.0 - apart / _MOST


def with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``part, tail, key, id, text``, laid out so that each document's successor by id is the next row.

    Ids are cut into ranges, one for each shuffle partition. The first document
    of a range also closes the range before it (``tail`` 1); the very first one
    closes the last range. Only a range's first id is looked up beforehand.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1 << 63)).alias("key"),
                       F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    cuts = rows.select(F.percentile_approx("key", [k / n for k in range(1, n)] or [0.5], 100 * n)).first()[0]
    bounds = F.array(*[F.lit(x).cast("bigint") for x in sorted(set(cuts or [0]))])
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))
    # One row per range, which n bounds.
    firsts = rows.groupBy("part").agg(F.min("key").alias("first"))
    before = F.lag("part").over(Window.orderBy("part"))
    last = F.max("part").over(Window.partitionBy())
    closes = firsts.select(F.col("first").alias("key"), F.coalesce(before, last).alias("closes"))
    place = lambda part, tail: F.struct(part.alias("part"), F.lit(tail).alias("tail"))
    placed = rows.join(F.broadcast(closes), "key", "left").withColumn("at", F.explode(F.when(
        F.col("closes").isNull(), F.array(place(F.col("part"), 0))).otherwise(
        F.array(place(F.col("part"), 0), place(F.col("closes"), 1)))))
    return placed.select("at.part", "at.tail", "key", "id", "text").repartitionById(
        n, F.col("part")).sortWithinPartitions("part", "tail", "key", "text")


def compare_with_successors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every text and of an edited form of it that ends with its successor's beginning.

    The edit replaces the last half of a text's characters by as many from the
    start of the next document by id; the last document is followed by the
    first. Null texts read as empty, a null id comes before all others, and
    rows with equal ids follow each other by text. Ids are whole numbers.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()), T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()), T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType())])

    def run(batches):
        held = None  # the last row so far, which still waits for its successor
        for batch in blocks(batches):
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("part", "tail", "id")),
                            texts(batch.column("text")), strict=True))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            pairs = [i for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][1]]
            if not pairs:
                continue
            chars, edited = [], []
            for i in pairs:
                text = rows[i][3].decode()
                half = len(text) // 2
                chars.append(len(text))
                # the characters wanted take four bytes each at most
                start = rows[i + 1][3][:4 * half].decode(errors="ignore")[:half]
                edited.append((text[:len(text) - half] + start).encode())
            plain, changed = bucket_digests([r[3] for r in rows]), bucket_digests(edited)
            own, following = plain[pairs], plain[[i + 1 for i in pairs]]
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[i][2] for i in pairs], batch.schema.field("id").type), pa.array(chars, pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in edited]), pa.array([digest_text(x) for x in own]),
                pa.array([digest_text(x) for x in changed]), pa.array(likeness(own, changed)),
                pa.array(likeness(own, following))], names=schema.names)

    return with_successors(docs, id_col, text_col).mapInArrow(run, schema)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document, and how near it is to an edited copy and to the next document."""
    return compare_with_successors(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
