"""Find benchmark passages in training documents.

The word windows of all benchmark items form a hash table that every task
receives. A scan over a document's own windows looks them up, compares the
words themselves where a hash is found, and marks the words that an occurring
window covers. Documents are never shuffled.

A benchmark is small next to the corpus but has no fixed size. Its table is
sent in blocks of at most ``block_bytes`` of item text; more text than that
means more scans over the documents, not a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.textblocks import blocks, texts
from linkloom.llm.wordhash import SpanHasher, windows, word_lines
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 32 << 20

_FOUND = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class WindowTable:
    """The windows of some benchmark items, by length and sorted by hash."""

    def __init__(self, ids: list, items: list[bytes], window: int):
        self.ids = ids
        self.line, self.starts, self.ends, first = word_lines(items)
        words = SpanHasher(np.frombuffer(self.line, np.uint8)).spans(self.starts, self.ends)
        counts = np.diff(first)
        owner = np.repeat(np.arange(len(items)), counts)
        self.by_length = {}
        for length in sorted({int(min(n, window)) for n in counts if n}):
            fits = np.minimum(counts, window) == length
            at = np.arange(len(words) - length + 1)
            at = at[fits[owner[at]] & (owner[at] == owner[at + length - 1])]
            h = windows(words, length)[at]
            order = np.argsort(h, kind="stable")
            present = np.zeros(1 << 22, bool)
            present[h >> np.uint64(42)] = True
            self.by_length[length] = h[order], at[order], owner[at[order]], present

    def hits(self, line: bytes, starts: np.ndarray, ends: np.ndarray,
             first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(word, length, item)`` for each occurrence of a window in the texts of ``line``."""
        words = SpanHasher(np.frombuffer(line, np.uint8)).spans(starts, ends)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for length, (hashes, at, owner, present) in self.by_length.items():
            h = windows(words, length)
            maybe = np.flatnonzero(present[h >> np.uint64(42)])
            maybe = maybe[text[maybe] == text[maybe + length - 1]]
            low = np.searchsorted(hashes, h[maybe], "left")
            high = np.searchsorted(hashes, h[maybe], "right")
            for i in np.flatnonzero(high > low).tolist():
                word = int(maybe[i])
                found = line[starts[word]:ends[word + length - 1]]
                for k in range(low[i], high[i]):
                    if found == self.line[self.starts[at[k]]:self.ends[at[k] + length - 1]]:
                        yield word, length, int(owner[k])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                       block_bytes: int = BENCHMARK_BLOCK_BYTES, keep_text: bool = False,
                       others: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``id, n_words, n_hit, spans, items, text, others``.

    ``spans`` are the runs of hit words (first word, word after the last) and
    ``items`` the ids of the items that occur. Items shorter than ``window``
    words count as one window; items and documents without words never match.
    Null texts have no words. Repeated documents each keep their row, repeated
    item ids are reported once. ``text`` is null unless ``keep_text``; ``others``
    holds the columns of that name, in one struct.
    """
    spark = docs.sparkSession
    item_type = benchmark.schema[item_col].dataType
    state = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"), F.array().cast(_FOUND).alias("spans"),
                        F.array().cast(T.ArrayType(item_type)).alias("items"),
                        F.struct(F.lit(0).alias("_"), *others).alias("others"))
    schema = state.schema
    rows = benchmark.select(item_col, item_text_col).where(F.length(item_text_col) > 0)
    tables = _tables(rows, window, block_bytes)
    table = next(tables)
    while table:
        following = next(tables, None)
        state = state.mapInArrow(_scan(spark.sparkContext.broadcast(table), keep_text or following is not None), schema)
        if following:  # the documents with what was found so far; one scan runs at a time
            checkpoint_root(spark)
            state = state.checkpoint()
        table = following
    return state.select("id", "n_words", F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        "spans", "items", "text", "others")


def _tables(rows: DataFrame, window: int, block_bytes: int) -> Iterator[WindowTable]:
    """Window tables over the items, in turn, each of at most ``block_bytes`` of text or a single item."""
    ids, items, size, made = [], [], 0, False
    for item, text in rows.toLocalIterator():
        raw = text.encode()
        if items and size + len(raw) > block_bytes:
            yield WindowTable(ids, items, window)
            ids, items, size, made = [], [], 0, True
        ids.append(item)
        items.append(raw)
        size += len(raw)
    if items or not made:
        yield WindowTable(ids, items, window)


def _scan(shared, keep_text: bool):
    def scan(batches):
        table = shared.value
        for batch in blocks(batches, "text"):
            line, starts, ends, first = word_lines(texts(batch.column("text")))
            n = len(first) - 1
            marks, found = np.zeros(first[-1] + 1, np.int32), [set() for _ in range(n)]
            old = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for word, length, item in table.hits(line, starts, ends, first):
                marks[word] += 1
                marks[word + length] -= 1
                found[int(np.searchsorted(first, word, "right")) - 1].add(table.ids[item])
            hit = np.cumsum(marks[:-1]) > 0
            for i in range(n):
                for s in old[0][i]:
                    hit[first[i] + s["start"]:first[i] + s["end"]] = True
                found[i].update(old[1][i])
            spans = [_runs(hit[first[i]:first[i + 1]]) if found[i] else [] for i in range(n)]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text") if keep_text else pa.nulls(n, batch.schema.field("text").type),
                pa.array(np.diff(first)),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([list(x) for x in found], batch.schema.field("items").type), batch.column("others")],
                names=["id", "text", "n_words", "spans", "items", "others"])
    return scan


def _runs(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, with a digest of the items found."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
