"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their borders than the
model will see. Here a document is encoded once; each token's character span
is known from the bytes it stands for and is matched with the section spans.

A token that reaches over a border belongs to the section that holds most of
its characters, and to the earlier one of equals. The sections' counts thus
add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.textblocks import blocks, texts
from linkloom.sources.tables import read_table

# How byte-level BPE cuts a text before merging.
WHITE_RUN = 4096  # from so many characters on, white space is encoded by itself: the pattern cannot step back that far
_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % WHITE_RUN)
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def merged_piece(piece: bytes, table: dict[bytes, int]) -> np.ndarray:
    """Tokens of one uncut piece: the pair of lowest rank is merged wherever it stands, until no pair has a rank.

    A merge never makes a pair of lower rank, so merging all places at once gives
    what merging them one by one does, with one pass per kind of pair.
    """
    names = {rank: token for token, rank in table.items() if len(token) == 1}
    byte_rank = np.zeros(256, np.int64)
    for rank, token in names.items():
        byte_rank[token[0]] = rank
    ids = byte_rank[np.frombuffer(piece, np.uint8)]
    while len(ids) > 1:
        pairs = ids[:-1] << 32 | ids[1:]
        ranked = [(table[token], int(p)) for p in np.unique(pairs)
                  if (token := names[int(p) >> 32] + names[int(p) & 0xFFFFFFFF]) in table]
        if not ranked:
            break
        rank, pair = min(ranked)
        names[rank] = names[pair >> 32] + names[pair & 0xFFFFFFFF]
        at = np.flatnonzero(pairs == pair)
        run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        at = at[run % 2 == 0]  # of overlapping places, every other one from the left
        ids[at] = rank
        ids = np.delete(ids, at + 1)
    return ids


def encode_all(text: str, encode: Callable[[str], list[int]], table: dict[bytes, int]) -> np.ndarray:
    """Tokens of ``text`` as ``encode`` gives them, also with white space of any length in it."""
    found, at = [], 0
    for run in _WHITE.finditer(text):
        # The last blank before a word goes with the word.
        end = run.end() - (run.end() < len(text))
        found += [np.array(encode(text[at:run.start()]), np.int64), merged_piece(text[run.start():end].encode(), table)]
        at = end
    return np.concatenate([*found, np.array(encode(text[at:]), np.int64)])


def section_starts(text: bytes) -> np.ndarray:
    """Byte offsets where the lines of ``text`` begin; a line keeps its line break."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def attribute_tokens(token_ends: np.ndarray, starts: np.ndarray, text: bytes) -> tuple[np.ndarray, ...]:
    """Per section: first character, character after the last, its tokens, and how many of them cross a border."""
    # Characters before each byte; a byte inside a character counts with it.
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    borders = before[np.append(starts, len(text))]
    ends = before[token_ends]
    begins = np.concatenate([[0], ends[:-1]])
    first = np.maximum(np.searchsorted(borders, begins, "right") - 1, 0)
    last = np.maximum(np.searchsorted(borders, ends, "left") - 1, first)
    first, last = np.minimum(first, len(starts) - 1), np.minimum(last, len(starts) - 1)
    owner = first.copy()
    crossing = np.flatnonzero(last > first)
    for i in crossing.tolist():  # few tokens hold a line break and more
        held = [min(ends[i], borders[s + 1]) - max(begins[i], borders[s]) for s in range(first[i], last[i] + 1)]
        owner[i] = first[i] + int(np.argmax(held))
    n = len(starts)
    return borders[:-1], borders[1:], np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def section_tokens(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, section, start, end, n_tokens, n_crossing``: one row per line of every document.

    ``start`` and ``end`` count characters. Null and empty texts have one empty
    section without tokens; repeated rows keep their rows. Strings that look
    like special tokens are ordinary text.
    """
    with open(ranks or rank_file(), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("section", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "end", "n_tokens", "n_crossing"))])

    def run(batches):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for piece, rank in table.items():
            sizes[rank] = len(piece)
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
        for batch in blocks(batches):
            found, rows = [], []
            for i, text in enumerate(texts(batch.column("text"))):
                starts = section_starts(text)
                ends = np.cumsum(sizes[encode_all(text.decode(), encode, table)]) if text else np.zeros(0, np.int64)
                found.append(np.stack([np.arange(len(starts)), *attribute_tokens(ends, starts, text)]))
                rows.append(np.full(len(starts), i))
            columns = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.concatenate(rows))), pa.array(columns[0].astype(np.int32)),
                 *(pa.array(c) for c in columns[1:])], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
