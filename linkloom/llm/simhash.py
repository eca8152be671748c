"""Near copies by SimHash: fingerprints that differ in few bits, found with BK-trees.

Two 64-bit fingerprints within ``r`` bits agree on all but ``r`` of any cut
into blocks. Every choice of ``r`` blocks to leave out makes a key from the
other bits, so linked fingerprints share a key, and each key's members form a
small BK-tree: children hang under their parent by their distance to it, and a
search follows only the edges that can lead within the radius.

A crowd of close fingerprints can share a key. Above ``TREE_SIZE`` members the
key is cut finer: with sixteen blocks, members of one key differ in at most
``4 r`` bits, which bounds a tree at ``2 ** (4 r)`` nodes whatever the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.components import connected_components
from linkloom.llm.textblocks import SMALL_BLOCK_BYTES, blocks, texts
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
TREE_SIZE = 1024

_LOWER = bytes(range(256)).lower()
_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(data: bytes, start: np.ndarray, end: np.ndarray, seed: int = SEED) -> np.ndarray:
    """XXH64 of the spans of ``data``.

    Most shingles are shorter than 32 bytes, where the hash has a short form
    that numpy computes for all spans of one length together.
    """
    raw = np.frombuffer(data + bytes(8), np.uint8)
    at8 = np.ndarray(len(data) + 1, "<u8", raw, strides=(1,))
    at4 = np.ndarray(len(data) + 1, "<u4", raw, strides=(1,))
    out, length = np.empty(len(start), np.uint64), end - start
    order = np.argsort(length, kind="stable")
    cuts = np.searchsorted(length[order], np.arange(33))
    for n in range(32):
        rows = order[cuts[n]:cuts[n + 1]]
        if not len(rows):
            continue
        p = start[rows]
        h = np.full(len(rows), (seed + int(_P5) + n) % (1 << 64), np.uint64)
        for k in range(0, n - 7, 8):
            h = _rotate(h ^ (_rotate(at8[p + k] * _P2, 31) * _P1), 27) * _P1 + _P4
        k = n & ~7
        if n & 4:
            h = _rotate(h ^ (at4[p + k].astype(np.uint64) * _P1), 23) * _P2 + _P3
            k += 4
        for j in range(k, n):
            h = _rotate(h ^ (raw[p + j].astype(np.uint64) * _P5), 11) * _P1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        out[rows] = h ^ (h >> np.uint64(32))
    rest = order[cuts[32]:]
    for i, a, b in zip(rest.tolist(), start[rest].tolist(), end[rest].tolist(), strict=True):
        out[i] = xxhash.xxh64_intdigest(data[a:b], seed)
    return out


def simhashes(column: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over its word shingles, repeats included; 0 for a text without words."""
    words = [x.translate(_LOWER).split() for x in column]
    counts = np.array([len(w) for w in words], np.int64)
    line = b" ".join([b" ".join(w) for w in words if w])
    out = np.zeros(len(column), np.uint64)
    if not line:
        return out
    breaks = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts, ends = np.concatenate([[0], breaks + 1]), np.append(breaks, len(line))
    full = np.flatnonzero(counts)
    n = np.maximum(counts[full] - shingle + 1, 1)
    first = (np.cumsum(counts) - counts)[full]
    row_start = np.cumsum(n) - n
    begin = np.repeat(first - row_start, n) + np.arange(n.sum())
    h = xxh64(line, starts[begin], ends[begin + np.repeat(np.minimum(counts[full], shingle) - 1, n)])
    bits = np.unpackbits(h.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, row_start, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fp`` per document; ``fp`` holds the 64 bits as a signed number."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])

    def run(batches):
        for batch in blocks(batches, limit=SMALL_BLOCK_BYTES):
            fp = simhashes(texts(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fp.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


class BKTree:
    """Fingerprints under their parent by distance to it."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def link(self, fp: int, radius: int) -> list[int]:
        """Insert ``fp``; the fingerprints already here within ``radius``."""
        found, home = [], None
        open_ = [self.root] if self.root else []
        place = self.root
        while place:  # walk down to where it belongs
            d = (fp ^ place[0]).bit_count()
            home, place = (place, d), place[1].get(d)
        while open_:
            node, children = open_.pop()
            d = (fp ^ node).bit_count()
            if d <= radius:
                found.append(node)
            open_ += [children[k] for k in range(max(0, d - radius), d + radius + 1) if k in children]
        if home:
            home[0][1][home[1]] = fp, {}
        else:
            self.root = fp, {}
        return found


def group_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """A link from each member to the first member of its linked group, if that is another."""
    tree, root = BKTree(), {}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for fp in members:
        root[fp] = fp
        for other in tree.link(fp, radius):
            a, b = top(fp), top(other)
            root[max(a, b)] = min(a, b)
    return [(fp, top(fp)) for fp in members if top(fp) != fp]


def _keyed(fps: DataFrame, radius: int, cut: int) -> DataFrame:
    """``part, key, fp``: each fingerprint under the bits left when ``radius`` of ``cut`` blocks are masked."""
    edges = [64 * k // cut for k in range(cut + 1)]
    masks = []
    for out in combinations(range(cut), radius):
        mask = (1 << 64) - 1
        for k in out:
            mask &= ~((1 << edges[k + 1]) - (1 << edges[k]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    rows = fps.select("fp", F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("part", "mask"))
    return rows.select("part", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")


def _tree_links(keyed: DataFrame, radius: int, most: int) -> DataFrame:
    """``a, b`` links inside each key's tree; members of a key with over ``most`` come back with a null ``b``."""
    def run(batches):
        key, members, crowded = None, [], False
        for batch in batches:
            part, keys, fps = (batch.column(i).to_numpy() for i in range(3))
            new = np.flatnonzero((part[1:] != part[:-1]) | (keys[1:] != keys[:-1])) + 1
            starts = np.concatenate([[0], new]).tolist()
            a, b = [], []
            for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                if (part[start], keys[start]) != key:
                    for x, y in group_links(members, radius) if len(members) > 1 else ():
                        a.append(x)
                        b.append(y)
                    key, members, crowded = (part[start], keys[start]), [], False
                members += fps[start:end].tolist()
                if crowded or len(members) > most:
                    crowded = True
                    a += members
                    b += [None] * len(members)
                    members = []
            yield _links(a, b)
        pairs = group_links(members, radius) if len(members) > 1 else []
        yield _links([x for x, _ in pairs], [y for _, y in pairs])

    parts = keyed.repartition("part", "key").sortWithinPartitions("part", "key")
    return parts.mapInArrow(run, "a bigint, b bigint")


def _links(a: list[int], b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all of ``fps`` (distinct ``fp``) within ``max_bits`` bits of each other, step by step."""
    checkpoint_root(fps.sparkSession)
    links = _tree_links(_keyed(fps, max_bits, max_bits + 3), max_bits, TREE_SIZE).checkpoint()
    crowded = links.where("b IS NULL").select(F.col("a").alias("fp")).distinct()
    finer = _tree_links(_keyed(crowded, max_bits, 16), max_bits, 1 << 4 * max_bits)
    return links.where("b IS NOT NULL").unionByName(finer).distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """``id, fp, component_id``: each document's group of near copies, named by its smallest id.

    Equal fingerprints always belong together, also those of texts without
    words or null texts, whose fingerprint is zero. Null ids are grouped but
    never name a group that has another id; repeated rows keep their rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    parts = connected_components(fingerprint_links(prints.select("fp").distinct(), max_bits))
    grouped = prints.join(parts, F.col("fp") == F.col("node"), "left").select(
        "id", "fp", F.coalesce("component", "fp").alias("group")).checkpoint()
    names = grouped.groupBy("group").agg(F.min("id").alias("component_id")).checkpoint()
    return grouped.join(names, "group").select("id", "fp", "component_id")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
