"""Documents that share most of their word shingles, found by cutting all shingles into segments.

Shingles are hashed and the range of the hash is cut into segments, the same
for all documents of about one size. Two sets whose shingles differ in at most
``h`` places agree exactly on all but ``h`` of ``m`` segments, so sets that
agree on no segment need not be compared. Three steps keep the work small:

* Of its ``m`` segments a set looks up only the ``h + 1`` cheapest, those with
  most shingles in them. Costs order all subsets alike, so the cheapest subset
  that two similar sets share is among the ones that both look up.
* A subset held by many unlinked sets (shingles of a common line) costs more
  than it finds. Its sets, and those with too few filled segments, are looked up
  again under half as many segments, each with its subset and all subsets that
  lack one shingle: with ``2 m' > h``, similar sets share one of these.
* Sets already linked through another are not compared again. All others that
  share a subset are, first by a sketch that never hides a similar pair, then
  shingle by shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.components import connected_components
from linkloom.llm.textblocks import blocks, texts
from linkloom.llm.wordhash import SpanHasher
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
# Unlinked sets under one subset from which on it is too common to look up. Comparing two sketches takes well
# under a microsecond and finding a set's subsets with a shingle left out over a millisecond.
COMMON = 4096
HELD = 1024  # sets that one task compares with all others under a subset
PIVOT_SETS = 512  # sets that one task compares with one set
BROADCAST_IDS = 500_000  # 8 bytes each
SKETCH_WORDS = 16

_LOWER = bytes(range(256)).lower()


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """One-to-one scrambling of 64-bit numbers."""
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(column: list[bytes], shingle: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each text, and each text's number of them."""
    words = [x.translate(_LOWER).split() for x in column]
    counts = np.array([len(w) for w in words], np.int64)
    line = b" ".join([b" ".join(w) for w in words if w])
    if not line:
        return np.empty(0, np.uint64), np.zeros(len(column), np.int64)
    data = np.frombuffer(line, np.uint8)
    breaks = np.flatnonzero(data == 0x20)
    starts, ends = np.concatenate([[0], breaks + 1]), np.append(breaks, len(line))
    n = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(column)), n)
    begin = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.cumsum(counts) - counts, n)
    h = mix(SpanHasher(data).spans(starts[begin], ends[begin + np.repeat(np.minimum(counts, shingle) - 1, n)]))
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.append(True, (h[1:] != h[:-1]) | (doc[1:] != doc[:-1]))
    return h[new], np.bincount(doc[new], minlength=len(column))


def set_names(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One 64-bit name per set, equal for equal sets; 0 for empty ones."""
    out = np.zeros(len(n), np.uint64)
    full = n > 0
    if full.any():
        out[full] = mix(np.add.reduceat(mix(hashes, 1), (np.cumsum(n) - n)[full]), 2)
    return out.view(np.int64)


class SizeBands:
    """Sizes in bands; a pair of sets is looked up in the band of the smaller one."""

    def __init__(self, percent: int):
        self.percent = percent
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, tops[-1] * 5 // 4))
        self.tops = np.array(tops)
        self.apart = self.tops * (100 - percent) // percent  # most shingles in which a pair can differ

    def of(self, n: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
        """Band ``back`` steps below each set's own, and whether a partner that small can be similar."""
        own = np.searchsorted(self.tops, n)
        band = np.maximum(own - back, 0)
        return band, (own >= back) & (n > 0) & ((back == 0) | (100 * self.tops[band] >= self.percent * n)) & (self.apart[band] > 0)

    def steps(self) -> range:
        """Steps down that a similar partner may be."""
        return range(int(np.ceil(np.log(100 / self.percent) / np.log(1.2))) + 3)


def _subsets(hashes, doc, segments):
    """Segment of each shingle and where each filled segment starts."""
    seg = ((hashes >> np.uint64(32)) * segments.astype(np.uint64)) >> np.uint64(32)
    start = np.flatnonzero(np.append(True, (seg[1:] != seg[:-1]) | (doc[1:] != doc[:-1])))
    return seg, start


def segment_keys(hashes: np.ndarray, n: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the cheapest segments, the text each belongs to, and which texts have too few filled segments."""
    keys, owners, short = [], [], np.zeros(len(n), bool)
    for back in bands.steps():
        band, use = bands.of(n, back)
        if not use.any():
            continue
        need = bands.apart[band] + 1
        total = need + (need + 3) // 4
        rows = np.repeat(use, n)
        h, doc = hashes[rows], np.repeat(np.arange(len(n)), n)[rows]
        seg, start = _subsets(h, doc, total[doc])
        size = np.diff(np.append(start, len(h)))
        owner = doc[start]
        key = mix(np.add.reduceat(mix(h, 3), start) + mix(seg[start] + (band[owner].astype(np.uint64) << np.uint64(40)), 4))
        order = np.lexsort((key, -size, owner))
        filled = np.bincount(owner, minlength=len(n))
        place = np.arange(len(order)) - np.repeat((np.cumsum(filled) - filled), filled)
        kept = order[place < need[owner[order]]]
        keys.append(key[kept])
        owners.append(owner[kept])
        short |= use & (filled < need)
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64), short
    return np.concatenate(keys), np.concatenate(owners), short


def deletion_keys(hashes: np.ndarray, n: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all segments of a cut half as fine, whole and with each one shingle left out."""
    keys, owners = [], []
    for back in bands.steps():
        band, use = bands.of(n, back)
        if not use.any():
            continue
        total = (bands.apart[band] + 2) // 2
        rows = np.repeat(use, n)
        h, doc = hashes[rows], np.repeat(np.arange(len(n)), n)[rows]
        seg, start = _subsets(h, doc, total[doc])
        size = np.diff(np.append(start, len(h)))
        value = mix(h, 3)
        whole = np.add.reduceat(value, start)
        # Every segment of every text has a key; those without shingles add nothing to it.
        texts_in = np.flatnonzero(use)
        all_owner = np.repeat(texts_in, total[texts_in])
        all_seg = np.arange(len(all_owner)) - np.repeat(np.cumsum(total[texts_in]) - total[texts_in], total[texts_in])
        sums = np.zeros(len(all_owner), np.uint64)
        slot = (np.cumsum(use * total) - use * total)[doc[start]] + seg[start].astype(np.int64)
        sums[slot] = whole
        place = mix(all_seg.astype(np.uint64) + (band[all_owner].astype(np.uint64) << np.uint64(40)), 5)
        keys += [mix(sums + place), mix(np.repeat(whole, size) - value + np.repeat(place[slot], size))]
        owners += [all_owner, doc]
    if not keys:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def _binary(hashes: np.ndarray, n: np.ndarray) -> pa.Array:
    offsets = np.append(0, 8 * np.cumsum(n)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(hashes.tobytes())])


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sets = column.to_pylist()
    return np.frombuffer(b"".join(sets), np.uint64), np.array([len(x) // 8 for x in sets], np.int64)


def _sketches(hashes: np.ndarray, n: np.ndarray) -> pa.Array:
    """1024 bits per set, each the parity of the shingles that fall on it."""
    bits = 64 * SKETCH_WORDS
    spots = np.repeat(np.arange(len(n)), n) * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(spots, minlength=len(n) * bits) & 1).astype(np.uint8)
    packed = np.packbits(odd.reshape(len(n), bits), axis=1)
    return _binary(packed.view(np.uint64).ravel(), np.full(len(n), SKETCH_WORDS))


def _first_seen(names: np.ndarray, seen: set) -> np.ndarray:
    """Rows whose set this task has not met yet; copies of a text look up its subsets once per task."""
    out = np.zeros(len(names), bool)
    for k, name in enumerate(names.tolist()):
        if name and name not in seen:
            seen.add(name)
            out[k] = True
    return out


def named_sets(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id, n, node`` per document: the size and the name of its shingle set."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n", T.LongType()),
                           T.StructField("node", T.LongType())])

    def run(batches):
        for batch in blocks(batches):
            hashes, n = shingle_sets(texts(batch.column("text")), shingle)
            yield _batch(id=batch.column("id"), n=n, node=set_names(hashes, n))

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def _text_keys(docs: DataFrame, text_col: str, shingle: int, bands: SizeBands) -> DataFrame:
    def run(batches):
        seen: set[int] = set()
        for batch in blocks(batches):
            hashes, n = shingle_sets(texts(batch.column("text")), shingle)
            names = set_names(hashes, n)
            new = _first_seen(names, seen)
            keys, owner, short = segment_keys(hashes[np.repeat(new, n)], np.where(new, n, 0), bands)
            alone = np.flatnonzero(short)
            yield _batch(key=np.concatenate([keys.view(np.int64), names[alone]]),
                         node=np.concatenate([names[owner], names[alone]]),
                         short=np.repeat([False, True], [len(keys), len(alone)]))

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "key bigint, node bigint, short boolean")


def _shared(keyed: DataFrame) -> DataFrame:
    """``key, node, pivot, short``: keys that several sets have, with the first of these; ``short`` rows all stay."""
    def run(batches):
        # A key's rows may go on in the next batch, so its first and its last set so far are put before that.
        before, sent = np.empty((2, 0), np.int64), False
        for batch in batches:
            if not len(batch):
                continue
            key, node = (np.append(old, batch.column(i).to_numpy()) for i, old in enumerate(before))
            short = np.append(np.zeros(before.shape[1], bool), batch.column(2).to_numpy(zero_copy_only=False))
            first = np.append(True, key[1:] != key[:-1])
            fresh = first | np.append(True, node[1:] != node[:-1])
            group = np.cumsum(first) - 1
            pivot = node[first][group]
            several = np.bincount(group, fresh)[group] > 1
            stay = fresh & several | short
            if sent:
                stay[:before.shape[1]] = False
            yield _batch(key=key[stay], node=node[stay], pivot=pivot[stay], short=short[stay])
            before, sent = np.array([[key[-1]] * 2, [pivot[-1], node[-1]]]), bool(several[-1])

    return keyed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(
        run, "key bigint, node bigint, pivot bigint, short boolean")


def _few(rows: DataFrame, count: int) -> DataFrame:
    return F.broadcast(rows) if count <= BROADCAST_IDS else rows


def _whole_sets(docs: DataFrame, text_col: str, shingle: int, nodes: DataFrame) -> DataFrame:
    """``node, n, sketch, hashes`` of the sets named in ``nodes``."""
    def run(batches):
        seen: set[int] = set()
        for batch in blocks(batches):
            hashes, n = shingle_sets(texts(batch.column("text")), shingle)
            names = set_names(hashes, n)
            new = _first_seen(names, seen)
            yield _batch(node=names[new], hashes=_binary(hashes[np.repeat(new, n)], n[new]))

    def sketched(batches):
        for whole in batches:
            for lo in range(0, len(whole), 1024):
                batch = whole.slice(lo, 1024)
                hashes, n = _sets(batch.column("hashes"))
                yield _batch(node=batch.column("node"), n=n, sketch=_sketches(hashes, n), hashes=batch.column("hashes"))

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "node bigint, hashes binary")
    return found.join(_few(nodes, nodes.count()), "node", "left_semi").dropDuplicates(["node"]).mapInArrow(
        sketched, "node bigint, n bigint, sketch binary, hashes binary").checkpoint()


def _beside(pairs: DataFrame) -> DataFrame:
    """``a, part, role, node``: each ``a`` (role 0) with its ``b`` (role 1), about ``PIVOT_SETS`` of them in a part.

    A set with many candidates thus takes many tasks.
    """
    parts = F.ceil(F.count(F.lit(1)) / PIVOT_SETS)
    sizes = pairs.groupBy(F.col("a").alias("_a")).agg(parts.alias("_parts"))
    dealt = pairs.join(sizes, F.col("a") == F.col("_a")).select(
        "a", "b", F.pmod(F.xxhash64("b"), "_parts").alias("part")).checkpoint()
    return dealt.select("a", "part", F.lit(1).alias("role"), F.col("b").alias("node")).unionByName(
        dealt.select("a", "part", F.lit(0).alias("role"), F.col("a").alias("node")).distinct())


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The ``a, b`` among ``pairs`` whose sets are similar, compared shingle by shingle."""
    members = _beside(pairs)
    rows = sets.select("node", "hashes").join(_few(members, members.count()), "node").select(
        "a", "part", "role", "node", "hashes")

    def run(batches):
        at, own = None, None
        for batch in batches:
            left, right = [], []
            a, part, role, node = (batch.column(i).to_pylist() for i in range(4))
            for k, value in enumerate(batch.column(4)):
                hashes = np.frombuffer(value.as_buffer(), np.uint64)
                if role[k] == 0:
                    at, own = (a[k], part[k]), hashes.copy()
                elif at == (a[k], part[k]):
                    both = np.searchsorted(own, hashes)
                    common = int((own[np.minimum(both, len(own) - 1)] == hashes).sum())
                    if 100 * common >= percent * (len(own) + len(hashes) - common):
                        left.append(a[k])
                        right.append(node[k])
            yield _batch(a=np.array(left, np.int64), b=np.array(right, np.int64))

    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "role").mapInArrow(
        run, "a bigint, b bigint").checkpoint()


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of unlinked sets under one key whose sketches allow them to be similar.

    ``members`` has ``key, part, role, node, component, n, sketch``. Sets of role 0 are
    held and compared with each other and with the others of their part, which pass by.
    """
    def run(batches):
        at, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            key, part, role, node, comp, n = (batch.column(i).to_numpy() for i in range(6))
            sketch = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1]) | (role[1:] != role[:-1])) + 1
            left, right = [], []
            for s, e in zip([0, *cuts], [*cuts, len(key)], strict=True):
                if (key[s], part[s]) != at:
                    at, held = (key[s], part[s]), []
                new = node[s:e], comp[s:e], n[s:e], sketch[s:e]
                for other in ([*held, None] if role[s] == 0 else held):
                    x = new if other is None else other
                    for lo in range(0, e - s, 256):
                        y = [c[lo:lo + 256] for c in new]
                        total = x[2][:, None] + y[2]
                        ok = (x[1][:, None] != y[1]) & (100 * np.minimum(x[2][:, None], y[2]) >= percent * np.maximum(x[2][:, None], y[2]))
                        i, j = np.nonzero(ok)
                        apart = np.bitwise_count(x[3][i] ^ y[3][j]).sum(axis=1, dtype=np.int64)
                        near = apart * (100 + percent) <= total[i, j] * (100 - percent)
                        p, q = x[0][i[near]], y[0][j[near]]
                        left.append(np.minimum(p, q))
                        right.append(np.maximum(p, q))
                if role[s] == 0:
                    held.append(tuple(c.copy() for c in new))
            yield _batch(a=np.concatenate([np.empty(0, np.int64), *left]), b=np.concatenate([np.empty(0, np.int64), *right]))

    return members.repartition("key", "part").sortWithinPartitions("key", "part", "role").mapInArrow(
        run, "a bigint, b bigint").distinct()


def _compare_unlinked(shared: DataFrame, links: DataFrame, sets: DataFrame, percent: int,
                      common: int | None) -> tuple[DataFrame, DataFrame]:
    """Further links among sets that share a key, and the keys left out for having over ``common`` unlinked sets.

    Under each key, the sets outside its largest linked group are held, in parts
    of ``HELD``, and all sets of the key pass by each part.
    """
    labels = connected_components(links)
    rows = shared.select("key", "node").join(labels, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")).checkpoint()
    groups = rows.groupBy("key", "component").agg(F.count(F.lit(1)).alias("c"))
    keys = groups.groupBy("key").agg((F.sum("c") - F.max("c")).alias("rest"), F.max_by("component", F.struct("c", "component")).alias("main"))
    keys = keys.where("rest > 0").checkpoint()
    used = keys if common is None else keys.where(F.col("rest") <= common)
    parts = F.ceil(F.col("rest") / HELD).cast("int")
    own = F.when(F.col("component") != F.col("main"), F.pmod(F.xxhash64("node"), parts).cast("int"))
    passing = rows.join(used, "key").withColumn("own", own).select(
        "key", "node", "component", "own", F.explode(F.sequence(F.lit(0), F.coalesce("own", parts - 1))).alias("part"))
    members = passing.join(sets.select("node", "n", "sketch"), "node").select(
        "key", "part", F.when(F.col("own") == F.col("part"), 0).otherwise(1).alias("role"), "node", "component", "n", "sketch")
    found = similar_pairs(_candidates(members, percent).checkpoint(), sets, percent)
    left_out = keys.where("false") if common is None else keys.where(F.col("rest") > common)
    return links.unionByName(found), rows.join(left_out.select("key"), "key", "left_semi").select("node").distinct()


def _deletion_keyed(sets: DataFrame, bands: SizeBands) -> DataFrame:
    def run(batches):
        for whole in batches:
            for lo in range(0, len(whole), 256):
                batch = whole.slice(lo, 256)
                hashes, n = _sets(batch.column("hashes"))
                keys, owner = deletion_keys(hashes, n, bands)
                yield _batch(key=keys.view(np.int64), node=batch.column("node").to_numpy()[owner],
                             short=np.zeros(len(keys), bool))

    return sets.select("node", "hashes").mapInArrow(run, "key bigint, node bigint, short boolean")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                      percent: int = PERCENT, common: int = COMMON) -> DataFrame:
    """``id, n_shingles, component_id``: documents linked, in steps, by sets with a Jaccard index of ``percent`` or more.

    A text with fewer than ``shingle`` words is one shingle. Null texts and texts
    without words have no shingle, are linked with nothing, and name themselves.
    Repeated rows keep their rows; a null id never names a group that has another.
    Shingles are compared as 64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    bands = SizeBands(percent)
    named = named_sets(docs, id_col, text_col, shingle).checkpoint()
    shared = _shared(_text_keys(docs, text_col, shingle, bands)).checkpoint()
    sets = _whole_sets(docs, text_col, shingle, shared.select("node").distinct().checkpoint())
    first = shared.where("NOT short AND node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b"))
    sketched = _beside(first.distinct().checkpoint()).join(sets.select("node", "n", "sketch"), "node").select(
        F.col("a").alias("key"), "part", "role", "node", F.col("node").alias("component"), "n", "sketch")
    links = similar_pairs(_candidates(sketched, percent).checkpoint(), sets, percent)
    links, crowded = _compare_unlinked(shared.where("NOT short"), links, sets, percent, common)
    again = shared.where("short").select("node").unionByName(crowded).distinct().checkpoint()
    if not again.isEmpty():
        keyed = _shared(_deletion_keyed(sets.join(again, "node", "left_semi"), bands)).checkpoint()
        links, _ = _compare_unlinked(keyed, links, sets, percent, None)
    labels = connected_components(links)
    grouped = named.join(labels, "node", "left").select(
        "id", "n", F.coalesce("component", "node").alias("group")).checkpoint()
    names = grouped.where("n > 0").groupBy("group").agg(F.min("id").alias("_first"))
    return grouped.join(names, "group", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("_first")).otherwise(F.col("id")).alias("component_id"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and group of similar documents of every document."""
    return similar_documents(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")
