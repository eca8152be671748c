"""Remove long byte strings that occur more than once in a corpus, with a run-length index.

A string of ``length`` bytes holds many short grams; the gram with the
smallest hash, its anchor, is the same wherever the string occurs. Strings are
therefore compared only under a common anchor:

1. Every document's windows of ``length`` bytes are cut into spans of
   neighbours with the same anchor. Only a few numbers per span leave the task.
2. Spans with equal content are counted once; anchors seen once are done.
3. The text of the others, one copy per content, goes to the task that owns the
   anchor. There the spans of many anchors, lined up at them, form a positional
   Burrows-Wheeler transform. A column is kept as runs of equal bytes, and how
   far a row matches its neighbour is worked out at run ends only: inside a run
   it carries over. Reading the columns in turn gives each row's matching
   statistics, and a match of ``length`` bytes marks a window.
4. The marks go back to all copies, and the marked bytes are cut out.

An anchor with more than ``GROUP_ROWS`` different spans, as the edge of a very
common passage has, would be one large group. Its spans are cut into stretches of
windows instead, which a distributed count compares by the bytes that all windows of
a stretch share. Only stretches that agree there and differ elsewhere are cut
again, down to single windows. So no task holds the group, and a span gives a few
rows instead of one per window.

Passages can also be measured in words. Each word then enters the index as a
code of ``CODE_BYTES`` bytes, so that a number of words is a number of bytes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.textblocks import SMALL_BLOCK_BYTES, blocks, texts, utf8
from linkloom.llm.wordhash import SpanHasher
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

LENGTH = 400
GRAM = 32
GROUP_ROWS = 2048
BATCH_ROWS = 4096
CODE_BYTES = 4
_PLACE_BITS = 31  # Arrow texts are shorter than 2 GB
_ABSENT = 256

_BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))

CONTENT = ["anchor", "content", "before", "windows"]
_CONTENT_FIELDS = "anchor bigint, content bigint, before int, windows int"


def _anchor_order(grams: np.ndarray) -> np.ndarray:
    h = grams * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def anchored_spans(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Spans of windows with a common anchor: ``text, start, before, windows, anchor, content``.

    ``start`` is the first window's place in its text and ``before`` the number
    of bytes from there to the anchor.
    """
    n = len(data) - length + 1
    if n <= 0:
        return dict.fromkeys(("text", "start", "before", "windows", "anchor", "content"), np.empty(0, np.int64))
    hasher = SpanHasher(data)
    at = np.arange(len(data) - gram + 1)
    grams = hasher.spans(at, at + gram)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    ranked = (_anchor_order(grams) & ~low) | at.astype(np.uint64)
    # Sliding minimum: the best up to each block border and the best after it.
    width = length - gram + 1
    padded = np.full(-(-len(ranked) // width) * width + width, np.uint64((1 << 64) - 1))
    padded[:len(ranked)] = ranked
    cells = padded.reshape(-1, width)
    after = np.minimum.accumulate(cells, axis=1).ravel()
    until = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(until[:n], after[width - 1:width - 1 + n]) & low).astype(np.int64)

    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    first = offsets[:-1][text]
    start = first + np.arange(len(text)) - (np.cumsum(np.maximum(sizes - length + 1, 0))
                                            - np.maximum(sizes - length + 1, 0))[text]
    anchor = place[start]
    heads = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])) \
        if len(text) else np.empty(0, np.int64)
    count = np.diff(np.append(heads, len(text)))
    begin = start[heads]
    return {"text": text[heads], "start": begin - first[heads], "before": anchor[heads] - begin, "windows": count,
            "anchor": grams[anchor[heads]].view(np.int64),
            "content": hasher.spans(begin, begin + count + length - 1).view(np.int64)}


def repeated_windows(group: np.ndarray, before: np.ndarray, spans: list[bytes], length: int) -> list[np.ndarray]:
    """For each span, the windows that another span of its group holds too.

    Rows are the spans, lined up at their anchors, in order of ``group``. After
    column ``k`` they stand, inside each group, in the order of their bytes read
    backwards from ``k``, so the longest match ending there is with a neighbour.
    ``since`` is the column where the match with the row above begins.
    """
    rows = len(spans)
    shift = before.max() - before
    sizes = np.array([len(s) for s in spans])
    table = np.full((rows, int((shift + sizes).max())), _ABSENT, np.int16)
    for i, s in enumerate(spans):
        table[i, shift[i]:shift[i] + len(s)] = np.frombuffer(s, np.uint8)
    table = np.ascontiguousarray(table.T)
    order, since = np.arange(rows), np.zeros(rows, np.int64)
    marked = np.zeros(table.shape, bool)
    for k, column in enumerate(table):
        symbols = group[order] * (_ABSENT + 1) + column[order]
        heads = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        runs = symbols[heads]
        sizes = np.diff(np.append(heads, rows))
        sort = np.argsort(runs, kind="stable")
        # The next order moves whole runs; only at their heads does the row above change.
        starts, lengths, sorted_runs = heads[sort], sizes[sort], runs[sort]
        new = np.cumsum(lengths) - lengths
        moved = np.repeat(starts - new, lengths) + np.arange(rows)
        following = since[moved]
        joined = np.flatnonzero(np.concatenate([[False], sorted_runs[1:] == sorted_runs[:-1]]))
        following[new] = k + 1
        if len(joined):
            above = starts[joined - 1] + lengths[joined - 1] - 1  # the last row of the run that now comes before
            cuts = np.stack([above + 1, starts[joined] + 1], axis=1).ravel()
            following[new[joined]] = np.maximum.reduceat(np.append(since, 0), cuts)[::2]
        order, since = order[moved], following
        since[column[order] == _ABSENT] = k + 1
        if k + 1 >= length:
            close = since <= k + 1 - length
            marked[k, order[close | np.append(close[1:], False)]] = True
    last = shift + length - 1  # the column where a row's first window ends
    return [np.flatnonzero(marked[last[i]:, i]) for i in range(rows)]


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word between blanks, for texts that lie one after another in ``data``."""
    inside = np.concatenate([[False], ~_BLANK[data], [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    return np.flatnonzero(inside[1:] & (border | ~inside[:-1])), np.flatnonzero(inside[:-1] & (border | ~inside[1:]))


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words of a string column, one after another as bytes, and the offset of each text's in them."""
    data, offsets = utf8(column)
    starts, ends = word_places(data, offsets)
    hashes = _anchor_order(SpanHasher(data).spans(starts, ends)) >> np.uint64(64 - 8 * CODE_BYTES)
    return hashes.astype(f"<u{CODE_BYTES}").view(np.uint8), np.searchsorted(starts, offsets) * CODE_BYTES


def _word_ranges(text: bytes, ranges: list[dict], words: int) -> list[dict]:
    """Stretches of a text's codes as stretches of its bytes, without those that hold fewer than ``words`` whole codes."""
    starts, ends = word_places(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    whole = [(-(-r["first"] // CODE_BYTES), r["end"] // CODE_BYTES) for r in ranges]
    return [{"first": int(starts[a]), "end": int(ends[b - 1])} for a, b in whole if b - a >= words]


def _ranges(places: np.ndarray) -> list[dict]:
    """Consecutive places as ``first, last``."""
    if not len(places):
        return []
    breaks = np.flatnonzero(np.diff(places) > 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(
        places[np.concatenate([[0], breaks + 1])], places[np.append(breaks, len(places) - 1)], strict=True)]


_RANGES = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _index(length: int):
    """Mark the repeated windows of spans that arrive sorted by anchor."""
    def answer(rows: list[tuple]) -> pa.RecordBatch:
        anchors = np.array([r[0] for r in rows], np.int64)
        group = np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]]))
        found = repeated_windows(group, np.array([r[2] for r in rows]), [r[5] for r in rows], length)
        ranges = [[{"first": 0, "last": r[3] - 1}] if r[4] > 1 else _ranges(f)
                  for r, f in zip(rows, found, strict=True)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)] + [pa.array(ranges, _RANGES)],
            names=[*CONTENT, "ranges"])

    def run(batches):
        rows = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(rows) >= BATCH_ROWS and row[0] != rows[-1][0]:
                    yield answer(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield answer(rows)
    return run


def _stretches(length: int, width: int):
    """Cut spans into stretches of windows whose distance to the anchor is the same multiple of ``width``.

    ``core`` is the hash of the bytes that all windows of such a stretch share, whether
    the span holds all of them or not. So equal windows always meet under one core.
    """
    def run(batches):
        for batch in blocks(batches, "part"):
            parts = batch.column("part").to_pylist()
            before, first, windows = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                                      for c in ("before", "first", "count"))
            far = before - first  # from the first window to the anchor; the next windows are nearer
            near = far - windows + 1
            pieces = far // width - near // width + 1
            row = np.repeat(np.arange(len(parts)), pieces)
            stretch = (far // width)[row] - (np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row])
            top = np.minimum(far[row], (stretch + 1) * width - 1)
            count = top - np.maximum(near[row], stretch * width) + 1
            skipped = far[row] - top
            offsets = np.cumsum([0, *map(len, parts)])
            hasher = SpanHasher(np.frombuffer(b"".join(parts), np.uint8))
            start = offsets[row] + skipped
            anchor = offsets[row] + far[row]
            core = hasher.spans(anchor - stretch * width, anchor - (stretch + 1) * width + 1 + length)
            whole = hasher.spans(start, start + count + length - 1)
            cut = [parts[r][a:a + n + length - 1] for r, a, n in zip(row.tolist(), skipped.tolist(), count.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in (*CONTENT, "copies")),
                 pa.array((first[row] + skipped).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(cut, pa.binary()),
                 pa.array(stretch), pa.array(core.view(np.int64)), pa.array(top), pa.array(whole.view(np.int64))],
                names=[*CONTENT, "copies", "first", "count", "part", "stretch", "core", "top", "whole"])
    return run


def _crowded_windows(spans: DataFrame, length: int, folder: str) -> DataFrame:
    """``CONTENT, ranges``: the repeated windows of spans whose anchor has too many others for one task."""
    schema = (f"{_CONTENT_FIELDS}, copies bigint, first int, count int, part binary, stretch bigint, core bigint, "
              "top bigint, whole bigint")
    left = spans.select(*CONTENT, "copies", F.lit(0).alias("first"), F.col("windows").alias("count"), "part")
    found = []
    width = 1
    while 16 * width <= length:
        width *= 4
    while width:
        cut = _kept(left.mapInArrow(_stretches(length, width), schema), f"{folder}/stretches-{width}")
        content = F.struct("top", "whole")
        shared = cut.groupBy("anchor", "stretch", "core").agg(
            F.sum("copies").alias("n"), (F.min(content) == F.max(content)).alias("alike")).where("n > 1").drop("n")
        met = cut.join(shared, ["anchor", "stretch", "core"])
        found.append(met.where("alike").select(*CONTENT, F.struct(
            "first", (F.col("first") + F.col("count") - 1).alias("last")).alias("range")))
        left = met.where("NOT alike").select(left.columns)
        width //= 4
    return reduce(DataFrame.unionByName, found).groupBy(*CONTENT).agg(F.collect_list("range").alias("ranges"))


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` as a table at ``path``; being compressed by column, it takes far less room than a checkpoint."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM,
                   read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]] = utf8) -> DataFrame:
    """``doc, ranges``: the stretches of each document's bytes that occur elsewhere too.

    ``docs`` has ``doc`` (any key that equal rows share) and ``text``. ``read`` gives the
    bytes that stand for a column of texts, and the offset of each text in them. It runs
    where the bytes are used: a step of its own would need a second Python process in every task.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/linkloom-passages/{uuid.uuid4().hex}"
    doc_type = docs.schema["doc"].dataType
    span_schema = T.StructType([
        T.StructField("doc", doc_type), T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()),
        T.StructField("before", T.IntegerType()), T.StructField("windows", T.IntegerType()),
        T.StructField("start", T.IntegerType())])

    def cut(batches):
        for batch in blocks(batches, limit=SMALL_BLOCK_BYTES):
            data, offsets = read(batch.column("text"))
            s = anchored_spans(data, offsets, length, gram)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(s["text"])), pa.array(s["anchor"]), pa.array(s["content"]),
                 *(pa.array(s[c].astype(np.int32)) for c in ("before", "windows", "start"))], names=span_schema.names)

    spans = _kept(docs.select("doc", "text").mapInArrow(cut, span_schema), f"{folder}/spans")
    again = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1").select(
        "anchor").checkpoint()  # stored, so that Spark can split a common anchor's rows in the join
    repeated = _kept(spans.join(again, "anchor"), f"{folder}/repeated")
    contents = repeated.groupBy(*CONTENT).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start")).alias("at"))
    crowds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > GROUP_ROWS)
    wanted = contents.join(crowds, "anchor", "left").select(
        *CONTENT, "copies", "at.doc", "at.start", F.col("kinds").isNotNull().alias("crowded"))
    lists = wanted.groupBy("doc").agg(F.collect_list(F.struct(*CONTENT, "copies", "start", "crowded")).alias("spans"))

    def fetch(batches):
        for batch in blocks(batches):
            rows, kinds = [], (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.binary())
            data, offsets = read(batch.column("text"))
            for first, spans_ in zip(offsets[:-1].tolist(), batch.column("spans").to_pylist(), strict=True):
                rows += [(*(s[c] for c in (*CONTENT, "copies", "crowded")),
                          data[first + s["start"]:first + s["start"] + s["windows"] + length - 1].tobytes()) for s in spans_]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=[*CONTENT, "copies", "crowded", "part"])

    fetched = _kept(docs.join(lists, "doc").select("text", "spans").mapInArrow(
        fetch, f"{_CONTENT_FIELDS}, copies bigint, crowded boolean, part binary"), f"{folder}/fetched")
    ranges = "ranges array<struct<first: int, last: int>>"
    marks = fetched.where("NOT crowded").drop("crowded").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_index(length), f"{_CONTENT_FIELDS}, {ranges}")
    crowded = fetched.where("crowded")
    if not crowded.isEmpty():
        marks = marks.unionByName(_crowded_windows(crowded, length, folder))
    marks = marks.where(F.size("ranges") > 0).checkpoint()
    return repeated.join(marks, CONTENT).groupBy("doc").agg(F.flatten(F.collect_list(F.transform(
        "ranges", lambda r: F.struct((F.col("start") + r["first"]).alias("first"),
                                     (F.col("start") + r["last"] + length).alias("end"))))).alias("ranges"))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                keep_text: bool = True, others: tuple[str, ...] = (), words: int | None = None) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept_sha256, kept, others``, one row per document.

    Every byte covered by a ``length``-byte string that also starts somewhere
    else, in the same document or another, is removed; all occurrences go.
    ``kept`` is what remains as text (null unless ``keep_text``); a character
    that a cut goes through is dropped from it, while the digest is of the exact
    bytes. Null texts read as empty and shorter ones are kept whole. Repeated
    rows repeat each other, null ids are ids like any other. ``others`` holds
    the columns of that name, in one struct.

    With ``words``, passages of so many words between blanks are removed in
    place of ``length`` bytes; which blanks stand between them does not matter.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.struct(F.lit(0).alias("_"), *others).alias("others")).withColumn(
        "doc", F.struct("id", F.xxhash64("text").alias("hash")))
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
        T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.StringType()),
        keyed.schema["others"]])

    def cut(batches):
        for batch in blocks(batches):
            out = []
            for text, ranges in zip(texts(batch.column("text")), batch.column("ranges").to_pylist(), strict=True):
                if words and ranges:
                    ranges = _word_ranges(text, ranges, words)
                parts, at, removed, n = [], 0, 0, 0
                end = -1
                for r in sorted(ranges or (), key=lambda r: r["first"]):
                    if r["first"] > end:
                        parts.append(text[at:r["first"]])
                        n += 1
                        removed -= r["first"]
                    else:
                        removed -= end
                    end = at = max(end, r["end"])
                    removed += end
                parts.append(text[at:])
                kept = b"".join(parts)
                out.append((len(text), removed, n, hashlib.sha256(kept).hexdigest(),
                            kept.decode(errors="ignore") if keep_text else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(
                pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)), batch.column("others")],
                names=schema.names)

    found = repeated_bytes(keyed, words * CODE_BYTES, read=word_codes) if words else repeated_bytes(keyed, length)
    return keyed.join(found, "doc", "left").select("id", "text", "ranges", "others").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left once all long repeated byte strings are removed."""
    return cut_repeats(read_table(spark, data_dir, "documents"), keep_text=False).drop(
        "kept", "others").withColumnRenamed("id", "doc_id")
