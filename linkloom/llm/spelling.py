"""Spelling variants of words: near words one letter apart, found in a trie of letter counts.

A word is filed by how often it has each letter, a few letters per trie level.
One inserted letter adds one to one count, a deleted one takes one away, a
replaced one does both or neither. So a search goes down all levels with one
surplus and one deficit to spend, and the words at the leaves that it reaches are
compared letter by letter.

The counts of the first level are the keys by which Spark deals the words to
tasks; a word visits the keys that its budget can reach, with what is left of it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.textblocks import blocks, texts
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

MIN_LETTERS = 7
MIN_COUNT = 2
TIMES_MORE = 10
DROP_ONE_IN = 31
# The most common letters of European languages count alone, the others share the counts after them.
LETTERS = "enitasorhdlucgm"
LEVELS = (4, 8, 8)  # counts per trie level
FLUSH_WORDS = 200_000

_COUNT_BITS = 7  # a larger count runs over into the next, which changes no sum and brings no word apart
_UNITS = [[1 << _COUNT_BITS * k for k in range(size)] for size in LEVELS]
_PLACES = [(level, unit) for level, units in enumerate(_UNITS) for unit in units]


def dropped_letter(run: bytes, seed: int) -> str:
    """``run``, in one of ``DROP_ONE_IN`` cases without one letter; the case depends on ``seed`` and the run."""
    h = zlib.crc32(run, seed)
    word = run.decode()
    if h % DROP_ONE_IN:
        return word
    k = h % len(word)
    return word[:k] + word[k + 1:]


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n`` over all texts: runs of Latin letters, some of which lose a letter by :func:`dropped_letter`.

    Null texts have no words; a null id reads as empty. Tasks add up before the shuffle.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in blocks(batches):
            for key, text in zip(batch.column("id").to_pylist(), texts(batch.column("text")), strict=True):
                seed = zlib.crc32(f"{'' if key is None else key}:".encode())
                for found, n in Counter(runs.findall(text.lower().decode())).items():
                    word = dropped_letter(found.encode(), seed)
                    if len(word) >= min_letters:
                        counts[word] += n
            if len(counts) > FLUSH_WORDS:
                yield batch_of(counts)
                counts = Counter()
        yield batch_of(counts)

    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def letter_counts(word: str) -> list[int]:
    """Letters of ``word`` per level, all counts of a level in one number."""
    out = [0] * len(LEVELS)
    for c in word:
        k = LETTERS.find(c)
        level, unit = _PLACES[k if k >= 0 else len(LETTERS) + ord(c) % (len(_PLACES) - len(LETTERS))]
        out[level] += unit
    return out


def _changes(units: list[int], surplus: int, deficit: int) -> list[tuple[int, int, int]]:
    """Changes to one level's counts that the budget allows, and what each leaves of it."""
    out = [(0, surplus, deficit)]
    if surplus:
        out += [(u, 0, deficit) for u in units]
    if deficit:
        out += [(-u, surplus, 0) for u in units]
    if surplus and deficit:
        out += [(u - v, 0, 0) for u in units for v in units if u != v]
    return out


_CHANGES = [{(more, less): _changes(units, more, less) for more in (0, 1) for less in (0, 1)} for units in _UNITS]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    k = 0
    while k < len(a) and a[k] == b[k]:
        k += 1
    return a[k + 1:] == b[k + 1:] and a != b if len(a) == len(b) else a[k:] == b[k + 1:]


class CountTrie:
    """Words below their letter counts of all levels but the first."""

    def __init__(self):
        self.root: dict = {}

    def add(self, counts: list[int], word: str, n: int) -> None:
        node = self.root
        for c in counts[1:-1]:
            node = node.setdefault(c, {})
        node.setdefault(counts[-1], []).append((word, n))

    def near(self, counts: list[int], word: str, surplus: int, deficit: int) -> list[tuple[str, int]]:
        """Words one edit away whose counts exceed and fall short of ``counts`` by no more than the budget."""
        found = []
        half = (len(word) - 1) // 2
        head, tail = word[:half], word[len(word) - half:]  # one edit leaves one of them as it is
        open_ = [(self.root, 1, surplus, deficit)]
        while open_:
            node, level, more, less = open_.pop()
            if level == len(LEVELS):
                found += [x for x in node if (x[0].startswith(head) or x[0].endswith(tail)) and one_edit_apart(word, x[0])]
                continue
            c = counts[level]
            open_ += [(node[c + by], level + 1, a, b) for by, a, b in _CHANGES[level][more, less] if c + by in node]
        return found


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n`` for each two of ``words`` (``word, n``, each word once) that are one edit apart."""
    # Of two opposite changes one is enough: either word may visit the other.
    visits = [x for x in _CHANGES[0][1, 1] if x[0] > 0]

    def dealt(batches):
        for batch in batches:
            rows = []
            for word, n in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                key = letter_counts(word)[0]
                rows.append((key, 0, 1, 1, word, n))
                rows += [(key + by, 1, more, less, word, n) for by, more, less in visits]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[i], t) for i, t in enumerate([pa.int64(), *[pa.int32()] * 3, pa.string(), pa.int64()])],
                names=["key", "visits", "more", "less", "word", "n"])

    def search(batches):
        key, trie = None, CountTrie()
        for batch in batches:
            out = []
            for k, visits, more, less, word, n in zip(*(batch.column(i).to_pylist() for i in range(6)), strict=True):
                if k != key:
                    key, trie = k, CountTrie()
                counts = letter_counts(word)
                out += [(word, n, *x) for x in trie.near(counts, word, more, less)]
                if not visits:
                    trie.add(counts, word, n)
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[i], t) for i, t in enumerate([pa.string(), pa.int64()] * 2)], names=["a", "a_n", "b", "b_n"])

    placed = words.select("word", "n").mapInArrow(
        dealt, "key bigint, visits int, more int, less int, word string, n bigint")
    return placed.repartition("key").sortWithinPartitions("key", "visits").mapInArrow(
        search, "a string, a_n bigint, b string, b_n bigint")


def spelling_forms(words: DataFrame, times: int = TIMES_MORE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of ``words`` (``word, n``, each word once).

    The form of a word is the most frequent word one edit away (ties: the first
    in code-point order) if it occurs at least ``times`` as often, else null; the
    root is the last word that forms lead to. Counts grow ``times``-fold with
    each step, so chains are short, and following them doubles every round.
    """
    checkpoint_root(words.sparkSession)
    words = words.checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    enough = -F.col("best.less") >= times * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")).checkpoint()
    ahead = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ahead.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        moved = ahead.join(onward, F.col("root") == F.col("_word"), "left").select(
            "word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")).checkpoint()
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(ahead, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(word_counts(read_table(spark, data_dir, "documents")).where(F.col("n") >= MIN_COUNT))
