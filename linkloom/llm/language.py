"""Language of a text from the pieces of a fixed vocabulary, summed over all segmentations.

Each language has its own probability for every piece of a public subword
vocabulary. How likely a word is in a language is the sum over all ways to cut
it into pieces, which a forward pass over its characters gives. Pieces never
reach across a word's start, so a text is as likely as its words together, and
a task scores each distinct word once.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.textblocks import blocks
from linkloom.llm.toxicity import fold_of
from linkloom.sources.tables import read_table

TRAIN_ROWS = 20_000
FOLDS, HELD_FOLD = 5, 0
UNKNOWN = "und"
CACHED_WORDS = 400_000
_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"  # how the vocabulary writes a word's start
_RESCALE = 16  # characters after which the forward pass starts again from one
_SMOOTH = 0.2


def vocabulary_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class LanguageModel:
    """Piece probabilities per language and the forward pass over words."""

    def __init__(self, languages: list[str], pieces: dict[str, int], probabilities: np.ndarray):
        self.languages, self.pieces = languages, pieces
        self.reach = max(map(len, pieces), default=1)
        # Two more rows: no such piece, and a character that no piece has.
        rare = np.full((1, len(languages)), 1e-8)
        self.p = np.concatenate([probabilities, np.zeros((1, len(languages))), rare])
        self.seen: dict[str, int] = {}
        self.logs = np.zeros((0, len(languages)))

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        by_size: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_size.setdefault(len(w), []).append(i)
        none, rare, get = len(self.p) - 2, len(self.p) - 1, self.pieces.get
        for size, rows in by_size.items():
            marked = [_START + words[i] for i in rows]
            logs = np.zeros((len(rows), len(self.languages)))
            window = [np.ones_like(logs)]  # totals up to each of the last few characters
            for end in range(1, size + 2):
                new = 0.0
                for back in range(len(window), 0, -1):
                    missing = rare if back == 1 else none
                    ids = [get(w[end - back:end], missing) for w in marked]
                    if back == 1 or ids.count(none) < len(ids):
                        new = new + window[-back] * self.p[ids]
                window = [*window, new][-self.reach:]
                if end % _RESCALE == 0:  # else long words come out as zero
                    logs += np.log(new)
                    window = [total / new for total in window]
            out[rows] = logs + np.log(window[-1])
        return out

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of a text's words together."""
        new = [w for w in set(words) if w not in self.seen]
        if new:
            if len(self.seen) + len(new) > CACHED_WORDS:
                self.seen, self.logs = {}, self.logs[:0]
                new = list(set(words))
            self._add(new)
        return self.logs[[self.seen[w] for w in words]].sum(axis=0)

    def prepare(self, words: set[str]) -> None:
        """Score new words of many texts together, which the forward pass is fast at."""
        new = [w for w in words if w not in self.seen]
        if len(self.seen) + len(new) > CACHED_WORDS:
            self.seen, self.logs = {}, self.logs[:0]
            new = list(words)
        self._add(new)

    def _add(self, new: list[str]) -> None:
        self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new)), strict=True))
        self.logs = np.concatenate([self.logs, self.forward(new)])


def letter_words(text: str | None) -> list[str]:
    """The text's words without case, digits and signs."""
    return _LETTERS.findall(text.lower()) if text else []


def learn_languages(rows: DataFrame, model_file: str) -> LanguageModel:
    """Piece probabilities from ``lang, text`` rows, as the vocabulary's own tokenizer cuts their words."""
    with open(model_file, "rb") as f:
        model = f.read()
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in blocks(batches):
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(letter_words(text))
            out = []
            for lang, counts in words.items():
                pieces = Counter()
                for cut, n in zip(tokenizer.encode(list(counts), num_threads=1), counts.values(), strict=True):
                    for piece in cut:
                        pieces[piece] += n
                out += [(lang, piece, n) for piece, n in pieces.items()]
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(
                columns, (pa.string(), pa.int32(), pa.int64()), strict=True)], names=["lang", "piece", "n"])

    # At most one row per language and piece of the vocabulary.
    counted = rows.select("lang", "text").mapInArrow(run, "lang string, piece int, n bigint").groupBy(
        "lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["lang"] for r in counted})
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    used = sorted({r["piece"] for r in counted if not tokenizer.is_byte(r["piece"]) and not tokenizer.is_unknown(r["piece"])})
    row, column = {p: i for i, p in enumerate(used)}, {x: i for i, x in enumerate(languages)}
    n = np.full((len(used), len(languages)), _SMOOTH)
    for r in counted:
        if r["piece"] in row:
            n[row[r["piece"]], column[r["lang"]]] += r["n"]
    return LanguageModel(languages, {tokenizer.id_to_piece(p): i for p, i in row.items()}, n / n.sum(axis=0))


def sampled_by_language(rows: DataFrame, id_col: str, lang_col: str, most: int) -> DataFrame:
    """About ``most`` of ``rows`` by a hash of the id, shared out so that small languages keep all their rows.

    What a language does not need of its equal share goes to the larger ones.
    """
    sizes = sorted((r["count"], r[lang_col]) for r in rows.groupBy(lang_col).count().collect())
    if sum(n for n, _ in sizes) <= most:
        return rows
    left, limits = float(most), []
    for k, (n, lang) in enumerate(sizes):
        share = min(n, left / (len(sizes) - k))
        left -= share
        limits.append((lang, int((1 << 40) * share / n)))
    # One row per language, which makes the broadcast safe.
    limits = rows.sparkSession.createDataFrame(limits, "_lang string, _limit bigint")
    return rows.join(F.broadcast(limits), F.col(lang_col) == F.col("_lang")).where(
        F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < F.col("_limit")).select(rows.columns)


def detect_languages(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``id, held_out, lang_pred, score`` for every document.

    The model learns from at most about ``train_rows`` documents with a known
    language, picked by a hash of the id, none from the held-out fold. Each
    language has an equal share of them, or all its documents if they are fewer,
    so a rare one is learned however many documents there are. ``score`` is the
    probability of the prediction among the languages learned. A null text or
    one without a letter is ``und`` with score 0, and so is every text
    if there was nothing to learn from.
    """
    text = F.col(text_col).cast("string").alias("text")
    known = docs.where(F.col(lang_col).isNotNull() & (fold_of(F.col(id_col), FOLDS) != HELD_FOLD))
    known = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text)
    model = learn_languages(sampled_by_language(known, "id", "lang", train_rows), model_file or vocabulary_file())
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.p[:-2]))
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches):
        own = LanguageModel(*shared.value)
        for batch in blocks(batches):
            column = batch.column("text").to_pylist()
            words = [letter_words(x) for x in column]
            if own.languages:
                own.prepare(set().union(*words))
            found = []
            for x, w in zip(column, words, strict=True):
                if not w or not own.languages or not any(map(str.isalpha, x)):
                    found.append((UNKNOWN, 0.0))
                    continue
                logs = own.score(w)
                best = int(logs.argmax())
                found.append((own.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64())], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), (fold_of(F.col(id_col), FOLDS) == HELD_FOLD).alias("held_out"),
                       text).mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return detect_languages(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
