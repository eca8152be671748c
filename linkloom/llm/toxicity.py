"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities.

A lexicon is learned first: word beginnings and whole words that are much
denser in toxic training texts than in clean ones, next to a short list of
common insults. Each text then becomes one row of rates: lexicon densities,
lexicon words close to "you", capitals, punctuation, letters replaced by
symbols. Gradient-boosted trees score the row and an isotonic fit on rows kept
apart turns the score into a probability.

Training reads at most about ``TRAIN_ROWS`` labelled texts, picked by a hash of
their id; scoring reads every text once and shuffles nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.textblocks import blocks, texts, utf8
from linkloom.llm.wordhash import SpanHasher, word_lines
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

TRAIN_ROWS = 20_000
LEXICON_SIZE = 2_000
THRESHOLD = 0.7
CALIBRATION_ROWS = 10  # of either label
FOLDS, HELD_FOLD = 3, 1

# Common insults and forms of "you", lower case, in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch bullshit clown coward crap creep cretin damn disgusting dumb dumbass filth fool freak fuck
fucking garbage hate idiot idiotic idiots imbecile jerk kill liar loser losers lunatic moron morons pathetic pig
psycho rat retard retarded scum shit slut stupid trash ugly vermin whore worthless wretch
arschloch blödmann dreck dumm dummkopf hässlich idioten scheiße schlampe schwein trottel wichser
abruti con connard connasse crétin débile imbécile merde ordure pourri pute salaud salope
basura cabrón estúpido estúpida gilipollas idiota imbécil mierda pendejo puta puto
""".split()
SECOND_PERSON = """
you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch tu toi te ton ta tes vous votre vos
tú ti tus usted ustedes vosotros
""".split()

_PREFIXES = (4, 6, 8)  # bytes
_STRONG = np.log(12.0)
_NEAR_WORDS = 5
_BYTE = np.arange(256)
_LETTER = np.isin(_BYTE | 0x20, np.arange(ord("a"), ord("z") + 1)) & (_BYTE < 128) | (_BYTE >= 128)
_UPPER = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
_MASK = np.isin(_BYTE, np.frombuffer(b"@$*#%&+!0123456789", np.uint8))
_SHOUT = np.isin(_BYTE, np.frombuffer(b"!?", np.uint8))
_SYMBOL = ~_LETTER & (_BYTE > 0x20) & ~np.isin(_BYTE, np.frombuffer(b".,;:'\"-()", np.uint8))


def fold_of(id_: Column, folds: int) -> Column:
    """A fixed fold of each id: the CRC-32 of its text form, modulo ``folds``."""
    return F.coalesce(F.crc32(id_.cast("string")), F.lit(0)) % folds


def sampled(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` of ``rows`` by a hash of the id, or all if there are fewer."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < int((1 << 40) * most / n))


def _word_hashes(words: list[str]) -> np.ndarray:
    line, starts, ends, _ = word_lines([" ".join(words).encode()])
    return SpanHasher(np.frombuffer(line, np.uint8)).spans(starts, ends)


def _starts_of_words(column: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all whole words and of their beginnings (0 where a word is no longer), and each text's first word."""
    line, starts, ends, first = word_lines(column)
    hasher = SpanHasher(np.frombuffer(line, np.uint8))
    found = [hasher.spans(starts, ends)]
    for n in _PREFIXES:
        h = hasher.spans(starts, np.minimum(starts + n, ends)) * np.uint64(2 * n + 1)
        found.append(np.where(ends - starts > n, h, np.uint64(0)))
    return found, first


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word forms that mark toxic texts, sorted, and the log of how much denser they are there."""
    def run(batches):
        for batch in blocks(batches):
            hashes, first = _starts_of_words(texts(batch.column("text")))
            toxic = batch.column("toxic").to_numpy()
            counts = np.diff(first)
            text = np.repeat(np.arange(len(counts)), counts)
            rows = []
            for h in hashes:
                order = np.lexsort((text, h))
                order = order[h[order] != 0]
                k, t = h[order], text[order]
                heads = np.flatnonzero(np.concatenate([[True], (k[1:] != k[:-1]) | (t[1:] != t[:-1])])[:len(k)])
                share = np.diff(np.append(heads, len(k))) / counts[t[heads]]
                rows.append((k[heads], toxic[t[heads]], share))
            h, y, share = (np.concatenate(c) for c in zip(*rows, strict=True))
            forms, at = np.unique(h, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(forms.view(np.int64)), *(
                pa.array(np.bincount(at, w, len(forms))) for w in (y, y * share, (1 - y) * share))],
                names=["form", "texts", "toxic", "clean"])

    total = sample.groupBy().agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    forms = sample.mapInArrow(run, "form bigint, texts double, toxic double, clean double").groupBy("form").agg(
        *(F.sum(c).alias(c) for c in ("texts", "toxic", "clean")))
    floor = 2e-5
    weight = F.log((F.col("toxic") / max(total["toxic"], 1) + floor) / (F.col("clean") / max(total["clean"], 1) + floor))
    kept = forms.where(F.col("texts") >= max(4, 0.01 * total["toxic"])).withColumn("weight", weight).where(
        F.col("weight") >= float(np.log(4.0))).orderBy(F.desc(F.col("weight") * F.sqrt("texts")), "form").limit(size)
    rows = {r["form"] % (1 << 64): r["weight"] for r in kept.select("form", "weight").collect()}
    for h in _word_hashes(INSULTS).tolist():
        rows[h] = max(rows.get(h, 0.0), float(np.log(20.0)))
    hashes = np.array(sorted(rows), np.uint64)
    return hashes, np.array([rows[h] for h in hashes.tolist()])


def text_features(column: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of rates per text; all zero for an empty one."""
    data, offsets = utf8(column)
    hashes, first = _starts_of_words(texts(column))
    weight = np.zeros(first[-1])
    for h in hashes:
        at = np.minimum(np.searchsorted(lexicon[0], h), len(lexicon[0]) - 1)
        weight = np.maximum(weight, np.where(lexicon[0][at] == h, lexicon[1][at], 0.0))
    insult, you = (np.isin(hashes[0], _word_hashes(x)) for x in (INSULTS, SECOND_PERSON))

    def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return sums[at[1:]] - sums[at[:-1]]

    strong = weight >= _STRONG
    spoken = np.concatenate([[0], np.cumsum(you)])
    place = np.arange(len(you))
    near = spoken[np.minimum(place + _NEAR_WORDS + 1, len(you))] > spoken[np.maximum(place - _NEAR_WORDS, 0)]
    words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    letter = _LETTER[data]
    hidden = _MASK[data[1:-1]] & letter[:-2] & letter[2:] if len(data) > 2 else np.zeros(0, bool)
    hidden = np.concatenate([[False], hidden, [False]])[:len(data)]
    count = per_text(strong, first)
    return np.stack([
        per_text(weight, first) / words, per_text(weight > 0, first) / words, count / words, np.minimum(count, 20),
        per_text(insult, first) / words, np.minimum(per_text(insult, first), 20), per_text(strong & near, first) / words,
        np.log1p(np.diff(first)), per_text(_UPPER[data], offsets) / size, per_text(_SYMBOL[data], offsets) / size,
        per_text(_SHOUT[data], offsets) / size, per_text(hidden, offsets) / words], axis=1)


def with_features(docs: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], keep_text: bool = False) -> DataFrame:
    """``docs`` with the vector ``features`` of each text, and without ``text`` unless ``keep_text``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    others = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    schema = T.StructType([*others, T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in blocks(batches):
            rows = text_features(batch.column("text"), shared.value)
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]),
                                              pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), values], names=schema.names)

    return docs.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", train_rows: int = TRAIN_ROWS, keep_text: bool = False,
                    others: tuple[str, ...] = ()) -> DataFrame:
    """``id, held_out, score, text, others`` for every document; the score is the probability of label 1.

    Rows of the held-out fold never take part in training, nor do null labels.
    Null and empty texts are scored by their (zero) features. With fewer than
    two kinds of label to learn from, every score is the mean label, or 0; with
    too few to calibrate on, it is the trees' own probability.
    ``text`` is null unless ``keep_text``; ``others`` holds the columns of that
    name, in one struct.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.struct(F.lit(0).alias("_"), *others).alias("others"))
    text = (F.col("text") if keep_text else F.lit(None).cast("string")).alias("text")
    known = labels.where(F.col(label_col).isNotNull() & (fold_of(F.col(id_col), FOLDS) != HELD_FOLD)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    # The sample's size is bounded by train_rows, which makes the broadcast safe.
    sample = rows.select("id", "text").join(F.broadcast(sampled(known, "id", train_rows)), "id").checkpoint()
    held = fold_of(F.col("id"), FOLDS) == HELD_FOLD
    kinds = sample.agg(F.avg("toxic"), F.countDistinct("toxic")).first()
    if kinds[1] < 2:
        return rows.select("id", held.alias("held_out"), F.lit(float(kinds[0] or 0.0)).alias("score"), text, "others")

    # A quarter of the rows is kept apart for the calibration, unless it would see too few of either kind.
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4))
    apart = [r["n"] for r in sample.where(part == 0).groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()]
    calibrated = len(apart) == 2 and min(apart) >= CALIBRATION_ROWS
    learned = part > 0 if calibrated else F.lit(True)
    lexicon = learn_lexicon(sample.where(learned).select("text", "toxic"))
    table = with_features(sample, lexicon).withColumn("part", part).coalesce(2).checkpoint()
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1,
                          minInstancesPerNode=5 if calibrated else 1).fit(table.where(learned))
    raw = lambda df: trees.transform(df).withColumn("raw", vector_to_array("probability")[1])
    scored = raw(with_features(rows, lexicon, keep_text)).select("id", "raw", text, "others")
    if not calibrated:
        return scored.select("id", held.alias("held_out"), F.col("raw").alias("score"), "text", "others")
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw(table.where("part = 0")).select("raw", "toxic"))
    scored = curve.transform(scored)
    # The curve is flat in places; the trees' own score keeps texts there in order.
    score = 0.9 * F.col("prediction") + 0.1 * F.col("raw")
    return scored.select("id", held.alias("held_out"), F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)).alias("score"),
                         "text", "others")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, learned from the labelled ones."""
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select(F.col("id").alias("doc_id"), "held_out", "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
