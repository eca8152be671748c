"""Similar documents, spelling variants and resampling against plain-Python versions, on rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import resampling, setjoin, spelling

COLUMNS = "doc_id bigint, text string, id string, node string, key int, word string, n int"


def table(spark, docs):
    """Documents with further columns named like ones that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1, "z", 2) for i, t in docs], COLUMNS)


def prose(rng, n, letters="abcdefgé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 5))) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {" ".join(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def copies():
    """Edited copies in groups of two to thirty, a passage that many texts share, and odd rows."""
    rng = random.Random(1)
    found = [prose(rng, rng.randint(0, 80)) for _ in range(40)]
    for size in (8, 9, 12, 30, 60, 100, 300):
        base = prose(rng, size).split()
        for _ in range(rng.choice([2, 5, 30])):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(size)] = prose(rng, 1)
            found.append(" ".join(words[:size * 9 // 10] if rng.random() < .3 else words))
    passage = prose(rng, 25)
    found += [f"{passage} {prose(rng, rng.randint(5, 14))}" for _ in range(60)]
    found += [None, "", " \t\n", "one", "ONE", "two words", "tick " * 3000, found[50], found[50]]
    return list(enumerate(found))


@pytest.mark.parametrize("common", [setjoin.COMMON, 2])
def test_groups_of_similar_documents(spark, copies, common):
    sets = [shingles(t) for _, t in copies]
    top = list(range(len(copies)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if x == old else x for x in top]
    want = [(i, len(sets[i]), top[i]) for i in range(len(copies))]
    assert sorted(map(tuple, setjoin.similar_documents(table(spark, copies), common=common).collect())) == want


def test_similar_documents_of_odd_tables(spark):
    assert setjoin.similar_documents(table(spark, [])).collect() == []
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, None), (2, "")]
    got = sorted(map(tuple, setjoin.similar_documents(table(spark, rows)).collect()), key=str)
    assert got == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None), (2, 0, 2)], key=str)


def test_sketches_never_hide_a_pair():
    rng = np.random.default_rng(3)
    a = np.unique(rng.integers(0, 1 << 63, 500, dtype=np.uint64))
    b = np.unique(np.concatenate([a[40:], rng.integers(0, 1 << 63, 30, dtype=np.uint64)]))
    both = setjoin._sketches(np.concatenate([a, b]), np.array([len(a), len(b)])).to_pylist()
    x, y = (int.from_bytes(v, "little") for v in both)
    assert (x ^ y).bit_count() <= len(np.setxor1d(a, b))


def plain_words(docs, least=7):
    counts = Counter()
    for i, text in docs:
        for found in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found = "".join(c.lower() if c < "\x80" else c for c in found)
            h = zlib.crc32(f"{'' if i is None else i}:{found}".encode())
            k = h % len(found)
            counts[found if h % 31 else found[:k] + found[k + 1:]] += 1
    return Counter({w: n for w, n in counts.items() if len(w) >= least})


def near(a, b):
    short, long = sorted([a, b], key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcdÉéX") for _ in range(rng.randint(7, 9))) for _ in range(40)]
    docs = [(k, " ".join(rng.choices(base, [3 ** (j % 8) for j in range(40)], k=200))) for k in range(60)]
    docs += [(None, "abcdefgh, abcdefgh"), (3, None), (4, ""), (5, "É" * 5000), (5, "É" * 5000), (6, "short")]
    counted = spelling.word_counts(table(spark, docs))
    words = plain_words(docs)
    assert {r["word"]: r["n"] for r in counted.collect()} == words
    want, forms = {}, {}
    for a, n in words.items():
        close = [b for b in words if abs(len(a) - len(b)) < 2 and a != b and near(a, b)]
        best = min(close, key=lambda b: (-words[b], b), default=None)
        forms[a] = best if best and words[best] >= 10 * n else None
        want[a] = (forms[a], n, len(close), words[forms[a]] if forms[a] else None)
    assert len([f for f in forms.values() if f]) > 20
    for r in spelling.spelling_forms(counted).collect():
        last = r["word"]
        while forms[last]:
            last = forms[last]
        assert (r["root"], r["form"], r["n"], r["n_near"], r["form_n"]) == (last, *want.pop(r["word"]))
    assert not want
    assert spelling.spelling_forms(spelling.word_counts(table(spark, []))).collect() == []


def test_chains_of_forms_lead_to_their_last_word(spark):
    rows = [("aaaaaaa", 1), ("aaaaaab", 10), ("aaaaabb", 100), ("aaaabbb", 1000), ("aaabbbb", 10_000), ("zzzzzzz", 5)]
    got = {r["word"]: r["root"] for r in spelling.spelling_forms(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert got == {w: "zzzzzzz" if w[0] == "z" else "aaabbbb" for w, _ in rows}


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def test_resampling(spark):
    rng = random.Random(6)
    docs = [(k, prose(rng, rng.randint(0, 60), "abcé" if k % 3 else "xyz")) for k in range(200)]
    docs += [(500, None), (501, "--"), (502, "Word, word! " * 4000), (7, docs[8][1]), (7, docs[8][1]), (503, "q" * 70_000)]
    target = [prose(rng, 40, "xyz") for _ in range(20)] + [None]
    corpus, wanted = ([zlib.crc32(g.encode()) % 500 for t in ts for g in grams(t)[1]] for ts in ([t for _, t in docs], target))
    s, t = Counter(corpus), Counter(wanted)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (len(corpus) + 500) / ((s[b] + 1) * (len(wanted) + 500)))) for b in range(500)]
    rows = []
    for i, text in docs:
        words, found = grams(text)
        weight = sum(gain[zlib.crc32(g.encode()) % 500] for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[:len(able) * 25 // 100]):
        row[4] = k + 1
    got = resampling.resampled(table(spark, docs), spark.createDataFrame([(x,) for x in target], "text string"), buckets=500)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(tuple(r[:5])) for r in rows)
    none = resampling.resampled(table(spark, []), table(spark, []))
    assert none.collect() == []


def test_table_keeps_spans_apart_by_their_bytes(monkeypatch):
    """With one hash for all spans, only their bytes tell them apart."""
    monkeypatch.setattr(resampling, "xxh64", lambda line, start, end: np.full(len(start), 5, np.uint64))
    line = b"aa bb aa abcdefghij abcdefghik aa"
    cuts = [(0, 2), (3, 5), (6, 8), (9, 19), (20, 30), (31, 33)]
    found = resampling.NgramTable(line, *np.array(cuts).T, 100)
    assert found.slots.tolist() == [found.slots[k] for k in (0, 1, 0, 3, 4, 0)] and len(set(found.slots)) == 4
    assert found.count[found.slots].tolist() == [3, 1, 3, 1, 1, 3]
