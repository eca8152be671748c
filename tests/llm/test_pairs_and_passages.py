"""Near copies, repeated passages and benchmark passages against plain-Python versions, on rows made up here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from linkloom.llm import decontaminate, runindex, simhash
from linkloom.llm.components import connected_components
from tests.conftest import plan

COLUMNS = "doc_id bigint, text string, id string, fp string, doc string, ranges int, part int"


def table(spark, docs):
    """Documents with further columns named like ones that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z", 1, 2) for i, t in docs], COLUMNS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 120)
    found = [(k, prose(rng, rng.randint(1, 150))) for k in range(20)]
    found += [(100 + k, base.replace(base.split()[3 * k], "new", 1)) for k in range(8)]
    found += [(200 + k, prose(rng, 20) + " " + passage + " " + prose(rng, 20)) for k in range(6)]
    found += [(300, None), (301, ""), (302, " \t\n"), (303, "one"), (304, "one"), (305, "tick " * 3000), (None, base)]
    return [*found, (103, found[23][1]), (103, found[23][1])]


def test_short_hash_form_equals_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 4000, dtype=np.uint8).tobytes()
    start = rng.integers(0, 3900, 500)
    end = start + rng.integers(0, 90, 500)
    want = [xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(start, end, strict=True)]
    assert simhash.xxh64(data, start, end).tolist() == want


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(points, near):
    """Component of each point, by comparing all pairs."""
    top = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if near(points[i], points[j]):
                a, b = top[i], top[j]
                top = [min(a, b) if t in (a, b) else t for t in top]
    return top


def test_near_copies_equal_all_pairs(spark, docs):
    prints = [simhash_of(t) for _, t in docs]
    tops = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for (i, _), top in zip(docs, tops, strict=True):
        if i is not None:
            smallest[top] = min(i, smallest.get(top, i))
    want = sorted((str(i), p, smallest.get(t)) for (i, _), p, t in zip(docs, prints, tops, strict=True))
    got = simhash.near_copies(table(spark, docs)).collect()
    assert sorted((str(r["id"]), r["fp"] % (1 << 64), r["component_id"]) for r in got) == want


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 3)
    rng = random.Random(2)
    prints = sorted({rng.getrandbits(64) ^ 1 << rng.randrange(64) for _ in range(20)} | {
        1 << a | 1 << b for a in range(0, 40, 3) for b in range(0, 40, 7)})
    tops = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"))
    parts = {r["node"]: r["component"] for r in connected_components(links).collect()}
    named = [parts.get(p, p) for p in signed]
    assert len(set(zip(tops, named, strict=True))) == len(set(tops)) == len(set(named))


def test_components_of_a_chain_and_a_loop(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def without_repeats(docs, length):
    seen = {}
    raw = [(t or "").encode() for _, t in docs]
    for text in raw:
        for k in range(len(text) - length + 1):
            seen[text[k:k + length]] = seen.get(text[k:k + length], 0) + 1
    for text in raw:
        out = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                out[k:k + length] = True
        spans = int((np.diff(np.concatenate([[0], out.astype(int)])) == 1).sum())
        yield len(text), int(out.sum()), spans, hashlib.sha256(bytes(np.frombuffer(text, np.uint8)[~out])).hexdigest()


@pytest.mark.parametrize("group_rows", [2048, 2])
def test_repeated_passages_equal_brute_force(spark, docs, monkeypatch, group_rows):
    monkeypatch.setattr(runindex, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(runindex, "BATCH_ROWS", 8)
    want = sorted((str(i), *w) for (i, _), w in zip(docs, without_repeats(docs, 60), strict=True))
    got = runindex.cut_repeats(table(spark, docs), length=60, others=("id", "ranges")).collect()
    assert sorted((str(r["id"]), *tuple(r)[1:5]) for r in got) == want
    assert all(r["others"]["ranges"] == 1 for r in got)


@pytest.mark.parametrize("group_rows", [2048, 2])
def test_repeated_words_equal_brute_force(spark, docs, monkeypatch, group_rows):
    monkeypatch.setattr(runindex, "GROUP_ROWS", group_rows)
    words = [[(m.start(), m.end(), m[0]) for m in re.finditer(r"[^ \t\n\v\f\r]+", t or "")] for _, t in docs]
    seen = Counter(tuple(x[2] for x in w[k:k + 12]) for w in words for k in range(len(w) - 11))
    want = []
    for (i, text), w in zip(docs, words, strict=True):
        gone = {c for k in range(len(w) - 11) if seen[tuple(x[2] for x in w[k:k + 12])] > 1
                for c in range(w[k][0], w[k + 11][1])}
        want.append((str(i), "".join(c for k, c in enumerate(text or "") if k not in gone)))
    got = runindex.cut_repeats(table(spark, docs), words=12).collect()
    assert sorted((str(r["id"]), r["kept"]) for r in got) == sorted(want)


@pytest.mark.parametrize("group_rows", [2048, 2])
def test_a_task_needs_one_python_process(spark, docs, monkeypatch, group_rows):
    """Each step in Python that follows another in the same task would hold a process of its own in memory."""
    monkeypatch.setattr(runindex, "GROUP_ROWS", group_rows)
    steps = []
    kept = runindex._kept
    monkeypatch.setattr(runindex, "_kept", lambda df, path: steps.append(plan(df).count("MapInArrow")) or kept(df, path))
    assert plan(runindex.cut_repeats(table(spark, docs), words=12)).count("MapInArrow") == 1
    assert steps and max(steps) == 1


def test_spans_of_a_crowded_anchor_give_few_rows(spark, monkeypatch):
    """A common passage between texts that all differ: most of its windows need no row of their own."""
    monkeypatch.setattr(runindex, "GROUP_ROWS", 2)
    rows = []
    kept = runindex._kept

    def counted(df, path):
        out = kept(df, path)
        if "/stretches-" in path:
            rows.append(out.count())
        return out

    monkeypatch.setattr(runindex, "_kept", counted)
    letters = np.random.default_rng(5).integers(97, 123, (40, 1200), np.uint8)
    common = bytes(letters[0, :350]).decode()
    docs = [(i, bytes(t[:600]).decode() + common + bytes(t[600:]).decode()) for i, t in enumerate(letters[1:])]
    docs += [(100, "x" + docs[0][1][500:1100])]
    want = sorted((str(i), *w) for (i, _), w in zip(docs, without_repeats(docs, 400), strict=True))
    got = runindex.cut_repeats(table(spark, docs), length=400).collect()
    assert sorted((str(r["id"]), *tuple(r)[1:5]) for r in got) == want
    assert 0 < max(rows) <= 10 * len(docs)


def test_benchmark_passages_equal_brute_force(spark, docs):
    texts = dict(docs)
    items = [(1, " ".join(texts[200].split()[30:60]).upper()), (2, texts[5]), (3, "One!"), (4, None), (5, "..."),
             (6, "absent words that nobody wrote"), (1, texts[7]), (None, "one")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == w[k:k + n]:
                        hit.update(range(j, j + n))
                        found.add(item)
        want.append((str(i), len(own), len(hit), sorted(map(str, found))))
    benchmark = spark.createDataFrame([(i, t, "n") for i, t in items], "item_id bigint, text string, spans string")
    for block_bytes in (1 << 20, 50):  # one scan, and one for every few items
        got = decontaminate.benchmark_passages(table(spark, docs), benchmark, block_bytes=block_bytes).collect()
        assert sorted((str(r["id"]), r["n_words"], r["n_hit"], sorted(map(str, r["items"]))) for r in got) == sorted(want)


def test_empty_tables(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert simhash.near_copies(none).collect() == []
    assert runindex.cut_repeats(none).collect() == []
    assert decontaminate.benchmark_passages(none, benchmark).collect() == []
    one = decontaminate.benchmark_passages(table(spark, [(1, "a b")]), benchmark).first()
    assert (one["n_words"], one["n_hit"], one["items"]) == (2, 0, [])
