"""Operators that treat one text, page, conversation or source at a time. All rows are made up here."""

import hashlib
import math
import os
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from linkloom.llm import chat, digest, htmltext, language, mixture, tokencount, toxicity
from linkloom.llm.textblocks import blocks
from linkloom.sources.tables import read_table
from tests.conftest import data_dir

TEXTS = [(5, "zwölf Boxkämpfer jagen"), (1, ""), (9, None), (3, "x"), (3, "x"), (None, "null id"), (7, "a𝄞b" * 999)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "q", 1) for i, t in rows], "doc_id bigint, text string, part string, key int")


def test_successors_and_digests(spark):
    rows = sorted([(-1 << 70 if i is None else i, t or "") for i, t in TEXTS])
    want = []
    for k, (_, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[:len(text) - half] + rows[(k + 1) % len(rows)][1][:half]
        want.append((len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = digest.compare_with_successors(documents(spark, TEXTS)).collect()
    assert sorted((r["n_chars"], r["edited_sha256"]) for r in got) == sorted(want)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    same = [r for r in got if r["id"] == 3]
    assert same[0]["fingerprint"] == same[1]["fingerprint"] and 1.0 in [r["near_next"] for r in same]
    assert digest.compare_with_successors(documents(spark, [])).collect() == []


def test_digest_falls_with_edits():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    texts = [" ".join(words[:400 - k] + words[:k][::-1]) for k in (0, 20, 150)] + [" ".join(map(str, range(500)))]
    d = digest.bucket_digests([t.encode() for t in texts])
    near = digest.likeness(np.repeat(d[:1], 4, axis=0), d)
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[3] >= 0


def test_mixture_meets_targets(spark):
    rng = random.Random(4)
    docs = [(k, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(600)]
    docs += [(1000, None, "a"), (1001, "w", "tiny"), (None, "w w", "b"), (5, "w w w", "b"), (5, "w w w", "b")]
    table = spark.createDataFrame([(*d, 1, "s") for d in docs], "doc_id bigint, text string, source string, row int, size string")
    rows = mixture.mixture_of(table).collect()
    assert len(rows) == len(docs) and all(r["taken"] <= 3 * r["size"] for r in rows)
    by_target = {}
    for r in rows:
        by_target.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (_, target), taken in by_target.items():
        assert sum(taken) == pytest.approx(target, abs=1)
    assert sum(t for _, t in by_target) == pytest.approx(sum(r["size"] for r in rows))
    again = mixture.mixture_of(table).collect()
    key = lambda r: (str(r["doc_id"]), r["size"], r["taken"])
    assert sorted(map(key, again)) == sorted(map(key, rows))
    assert mixture.mixture_of(table.limit(0)).collect() == []


def test_mixture_shares_hold_early_in_the_schedule(spark):
    targets = spark.createDataFrame([(1, 50_000.0), (2, 30_000.0), (3, 20_000.0)], "source_no bigint, target double")
    slots = mixture.slot_schedule(targets, block_words=100).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(len(slots)))
    for n in (10, 100, len(slots)):
        share = [sum(r["source_no"] == s for r in slots[:n]) / n for s in (1, 2, 3)]
        assert share == pytest.approx([0.5, 0.3, 0.2], abs=3 / n + 1e-3)


def test_chat_events_fold_and_read_back(spark):
    # An invented log with streamed pieces, an edit, a regeneration and texts that look like marks.
    tricky = "a <|end|> b <\\|text|> <|"
    log = [(1, 1, "message", None, "user", "hi"), (1, 2, "message", None, "assistant", None),
           (1, 3, "delta", None, None, "Hel"), (1, 4, "delta", None, None, "lo"), (1, 5, "regenerate", None, None, None),
           (1, 6, "delta", None, None, "Good "), (1, 7, "delta", None, None, "day"), (1, 8, "edit", 1, None, tricky),
           (2, 1, "delta", None, None, "lost"), (2, 2, "message", None, None, ""), (None, 1, "message", None, "user", "?")]
    events = spark.createDataFrame(log, "conv_id int, seq int, event string, message int, role string, text string")
    messages = chat.fold_events(events)
    got = {(r["conv_id"], r["message"]): (r["role"], r["text"]) for r in messages.collect()}
    assert got == {(1, 1): ("user", tricky), (1, 2): ("assistant", "Good day"), (2, 1): (None, ""), (None, 1): ("user", "?")}
    shown = chat.render(messages).select("*", chat.parse(F.col("formatted")).alias("turns")).collect()
    one = next(r for r in shown if r["conv_id"] == 1)
    assert [tuple(t) for t in one["turns"]] == [("user", tricky), ("assistant", "Good day")]
    assert [one["formatted"][s["start"]:s["start"] + s["length"]] for s in one["loss_spans"]] == ["Good day"]


def test_chat_digests(spark):
    turns = [(1, 0, "user", "é"), (1, 1, "assistant", None), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (2, None, None, "x")]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id int, turn int, role string, text string, at int")
    rows = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    said = "user\né\nassistant\n\nassistant\n</s>[INST] ok [/INST]\n"
    assert rows[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[2]["n_turns"], rows[2]["loss_chars"]) == (3, 21, 1, 0)
    assert chat.conversation_digests(table.limit(0)).collect() == []


def test_page_text(spark):
    page = """<html><nav>Menu <a href=x>one</a></nav><article><h1>A &amp; B</h1><p title="a>b">First
      <b>bold</b><br>line<p>Second &lt;tag&gt;<script>var x = "</p>";</script><!-- gone --></article>
      <div class="comments"><p>I do not agree with any of this at all, as I have said many times before.</p></div>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", "<p"), (5, "u", "<article>cut &am")]
    got = htmltext.extract_articles(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r["text"] for r in got] == ["A & B\n\nFirst bold line\n\nSecond <tag>", "", "", "", "", "cut &am"]


ARTICLE = """<article><h1>New pier</h1><p>The council voted for a new pier on the south shore after a long debate.</p>
<p>Work starts soon.</p></article>"""


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap">%s<aside>Sign up</aside></div>', '<div class="container has-sidebar">%s</div>',
    '<div class="site header-fixed">%s</div>', "<form>%s<button>Go</button></form>", "<p data-x=it's></p>%s", "%s"])
def test_names_of_outer_elements_do_not_hide_an_article(around):
    want = "New pier\n\nThe council voted for a new pier on the south shore after a long debate.\n\nWork starts soon."
    tree = htmltext.article_tree()
    assert htmltext.main_text(f"<body>{around % ARTICLE}</body>", tree) == want
    named = ARTICLE.replace("<article>", '<article class="tag-news meta">')
    assert htmltext.main_text(f"<body>{around % named}</body>", tree) == want


def test_the_page_tree_looks_at_links_and_neighbours():
    def used(tree):
        return set() if isinstance(tree, bool) else {tree[0]} | used(tree[2]) | used(tree[3])

    found = used(htmltext.article_tree())
    assert 1 in found and found & {2, 3, 4, 5}


def test_long_white_space_keeps_its_tokens(spark, monkeypatch):
    with open(tokencount.rank_file(), "rb") as f:
        ranks = {tokencount.base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encode = tiktoken.Encoding("t", pat_str=tokencount.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    rows = tokencount.section_tokens(documents(spark, [(1, "a" + " " * 5_000_000 + "b\nc")])).collect()
    assert [r["end"] for r in sorted(rows, key=lambda r: r["start"])] == [5_000_003, 5_000_004]
    monkeypatch.setattr(tokencount, "_WHITE", re.compile(r"\s{3,}"))
    rng = random.Random(8)
    for _ in range(500):
        text = "".join(rng.choice(["a", " " * rng.randint(1, 70), "\n" * rng.randint(1, 9), "\t", "\u3000", "é!", " x"])
                       for _ in range(rng.randint(1, 12)))
        assert tokencount.encode_all(text, encode, ranks).tolist() == encode(text)


def test_section_tokens_add_up(spark):
    text = "Ein Satz.\n\n\n  Noch einer – mit Strich\r\nund 🙂🙂 Schluss\n"
    rows = {r["section"]: r for r in tokencount.section_tokens(documents(spark, [(1, text)])).collect()}
    assert "".join(text[rows[k]["start"]:rows[k]["end"]] for k in range(len(rows))) == text
    with open(tokencount.rank_file(), "rb") as f:
        ranks = {tokencount.base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("t", pat_str=tokencount.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(text)
    assert sum(r["n_tokens"] for r in rows.values()) == len(whole)
    assert len(tokencount.section_tokens(documents(spark, [(1, None), (2, ""), (2, "")])).collect()) == 3


def test_crossing_tokens_go_to_the_larger_part():
    text = b"abcdef"
    start, end, n, crossing = tokencount.attribute_tokens(np.array([1, 4, 6]), np.array([0, 3, 5]), text)
    assert (start.tolist(), end.tolist(), n.tolist(), crossing.tolist()) == ([0, 3, 5], [3, 5, 6], [2, 1, 0], [1, 1, 0])


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁a": 0, "b": 1, "▁ab": 2, "▁": 3, "a": 4, "ab": 5}
    p = np.array([[0.1], [0.2], [0.05], [0.3], [0.15], [0.2]])
    model = language.LanguageModel(["en"], pieces, p)
    assert np.exp(model.forward(["ab"])[0, 0]) == pytest.approx(0.1 * 0.2 + 0.05 + 0.3 * 0.15 * 0.2 + 0.3 * 0.2)


def test_long_words_are_summed_over_all_segmentations():
    pieces, p = {"▁": 0, "a": 1, "ab": 2, "b": 3, "bab": 4}, [[0.3, 0.1], [0.01, 0.2], [0.02, 0.3], [0.05, 1e-4], [0.1, 0.2]]
    model = language.LanguageModel(["x", "y"], pieces, np.array(p))
    for word in ("ab" * 9, "ab" * 400 + "c" + "ba" * 50):
        for column in (0, 1):
            marked, total = "▁" + word, [Fraction(1)]
            for end in range(1, len(marked) + 1):
                cuts = [(total[end - k], marked[end - k:end]) for k in (1, 2, 3) if k <= end]
                total.append(sum(t * Fraction(p[pieces[c]][column] if c in pieces else 1e-8 if len(c) == 1 else 0) for t, c in cuts))
            want = math.log(total[-1].numerator) - math.log(total[-1].denominator)
            assert model.forward([word])[0, column] == pytest.approx(want)


def test_languages_on_held_out_texts(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    odd = [(-1, None, None), (-2, "", "en"), (-3, "12 + 7", "fr")]
    docs = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(odd, "doc_id bigint, text string, lang string"))
    got = {r["id"]: r for r in language.detect_languages(docs).collect()}
    known = [(r["doc_id"], r["lang"]) for r in docs.where("doc_id >= 0 AND lang IS NOT NULL").select("doc_id", "lang").collect()]
    held = [got[i]["lang_pred"] == x for i, x in known if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean(held) > 0.97
    assert [got[i]["lang_pred"] for i in (-1, -2, -3)] == ["und"] * 3
    nothing = language.detect_languages(docs.withColumn("lang", F.lit(None).cast("string")).limit(5)).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    # Made-up languages: each has its own few words.
    words = {"aa": "house tree water", "bb": "maison arbre rivière", "cc": "zwölf straße mädchen"}
    langs = ["cc" if k % 150 == 0 else "aa" if k % 2 else "bb" for k in range(3000)]
    docs = spark.createDataFrame([(k, words[x], x) for k, x in enumerate(langs)], "doc_id bigint, text string, lang string")
    got = {r["id"]: r["lang_pred"] for r in language.detect_languages(docs, train_rows=60).collect()}
    assert [got[k] for k in range(3000)] == langs
    kept = language.sampled_by_language(docs, "doc_id", "lang", 300).groupBy("lang").count().collect()
    kept = {r["lang"]: r["count"] for r in kept}
    assert kept["cc"] == 20 and all(100 < kept[x] < 180 for x in ("aa", "bb"))


def test_toxicity_on_held_out_texts(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "%$#" * 50)], "doc_id bigint, text string")
    scores = toxicity.toxicity_scores(docs.join(labels, "doc_id", "left_semi").unionByName(odd), labels)
    got = {r["id"]: r for r in scores.collect()}
    known = [(got[r["doc_id"]], r["toxic"]) for r in labels.collect()]
    held = [(r["score"], y) for r, y in known if r["held_out"]]
    toxic, clean = ([s for s, y in held if y == k] for k in (1, 0))
    assert np.mean([s > c for s in toxic for c in clean[:300]]) > 0.93
    assert np.mean([s >= toxicity.THRESHOLD for s in clean]) < 0.02
    assert all(0 <= got[i]["score"] < 0.5 for i in (-1, -2, -3))


def test_a_dozen_labels_rank_toxic_texts_higher(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir("sf0.1"), "labels").where(toxicity.fold_of(F.col("doc_id"), 3) != 1)
    few = labels.where("toxic = 1").orderBy("doc_id").limit(6).unionByName(labels.where("toxic = 0").orderBy("doc_id").limit(6))
    known = docs.join(labels, "doc_id", "left_semi")
    got = {r["id"]: r["score"] for r in toxicity.toxicity_scores(known, few).collect()}
    toxic, clean = ([got[r["doc_id"]] for r in labels.collect() if r["toxic"] == k] for k in (1, 0))
    assert np.mean([(s > c) + (s == c) / 2 for s in toxic for c in clean[:300]]) > 0.6
    assert np.mean([c >= toxicity.THRESHOLD for c in clean]) < 0.5


def test_scores_without_two_kinds_of_label(spark):
    docs = documents(spark, TEXTS)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r["score"] for r in toxicity.toxicity_scores(docs, none).collect()} == {0.0}


def test_blocks_keep_all_rows():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 50, "", "c"], "k": range(5)})
    parts = list(blocks([batch], limit=8))
    assert [k for p in parts for k in p.column("k").to_pylist()] == list(range(5)) and len(parts) > 2


def test_vocabulary_folder_comes_from_the_environment():
    assert os.path.exists(language.vocabulary_file()) and os.path.exists(tokencount.rank_file())
