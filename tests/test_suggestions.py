"""Suggestions, corrections and popularity by article against plain Python."""

import re
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest
import regex

from linkloom.operators import suggestions
from linkloom.plans import documents, ranking
from tests import brute
from tests.conftest import data_dir, plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = data_dir(request.param)
    articles = [tuple(r) for r in ranking.articles_without_redirects(spark, d).collect()]
    titles = {}
    for page, title in articles:
        titles[page] = max(title or "", titles.get(page) or "")
    return d, articles, titles, ranking.redirect_targets(spark, d).collect()


def plain_decode(title):
    text = title
    if not re.search("%(?![0-9A-Fa-f]{2})", title):
        try:
            text = re.sub("(?:%[0-9A-Fa-f]{2})+", lambda m: unquote_to_bytes(m[0]).decode(), title)
        except UnicodeDecodeError:
            pass
    return text.replace("_", " ")


def test_titles_are_decoded_once(spark):
    titles = ["a_b", "a+b", "%EA%B0%80", "%ea%b0%80_x", "100%", "%zz", "%C3", "%C3%A9%C3", "%2520", "가%20나", "�", "%EF%BF%BD",
              "%EF%BF%BD%FF", "%１１", "é%A9", "", "%+1"]
    rows = spark.createDataFrame([(t,) for t in titles], "title string")
    assert [r[0] for r in rows.select(suggestions.decoded_title("title")).collect()] == [plain_decode(t) for t in titles]


def test_article_popularity(spark, case):
    d, articles, titles, targets = case
    owner, via, direct, behind = {}, {}, Counter(), Counter()
    for page, title in articles:
        owner[title] = max(page, owner.get(title, page))
    for r in sorted(targets, key=lambda r: r["page_id"]):
        via[r["title"]] = r["article_id"] if r["status"] == "article" else None
    for title, n in brute.view_totals(d).items():
        name = plain_decode(title)
        if name in owner:
            direct[owner[name]] += n
        elif via.get(name) is not None:
            behind[via[name]] += n
    edits = Counter(p for p, _ in {(r["page_id"], r["rev_id"]) for r in brute.rows(d, "revisions")})
    got = {r["page_id"]: tuple(r)[1:] for r in documents.article_popularity(spark, d).collect()}
    assert got == {p: (t, direct[p], behind[p], edits[p]) for p, t in titles.items()}
    assert sum(direct.values()) and sum(behind.values())


def test_title_suggestions(spark, case):
    d, articles, titles, targets = case
    composite = dict(map(tuple, documents.composite_scores(spark, d).collect()))
    begun = defaultdict(set)
    for page, name in [*articles, *((r["article_id"], r["title"]) for r in targets)]:
        name = re.sub("[ \t\r\n]+", " ", (name or "").lower()).strip(" ")
        if page in composite and page in titles:
            for n in range(1, len(name) + 1):
                if name[n - 1] != " ":
                    begun[name[:n]].add(page)
    want = {(prefix, k): (p, titles[p]) for prefix, pages in begun.items()
            for k, p in enumerate(sorted(pages, key=lambda p: (-round(composite[p], 9), p))[:10], 1)}
    assert {(r["prefix"], r["pos"]): (r["page_id"], r["title"]) for r in documents.title_suggestions(spark, d).collect()} == want


def one_slip(word, term):
    if len(word) == len(term):
        apart = [k for k in range(len(word)) if word[k] != term[k]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and word[apart[0]:apart[1] + 1] == term[apart[0]:apart[1] + 1][::-1]
    short, long = sorted([word, term], key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_corrections(queries, index, articles):
    known, pages, asked = {t for t, _, _ in index}, Counter(t for t, p, _ in index if p in articles), Counter()
    for text in queries:
        asked.update({t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text or "")})
    out = {}
    for word, n in asked.items():
        if word not in known:
            near = [t for t in pages if len(word) > 1 and one_slip(word, t)]
            out[word] = n, min(near, key=lambda t: (-pages[t], t), default=None)
    return out


def test_word_corrections(spark, case):
    d, _, titles, _ = case
    index = [tuple(r) for r in documents.term_index(spark, d).collect()]
    want = plain_corrections([q["query_text"] for q in brute.rows(d, "search_queries")], index, titles)
    assert {r["word"]: (r["queries"], r["suggestion"]) for r in documents.search_word_corrections(spark, d).collect()} == want


def test_every_kind_of_slip(spark):
    """Made-up words: each query has one typing slip or two."""
    index = [(t, p, 1) for t, n in [("harbour", 3), ("harbor", 5), ("bell", 2), ("ball", 2), ("가나", 1), ("x", 9)] for p in range(n)]
    texts = ["Harbuor harbou", "harbours", "bull", "bll", "가다", "y", "lleb", "harbuors", "bull"]
    got = suggestions.word_corrections(
        spark.createDataFrame(list(enumerate(texts)), "query_id int, query_text string"),
        spark.createDataFrame(index, "term string, page_id bigint, tf int"), spark.range(0, 9).withColumnRenamed("id", "page_id"))
    rows = {r["word"]: (r["queries"], r["suggestion"]) for r in got.collect()}
    assert rows == plain_corrections(texts, index, range(9))
    assert rows["harbuor"] == (1, "harbor") and rows["bull"] == (2, "ball") and rows["y"] == (1, None) and rows["lleb"][1] is None


def plain_link_suggestions(pages, articles, links):
    words = lambda text: [w.lower() for w in regex.findall(r"[\p{L}\p{N}]+", text or "")]
    named = defaultdict(set)
    for page, title in articles:
        if words(title):
            named[tuple(words(title))].add(page)
    sizes, found = {len(n) for n in named}, defaultdict(set)
    for page, text in pages:
        text = words(text)
        for at in range(len(text)):
            for n in sizes:
                if at + n <= len(text):
                    for target in named.get(tuple(text[at:at + n]), ()):
                        found[page, target].add(at)
    return {k: len(v) for k, v in found.items() if k[0] != k[1] and k not in links}


def test_link_suggestions(spark, case):
    d, articles, _, _ = case
    links = {(r["src"], r["dst"]) for r in ranking.redirect_resolved_edges(spark, d).collect()}
    redirected = {r["page_id"] for r in ranking.page_records(spark, d).collect() if r["redirect_title"] is not None}
    texts, known = {}, {page for page, _ in articles}
    for page, title, text in (r[:3] for r in documents.descriptions_from_dump(spark, d).select(
            "page_id", "title", "description").collect()):
        if page in known - redirected:
            texts[page] = max(texts.get(page, ("", "")), (title or "", text or ""))
    got = {(r["page_id"], r["target_id"]): r["mentions"] for r in documents.link_suggestions(spark, d).collect()}
    assert got == plain_link_suggestions([(p, t[1]) for p, t in texts.items()], articles, links)
    assert got


def test_names_in_texts_of_any_shape(spark):
    articles = [(1, "A b"), (2, "a"), (3, "a, b. C d e"), (4, "a-b"), (5, "!"), (6, None), (7, "e"), (7, "e a"), (8, "d e f")]
    pages = [(1, "a B a b c d e"), (2, ""), (9, None), (10, "e A"), (11, "x " * 3000 + "a b c d"), (12, "d e"), (3, "a b c d e")]
    links = [(10, 2), (11, 1), (11, 1), (None, 4)]
    got = suggestions.link_suggestions(
        spark.createDataFrame(pages, "page_id bigint, description string"),
        spark.createDataFrame(articles, "page_id bigint, title string"),
        spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    assert {tuple(r)[:2]: r["mentions"] for r in got} == plain_link_suggestions(pages, articles, set(links))
    assert len(got) == len({tuple(r)[:2] for r in got})


def test_places_meet_titles_by_a_hash_of_their_words(spark):
    pages = spark.createDataFrame([(1, "See Long River, long river and the LONG")], "page_id bigint, description string")
    articles = spark.createDataFrame([(2, "Long River"), (3, "long"), (4, "river and the sea")], "page_id bigint, title string")
    found = suggestions.link_suggestions(pages, articles, spark.createDataFrame([(1, 9)], "src bigint, dst bigint"))
    assert re.search(r"\bhash\(", plan(found))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2), (1, 3, 3)]
