"""Redirect chains, click paths, link words and categories against plain Python on the same tables."""

import re
from collections import Counter, defaultdict

import pytest

from linkloom.operators.clicks import click_levels
from linkloom.operators.redirects import redirect_targets
from linkloom.plans import documents, ranking
from tests import brute
from tests.conftest import data_dir

BLANKS = re.compile(r"[ \t\r\n]+")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = data_dir(request.param)
    pages = [tuple(r) for r in ranking.page_records(spark, d).select("page_id", "ns", "title", "wikitext").collect()]
    to = {}
    for source, title, _ in brute.redirects(d):
        to[source] = max(title, to.get(source, ""))
    by_title, redirect_pages = {}, {}
    for page, ns, title, _ in pages:
        if ns == 0 and title is not None:
            if page in to:
                redirect_pages[page] = max(title, redirect_pages.get(page, ""))
            else:
                by_title[title] = max(page, by_title.get(title, page))
    return d, pages, to, by_title, redirect_pages


def _ends(to, by_title, redirect_pages):
    onward = {}
    for page, title in redirect_pages.items():
        onward[title] = max(page, onward.get(title, page))
    ends = {}
    for page in redirect_pages:
        at, hops, seen = page, 0, set()
        while True:
            if at in seen:
                ends[page] = (None, None, "loop")
                break
            seen.add(at)
            hops += 1
            title = to[at].replace("_", " ")
            if title in by_title:
                ends[page] = (by_title[title], hops, "article")
                break
            if title not in onward:
                ends[page] = (None, hops, "missing")
                break
            at = onward[title]
    return ends, onward


def test_redirects_lead_to_articles(spark, case):
    d, _, to, by_title, redirect_pages = case
    ends, onward = _ends(to, by_title, redirect_pages)
    assert _bag(ranking.redirect_targets(spark, d)) == Counter(
        (page, title, *ends[page]) for page, title in redirect_pages.items())
    want = Counter()
    for link in ranking.links_without_redirect_sources(spark, d).collect():
        title = (link["to_title"] or "").replace("_", " ")
        if link["from_id"] is None or not title:
            continue
        if title in by_title:
            want[link["from_id"], by_title[title], False] += 1
        elif title in onward and ends[onward[title]][2] == "article":
            want[link["from_id"], ends[onward[title]][0], True] += 1
    assert _bag(ranking.redirect_resolved_edges(spark, d)) == want


def test_long_chains_and_loops(spark):
    """A chain of 40 redirects, a loop with a page leading into it, a self-redirect and a missing end."""
    hops = [(i, f"r{i}", f"r{i + 1}") for i in range(1, 40)] + [(40, "r40", "End_page")]
    hops += [(50, "a", "b"), (51, "b", "c"), (52, "c", "b"), (53, "self", "self"), (54, "gone", "nowhere"), (55, "n", None)]
    pages = spark.createDataFrame([h[:2] for h in hops] + [(99, "End page")], "page_id bigint, title string")
    redirects = spark.createDataFrame([(h[0], h[2]) for h in hops], "from_id bigint, to_title string")
    titles = spark.createDataFrame([("End page", 99)], "_title string, _title_id bigint")
    got = {r["page_id"]: (r["article_id"], r["hops"], r["status"]) for r in
           redirect_targets(pages, redirects, titles).collect()}
    want = {i: (99, 41 - i, "article") for i in range(1, 41)} | {i: (None, None, "loop") for i in range(50, 54)}
    assert got == want | {54: (None, 1, "missing"), 55: (None, 1, "missing")}


def test_rank_gain(spark, case):
    d = case[0]
    edges = [(r["src"], r["dst"]) for r in ranking.redirect_resolved_edges(spark, d).collect()]
    followed = brute.pagerank(edges)[-1]
    literal = {r["id"]: r["rank"] for r in ranking.pagerank_ten_rounds(spark, d).collect()}
    rows = ranking.redirect_rank_gain(spark, d).collect()
    assert {r["id"]: r["rank_followed"] for r in rows} == pytest.approx(followed)
    assert {r["id"]: r["rank_literal"] for r in rows if r["rank_literal"] is not None} == literal


def test_click_depth(spark, case):
    d, pages, to, by_title, _ = case
    out, into = defaultdict(set), Counter()
    for src, dst, redirected in ranking.redirect_resolved_edges(spark, d).collect():
        out[src].add(dst)
        into[dst] += not redirected
    start = min(into, key=lambda p: (-into[p], p))
    depth, front = {start: 0}, [start]
    while front:
        front = sorted({t for s in front for t in out[s]} - set(depth))
        depth |= dict.fromkeys(front, max(depth.values()) + 1)
    articles = {page for page, ns, _, _ in pages if ns == 0 and page not in to}
    assert dict(map(tuple, ranking.click_depth(spark, d).collect())) == {p: depth.get(p) for p in articles}


def test_clicks_along_a_line(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(6)] + [(2, 2), (9, 1)], "src bigint, dst bigint")
    assert dict(map(tuple, click_levels(edges, 0).collect())) == {i: i for i in range(7)}


def test_anchor_texts(spark, case):
    d, pages, to, by_title, _ = case
    articles = {page for page, ns, _, _ in pages if ns == 0 and page not in to}
    want = defaultdict(set)
    for page, _, _, text in pages:
        if page not in articles or text is None:
            continue
        text = re.sub(r"<!--.*?-->", "", text, flags=re.S)
        for m in re.finditer(r"\[\[([^\[\]|\r\n]*)(\|[^\[\]]*)?\]\]", text):
            end = m.end()
            while end < len(text) and text[end].isalpha():
                end += 1
            label = (m[2][1:] if m[2] else m[1]) + text[m.end():end]
            anchor = BLANKS.sub(" ", re.sub("''+", "", label)).strip(" ")
            target = by_title.get(m[1].split("#")[0].replace("_", " ").strip(" \t"))
            if anchor and target is not None:
                want[target, anchor].add(page)
    assert _bag(documents.anchor_texts(spark, d)) == Counter((*k, len(v)) for k, v in want.items())


def test_category_rankings(spark, case):
    d, pages = case[:2]
    named = {r["id"]: (r["title"], r["rank"]) for r in ranking.ranks_with_titles(spark, d).collect()}
    members = defaultdict(set)
    for page, _, _, text in pages:
        text = re.sub(r"<!--.*?-->", "", text or "", flags=re.S)
        for m in re.finditer(r"\[\[(?:분류|Category):([^\[\]|]*)(?:\|[^\[\]]*)?\]\]", text):
            name = BLANKS.sub(" ", m[1].replace("_", " ")).strip(" ")
            if name and page in named:
                members[name].add(page)
    want = Counter()
    for name, ids in members.items():
        best = sorted(ids, key=lambda p: (-round(named[p][1], 9), p))[:10]
        want.update((name, k, p, *named[p]) for k, p in enumerate(best, 1))
    assert want and _bag(ranking.category_top_articles(spark, d)) == want
