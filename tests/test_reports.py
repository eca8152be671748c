"""Link, dump and view reports against plain Python on a small and an odd set of tables."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from linkloom.plans import documents, ranking, reports
from tests import brute
from tests.conftest import data_dir


def _bag(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = data_dir(request.param)
    chain = brute.ranking_chain(d)
    good = [(f, t) for f, t, _ in chain["links"] if f is not None and t]
    return d, chain, good, {t.replace("_", " ") for _, t in good} - {t for _, t in chain["articles"]}


def _largest(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v if out.get(k) is None else max(v, out[k])
    return out


def test_links_that_are_dropped(spark, case):
    d, chain, good, missing = case
    bad = Counter((f, t, n, "missing_id" if f is None else "missing_title")
                  for f, t, n in chain["links"] if f is None or not t)
    assert _bag(ranking.malformed_link_rows(spark, d), "from_id", "to_title", "ns", "reason") == bad
    assert _bag(ranking.unresolved_link_titles(spark, d)) == Counter((t,) for t in missing)
    ids = {name: k for k, name in brute.namespace_names(d).items() if name}
    prefixed = Counter()
    for r in brute.rows(d, "pagelinks"):
        prefix = (r["pl_title"] or "").partition(":")[0].replace("_", " ")
        if r["pl_namespace"] == 0 and ":" in (r["pl_title"] or "") and prefix in ids:
            prefixed[r["pl_from"], r["pl_title"], prefix, ids[prefix]] += 1
    assert prefixed and _bag(ranking.links_dropped_by_namespace_prefix(spark, d)) == prefixed


def test_redirect_pairs(spark, case):
    d, chain, _, _ = case
    pairs = {(f, t) for f, t, _ in chain["redirects"]}
    links = brute.links_ns0(d)
    assert _bag(ranking.links_without_redirect_pairs(spark, d)) == Counter(r for r in links if r[:2] not in pairs)
    usable = [r for r in links if r[0] is not None and r[1]]
    matched = {t for f, t, _ in usable if (f, t) in pairs}
    assert _bag(ranking.links_without_redirect_pairs_literal(spark, d)) == Counter(
        r for r in usable if r[1] in matched and r[:2] not in pairs)


def test_raw_title_edges(spark, case):
    d, chain, good, _ = case
    ids = _largest((t, p) for p, t in chain["articles"])
    assert _bag(ranking.link_edges_raw_titles(spark, d)) == Counter((f, ids[t]) for f, t in good if t in ids)


def test_pages_and_links_that_miss_each_other(spark, case):
    d, chain, good, missing = case
    linked = {dst for src, dst in chain["edges"] if src != dst}
    titles = _largest(chain["articles"])
    assert _bag(reports.orphan_articles(spark, d)) == Counter((p, t) for p, t in titles.items() if p not in linked)
    ns = _largest((p[1], p[2]) for p in chain["pages"])
    ranks = brute.pagerank(chain["edges"])[-1]
    got = {r["id"]: (r["ns"], r["rank"]) for r in reports.ranked_non_articles(spark, d).collect()}
    assert {k: v[0] for k, v in got.items()} == {i: ns.get(i) for i in ranks if i not in titles}
    assert all(v[1] == pytest.approx(ranks[k]) for k, v in got.items())
    pages, links = defaultdict(set), Counter()
    for f, t in good:
        pages[t.replace("_", " ")].add(f)
        links[t.replace("_", " ")] += 1
    order = sorted(missing, key=lambda t: (-len(pages[t]), t))
    assert _bag(reports.wanted_pages(spark, d)) == Counter(
        (k, t, len(pages[t]), links[t]) for k, t in enumerate(order, 1))
    to = _largest((f, t) for f, t, _ in chain["redirects"])
    sources = _largest((p[1], p[3]) for p in chain["pages"] if p[2] == 0 and p[1] in to)
    assert _bag(reports.links_into_redirects(spark, d)) == Counter(
        (p, t, to[p], links[t]) for p, t in sources.items())


def test_pages_by_namespace_and_without_text(spark, case):
    d, chain, _, _ = case
    names, want = brute.namespace_names(d), Counter()
    for ns in {p[2] for p in chain["pages"]}:
        of = [p for p in chain["pages"] if p[2] == ns]
        want[ns, names.get(ns), len(of), len({p[1] for p in of}), len({p[1] for p in of if p[4] is not None}),
             sum(p[6] is None for p in of)] += 1
    assert _bag(reports.pages_by_namespace(spark, d)) == want
    xml = {r["rec_id"]: r["xml"] for r in brute.rows(d, "dump_pages")}
    assert _bag(reports.pages_without_text(spark, d)) == Counter(
        (p[0], p[1], p[2], p[3], "empty_text" if "<revision>" in xml[p[0]] else "no_revision")
        for p in chain["pages"] if p[6] is None)


def test_view_rankings(spark, case):
    d, chain, _, _ = case
    ids, views = _largest((t, p) for p, t in chain["articles"]), Counter()
    totals = brute.view_totals(d)
    for t, n in totals.items():
        if t.replace("_", " ") in ids:
            views[t.replace("_", " ")] += n
    best = sorted(views.items(), key=lambda x: (-x[1], x[0]))[:100]
    assert _bag(reports.top_viewed_articles(spark, d)) == Counter((k, ids[t], t, n) for k, (t, n) in enumerate(best, 1))
    frequent = {t: n for t, n in totals.items() if n >= 0.001 * sum(totals.values())}
    assert dict(map(tuple, reports.approx_top_viewed_titles(spark, d).collect())) == frequent
    daily = defaultdict(Counter)
    for r in reports.hourly_views_per_title(spark, d).withColumn("hour", reports.F.unix_seconds("hour")).collect():
        daily[dt.date(1970, 1, 1) + dt.timedelta(days=r["hour"] // 86400)][r["title"]] += r["views"]
    want, day = Counter(), min(daily)
    while day < max(daily):
        day += dt.timedelta(days=1)
        before, now = daily.get(day - dt.timedelta(days=1), Counter()), daily.get(day, Counter())
        growth = sorted((before[t] - n, t) for t, n in now.items() if n > before[t])[:10]
        want.update((day, k, t, now[t], before[t], -g) for k, (g, t) in enumerate(growth, 1))
    assert _bag(reports.daily_trending_pages(spark, d)) == want


def test_rank_view_correlation(spark, case):
    docs = documents.search_documents(spark, case[0]).where("score > 0").select("score", "pageview").toPandas()
    logs = np.log1p(docs)
    row = documents.rank_view_correlation(spark, case[0]).first()
    assert row["pages"] == len(docs)
    for name, values in (("pearson", logs), ("spearman", pd.DataFrame({c: logs[c].rank() for c in logs}))):
        want = values["score"].corr(values["pageview"])
        assert row[name] == pytest.approx(want) if not np.isnan(want) else row[name] is None
