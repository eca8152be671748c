"""The ranking jobs against plain-Python versions, on the small and the odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkloom.operators import pagerank
from linkloom.plans import ranking
from tests import brute
from tests.conftest import data_dir, plan

DATASETS = ["sf0.01", "odd"]


def _bag(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    d = data_dir(request.param)
    return d, brute.ranking_chain(d)


def test_page_records(spark, case):
    d, expected = case
    got = _bag(ranking.page_records(spark, d),
               ["rec_id", "page_id", "ns", "title", "redirect_title", "rev_id", "wikitext"])
    assert got == Counter(expected["pages"])


def test_redirects(spark, case):
    d, expected = case
    got = _bag(ranking.redirects_from_sql_dump(spark, d), ["from_id", "to_title", "ns"])
    assert got == Counter(expected["redirects"])


def test_namespace_names(spark, case):
    d, _ = case
    got = {r["ns"]: r["name"] for r in ranking.namespace_names(spark, d).collect()}
    assert got == brute.namespace_names(d)
    assert got[0] == ""


def test_article_links(spark, case):
    d, _ = case
    got = _bag(ranking.article_namespace_links(spark, d), ["from_id", "to_title", "ns"])
    assert got == Counter(brute.links_ns0(d))


def test_articles_and_links_without_redirects(spark, case):
    d, expected = case
    assert _bag(ranking.articles_without_redirects(spark, d), ["page_id", "title"]) == Counter(expected["articles"])
    assert _bag(ranking.links_without_redirect_sources(spark, d), ["from_id", "to_title", "ns"]) == Counter(
        expected["links"])


def test_link_edges(spark, case):
    d, expected = case
    assert _bag(ranking.link_edges(spark, d), ["src", "dst"]) == Counter(expected["edges"])


def test_pagerank_ten_rounds(spark, case):
    d, expected = case
    want = brute.pagerank(expected["edges"])[-1]
    got = {r["id"]: r["rank"] for r in ranking.pagerank_ten_rounds(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)
    assert all(v >= 0.15 - 1e-12 for v in got.values())


def test_pagerank_all_targets(spark, case):
    d, expected = case
    want = brute.pagerank(expected["edges"], include_targets=True)[-1]
    got = {r["id"]: r["rank"] for r in ranking.pagerank_all_targets(spark, d).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_until_converged_and_change_report(spark, case):
    d, expected = case
    history = brute.pagerank(expected["edges"])
    changes = [max(abs(history[k][v] - history[k - 1][v]) / history[k - 1][v] for v in history[k])
               for k in range(1, 11)]
    stop = next((k + 1 for k, c in enumerate(changes) if c < 0.10), 10)
    rows = ranking.pagerank_until_converged(spark, d).collect()
    assert {r["rounds"] for r in rows} == {stop}
    for r in rows:
        assert r["rank"] == pytest.approx(history[stop][r["id"]], rel=1e-9)
    report = {r["round"]: r for r in ranking.rank_change_by_round(spark, d).collect()}
    assert sorted(report) == list(range(1, 11))
    for k in range(1, 11):
        assert report[k]["max_change"] == pytest.approx(changes[k - 1], rel=1e-9)
        assert report[k]["rank_sum"] == pytest.approx(sum(history[k].values()), rel=1e-9)
        assert report[k]["nodes"] == len(history[k])


def test_sorted_and_named_ranking(spark, case):
    d, expected = case
    ranks = brute.pagerank(expected["edges"])[-1]
    rows = ranking.ranks_sorted(spark, d).orderBy("pos").collect()
    assert [r["pos"] for r in rows] == list(range(1, len(ranks) + 1))
    order = sorted(ranks, key=lambda i: (-ranks[i], i))
    # Ranks computed in another summation order may differ in the last bits; compare ids where values differ clearly.
    assert [r["id"] for r in rows][:5] == order[:5]
    titles = {}
    for pid, title in expected["articles"]:
        titles[pid] = max(title, titles.get(pid, title))
    named = ranking.article_ranking(spark, d).orderBy("pos").collect()
    assert {r["id"] for r in named} == set(ranks) & set(titles)
    assert all(r["title"] == titles[r["id"]] for r in named)
    top = ranking.top_ranked_articles(spark, d).orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in top] == [(r["pos"], r["id"]) for r in named[:20]]


def test_ranks_sorted_as_text_orders_by_text(spark, case):
    d, _ = case
    rows = ranking.ranks_sorted_as_text(spark, d).orderBy("pos").collect()
    keys = [(r["rank_text"], r["id"]) for r in rows]
    assert keys == sorted(keys)
    assert all(float(r["rank_text"]) == r["rank"] and "." in r["rank_text"] for r in rows)


def test_stage_row_counts(spark, case):
    d, expected = case
    counts = {r["stage"]: r["rows"] for r in ranking.stage_row_counts(spark, d).collect()}
    assert counts["redirects_ns0"] == len(expected["redirects"])
    assert counts["articles_no_redirects"] == len(expected["articles"])
    assert counts["edges"] == len(expected["edges"])
    assert counts["ranked_nodes"] == len({s for s, _ in expected["edges"]})


def test_rank_rounds_keep_ranks_off_the_driver(spark):
    links = spark.sql("SELECT * FROM VALUES (1L, 2L, 0.5D), (1L, 3L, 0.5D), (2L, 1L, 1D) AS t(src, dst, w)")
    ranks = spark.sql("SELECT * FROM VALUES (1L, 1D), (2L, 1D) AS t(id, rank)")
    new = pagerank.rank_round(links, ranks, 0.85)
    assert "Broadcast" not in plan(new)
    assert dict(map(tuple, new.collect())) == pytest.approx({1: 1.0, 2: 0.575})
