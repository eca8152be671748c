"""Reports on ranks and links against plain Python over the jobs they build on."""

from collections import Counter, defaultdict

import pytest

from linkloom.plans import ranking, reports
from tests.conftest import data_dir, plan

D = data_dir("sf0.01")


def test_rank_shares_add_up(spark):
    rows = reports.namespace_rank_share(spark, D).collect()
    ns = defaultdict(set)
    for r in ranking.page_records(spark, D).select("page_id", "ns").collect():
        ns[r["page_id"]].add(r["ns"])
    total, nodes = Counter(), Counter()
    for r in ranking.pagerank_ten_rounds(spark, D).collect():
        key = max(ns[r["id"]]) if ns.get(r["id"]) else None
        total[key] += r["rank"]
        nodes[key] += 1
    assert {r["ns"]: r["nodes"] for r in rows} == dict(nodes)
    assert {r["ns"]: r["rank_total"] for r in rows} == pytest.approx(dict(total))
    assert sum(r["share"] for r in rows) == pytest.approx(1)


def test_snapshot_diff_agrees_with_convergence_report(spark):
    forth = {r["id"]: r for r in reports.rank_snapshot_diff(spark, D).collect()}
    back = {r["id"]: r["change"] for r in reports.rank_snapshot_diff(spark, D, 10, 9).collect()}
    last = ranking.rank_change_by_round(spark, D).where("round = 10").first()["max_change"]
    assert max(abs(r["rel_change"]) for r in forth.values()) == pytest.approx(last, abs=1e-8)
    assert all(back[i] == -r["change"] for i, r in forth.items())


def test_rounds_are_compared_without_the_driver(spark):
    assert "Broadcast" not in plan(reports.rank_snapshot_diff(spark, D))
    assert "Broadcast" not in plan(ranking.rank_change_by_round(spark, D))


def test_link_reports(spark):
    edges = [tuple(r) for r in ranking.link_edges(spark, D).collect()]
    degrees = Counter(Counter(src for src, _ in edges).values())
    assert {r["out_degree"]: r["nodes"] for r in reports.out_degree_histogram(spark, D).collect()} == degrees
    pages = defaultdict(set)
    for src, dst in edges:
        pages[dst].add(src)
    got = {r["page_id"]: r["linking_est"] for r in reports.approx_linking_pages_per_target(spark, D).collect()}
    assert got == {k: len(v) for k, v in pages.items()}


def test_duplicate_pages(spark):
    records = defaultdict(list)
    for r in ranking.page_records(spark, D).collect():
        records[r["page_id"]].append((r["ns"], r["title"], r["redirect_title"], r["rev_id"], r["wikitext"]))
    want = {k: (len(v), len(set(v)) == 1) for k, v in records.items() if len(v) > 1}
    got = {r["page_id"]: (r["copies"], r["identical"]) for r in reports.duplicate_page_records(spark, D).collect()}
    assert got == want
