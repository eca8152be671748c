"""Graph, rank and ordering operators on small hand-built graphs."""

import random

import pytest

from linkloom.operators import linkgraph, pagerank as pr
from linkloom.operators.ordering import exact_percentiles, mean_ranks, number_rows
from tests import brute

EDGES = [(1, 2), (1, 3), (2, 3), (2, 5), (3, 1), (4, 3)]
EXPECTED_ROUNDS = {
    1: {1: 1.0, 2: 0.575, 3: 1.85, 4: 0.15},
    2: {1: 1.7225, 2: 0.575, 3: 0.946875, 4: 0.15},
    6: {1: 1.0258855, 2: 0.5960194, 3: 1.0068817, 4: 0.15},
    7: {1: 1.0058495, 2: 0.5860014, 3: 0.9668096, 4: 0.15},
    10: {1: 0.9455503, 2: 0.5583957, 3: 0.925175, 4: 0.15},
}


def _edges(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def test_rank_rounds_small_graph(spark, tmp_path):
    run = pr.pagerank(_edges(spark, EDGES), 10, run_dir=str(tmp_path / "run"))
    assert run.rounds == 10
    for k, want in EXPECTED_ROUNDS.items():
        got = {r["id"]: r["rank"] for r in run.ranks(k).collect()}
        assert set(got) == set(want)
        for i, v in want.items():
            assert got[i] == pytest.approx(v, abs=1e-6)


def test_rank_until_converged_stops_after_round_seven(spark, tmp_path):
    run = pr.pagerank(_edges(spark, EDGES), 10, run_dir=str(tmp_path / "run"), tolerance=0.10)
    assert run.rounds == 7


def test_resume_after_stop_gives_the_same_ranks(spark, tmp_path):
    edges = _edges(spark, EDGES + [(1, 2), (3, 3)])
    full = {r["id"]: r["rank"] for r in pr.pagerank(edges, 10, run_dir=str(tmp_path / "a")).ranks().collect()}
    partial = pr.pagerank(edges, 4, run_dir=str(tmp_path / "b"))
    assert partial.rounds == 4
    resumed = pr.pagerank(edges, 10, run_dir=str(tmp_path / "b"))
    got = {r["id"]: r["rank"] for r in resumed.ranks().collect()}
    assert got == pytest.approx(full)
    want = brute.pagerank(EDGES + [(1, 2), (3, 3)])[-1]
    assert got == pytest.approx(want)


def test_resume_from_adjacency_snapshot(spark, tmp_path):
    edges = EDGES + [(4, 4), (2, 3)]
    history = brute.pagerank(edges)
    snap = spark.createDataFrame(
        [(s, history[4][s], [d for (a, d) in edges if a == s]) for s in sorted({a for a, _ in edges})],
        "id bigint, rank double, links array<bigint>")
    run = pr.resume_from_adjacency(snap, 4, 10, run_dir=str(tmp_path / "r"))
    got = {r["id"]: r["rank"] for r in run.ranks().collect()}
    assert got == pytest.approx(history[10])


def test_rank_properties_random_graphs(spark, tmp_path):
    rng = random.Random(7)
    for trial in range(3):
        edges = [(rng.randrange(30), rng.randrange(40)) for _ in range(120)]
        want = brute.pagerank(edges, include_targets=bool(trial % 2))[-1]
        run = pr.pagerank(_edges(spark, edges), 10, run_dir=str(tmp_path / f"t{trial}"),
                          include_targets=bool(trial % 2))
        got = {r["id"]: r["rank"] for r in run.ranks().collect()}
        assert got == pytest.approx(want, rel=1e-9)
        assert min(got.values()) >= 0.15 - 1e-12
        assert sum(got.values()) <= len(got) + 1e-9


def test_empty_graph(spark, tmp_path):
    run = pr.pagerank(_edges(spark, []), 10, run_dir=str(tmp_path / "e"), tolerance=0.1)
    assert run.ranks().count() == 0


def test_single_step_and_contributions(spark):
    adjacency = linkgraph.build_adjacency(_edges(spark, EDGES))
    shares = {(r["src"], r["dst"]): r["share"] for r in pr.rank_contributions(adjacency).collect()}
    assert shares[(2, 5)] == 0.5 and shares[(4, 3)] == 1.0
    step = {r["id"]: r["rank"] for r in pr.rank_step(adjacency).collect()}
    assert step == pytest.approx(EXPECTED_ROUNDS[1])


def test_link_reports(spark):
    edges = _edges(spark, [(1, 2), (1, 2), (2, 1), (3, 3), (3, 1), (4, 9)])
    inl = {r["page_id"]: (r["in_links"], r["linking_pages"]) for r in linkgraph.in_link_counts(edges).collect()}
    assert inl == {2: (2, 1), 1: (2, 2), 3: (1, 0), 9: (1, 1)}
    assert sorted(tuple(r) for r in linkgraph.reciprocal_links(edges).collect()) == [(1, 2)]
    multi = sorted(tuple(r) for r in linkgraph.edge_multiplicity(edges).collect())
    assert multi == [(1, 2, 2, False), (3, 3, 1, True)]
    assert sorted(tuple(r) for r in linkgraph.dead_end_targets(edges).collect()) == [(9, 1)]


def test_number_rows_and_percentiles(spark):
    rng = random.Random(3)
    values = [rng.choice([0.15, 0.15, 0.15, rng.random() * 10]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v double")
    from pyspark.sql import functions as F
    numbered = number_rows(df.repartition(7), [F.col("v").desc(), F.col("id").asc()]).collect()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    assert [r["id"] for r in sorted(numbered, key=lambda r: r["pos"])] == order
    assert sorted(r["pos"] for r in numbered) == list(range(1, len(values) + 1))
    ps = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = {r["p"]: r["value"] for r in exact_percentiles(df, "v", ps).collect()}
    srt = sorted(values)
    for p in ps:
        import math
        k = max(1, math.ceil(p * len(values)))
        assert got[p] == srt[k - 1]
    ranked = {r["id"]: r["r"] for r in mean_ranks(df, "v", "r").collect()}
    for i, v in enumerate(values):
        below = sum(1 for x in values if x < v)
        ties = sum(1 for x in values if x == v)
        assert ranked[i] == pytest.approx(below + (ties + 1) / 2)
