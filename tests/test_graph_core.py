"""Groups of pages that reach each other against a search from every page."""

import random
from collections import Counter, defaultdict

import pytest

from linkloom.operators.graphcore import link_graph_core
from linkloom.plans import ranking
from tests.conftest import data_dir


def reached(out, start):
    seen, todo = set(start), list(start)
    while todo:
        for other in out[todo.pop()] - seen:
            seen.add(other)
            todo.append(other)
    return seen


def plain_core(pages, links):
    out, into, group = defaultdict(set), defaultdict(set), {}
    for s, t in links:
        out[s].add(t)
        into[t].add(s)
    pages = sorted(set(pages) | set(out) | set(into))
    for p in pages:
        if p not in group:
            group |= dict.fromkeys(reached(out, [p]) & reached(into, [p]), p)
    size = Counter(group.values())
    core = min(size, key=lambda g: (-size[g], g), default=None)
    members = [p for p in pages if group[p] == core]
    after, ahead = reached(out, members), reached(into, members)
    part = lambda p: "core" if group[p] == core else "in" if p in ahead else "out" if p in after else "apart"
    return sorted((p, group[p], size[group[p]], part(p)) for p in pages)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_core_of_the_wiki(spark, name):
    d = data_dir(name)
    links = [tuple(r) for r in ranking.redirect_resolved_edges(spark, d).select("src", "dst").collect()]
    pages = [r["page_id"] for r in ranking.articles_without_redirects(spark, d).collect()]
    got = sorted(map(tuple, ranking.link_graph_core(spark, d).collect()))
    assert got == plain_core(pages, links)


def test_cores_of_small_graphs(spark):
    draw = random.Random(4)
    rings = [(a, b) for r in ([9, 4, 7], [1, 8], [20, 21, 22], [30, 31]) for a, b in zip(r, r[1:] + r[:1], strict=True)]
    graphs = [
        ([], []), ([3, 2], []), ([5], [(1, 1), (2, 3), (3, 4)]),
        ([50], [*rings, *rings, (1, 9), (7, 20), (31, 22), (40, 30), (22, 41), (42, 41)]),
        ([], [(draw.randrange(60), draw.randrange(60)) for _ in range(75)]),
    ]
    for pages, links in graphs:
        got = link_graph_core(spark.createDataFrame([(p,) for p in pages], "page_id bigint"),
                              spark.createDataFrame(links, "src bigint, dst bigint"))
        assert sorted(map(tuple, got.collect())) == plain_core(pages, links)
