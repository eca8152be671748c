"""Search scores and the whole index run against plain Python over the search documents."""

import json
import math
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from linkloom.operators import features, search
from linkloom.plans import documents, ranking, run
from linkloom.sources.textfiles import adjacency_line, read_adjacency, read_keyed_json, read_tsv, write_keyed_json
from tests import brute
from tests.conftest import data_dir, plan

FEATURES = ("score", "pageview", "editcount", "descriptionsize")


def _tokens(text):
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text or "")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = data_dir(request.param)
    docs = {r["page_id"]: r.asDict() for r in documents.search_documents(spark, d).collect()}
    return d, docs, {p: Counter(_tokens(r["title"]) + _tokens(r["description"])) for p, r in docs.items()}


def _composite(docs):
    top = {f: max(math.log1p(r[f]) for r in docs.values()) for f in FEATURES}
    return {p: sum(0.25 * math.log1p(r[f]) / top[f] for f in FEATURES if top[f]) for p, r in docs.items()}


def test_composite_scores(spark, case):
    d, docs, _ = case
    assert dict(map(tuple, documents.composite_scores(spark, d).collect())) == pytest.approx(_composite(docs))


def test_terms(spark, case):
    d, docs, index = case
    got = {(r["term"], r["page_id"]): r["tf"] for r in documents.term_index(spark, d).collect()}
    assert got == {(t, p): n for p, terms in index.items() for t, n in terms.items()}
    df, cf = Counter(), Counter()
    for terms in index.values():
        df.update(terms.keys())
        cf.update(terms)
    rows = documents.term_document_frequency(spark, d).collect()
    assert {r["term"]: (r["df"], r["cf"]) for r in rows} == {t: (df[t], cf[t]) for t in df}
    assert {r["term"]: r["idf"] for r in rows} == pytest.approx(
        {t: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for t, n in df.items()})


def test_words_are_counted_in_the_row_of_their_page(spark):
    rows = [(1, "One two", "two, TWO three"), (1, "again", "two"), (2, None, "lost"), (3, "", "?"), (None, "x", "x y")]
    index = search.term_index(spark.createDataFrame(rows, "page_id bigint, title string, description string"))
    moved = [line for line in plan(index).splitlines() if "Exchange" in line]
    assert len(moved) == 1 and "hashpartitioning(page_id" in moved[0]  # texts by page, never one row per word
    assert Counter(map(tuple, index.collect())) == Counter([
        ("one", 1, 1), ("two", 1, 4), ("three", 1, 1), ("again", 1, 1), ("x", None, 2), ("y", None, 1)])


def test_no_task_keeps_a_table_of_words_by_page(spark):
    docs = spark.createDataFrame([(1, "a b", "b"), (2, "b", "c")], "page_id bigint, title string, description string")
    index = search.term_index(docs)
    assert " HashAggregate(" not in plan(index)
    found = search.term_statistics(index, docs).select("term", "df", "cf").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 1), ("b", 2, 3), ("c", 1, 1)]


def test_keyword_search(spark, case):
    d, docs, index = case
    lengths = {p: sum(terms.values()) for p, terms in index.items() if terms}
    mean = sum(lengths.values()) / len(lengths)
    pages = defaultdict(list)
    for p, terms in index.items():
        for t in terms:
            pages[t].append(p)
    composite = _composite(docs)
    want, unanswered = Counter(), Counter()
    for q in brute.rows(d, "search_queries"):
        terms, scores = set(_tokens(q["query_text"])), Counter()
        for t in terms:
            n = len(pages[t])
            idf = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
            for p in pages[t]:
                tf = index[p][t]
                scores[p] += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths[p] / mean))
        best = sorted((-round(s * (1 + composite[p]), 9), p) for p, s in scores.items())[:10]
        want.update((q["query_id"], k, -s) for k, (s, _) in enumerate(best, 1))
        if not best:
            unanswered[q["query_id"], q["query_text"], "no_match" if terms else "no_terms"] += 1
    got = Counter((r["query_id"], r["pos"], round(r["score"], 9)) for r in documents.keyword_search(spark, d).collect())
    assert [k[:2] for k in sorted(got.elements())] == [k[:2] for k in sorted(want.elements())]
    assert [k[2] for k in sorted(got.elements())] == pytest.approx([k[2] for k in sorted(want.elements())])
    assert Counter(map(tuple, documents.search_queries_without_results(spark, d).collect())) == unanswered


def test_blocks_that_cannot_reach_the_top_stay_closed(spark):
    """Made-up pages: a common word on all of them, a rare one on some, and popularity that sets few apart."""
    rows = [(w, p, 1 + (p * n) % 3) for p in range(6000) for w, n in [("common", 7), ("rare", 5)] if w == "common" or p % 40 == 0]
    index = spark.createDataFrame(rows, "term string, page_id bigint, tf bigint")
    docs = index.select("page_id").distinct()
    composite = docs.selectExpr("page_id", "IF(page_id % 100 = 3, 0.9D, page_id % 10 / 100D) AS composite")
    blocks = search.posting_blocks(docs, index, composite).checkpoint()
    queries = spark.createDataFrame([(1, "common"), (2, "rare common"), (3, "Common, COMMON"), (4, "none")], "query_id int, query_text string")
    terms = spark.createDataFrame([("common", "common"), ("common rare", "common"), ("common rare", "rare")], "terms string, term string")
    opened = search.needed_blocks(terms, blocks, 10).join(terms, "terms").join(blocks, ["term", "block"])
    read = {r["terms"]: r["n"] for r in opened.groupBy("terms").agg(F.sum(F.size("postings")).alias("n")).collect()}
    assert read["common"] < 600 and read["common rare"] < 6150
    every = blocks.select("term", F.inline("postings"))
    for query, words in [(1, ["common"]), (2, ["common", "rare"]), (3, ["common"])]:
        scores = every.where(F.col("term").isin(words)).groupBy("page_id").agg(
            (F.sum("part") * (1 + F.first("composite"))).alias("score")).orderBy(F.desc("score"), "page_id").limit(10).collect()
        got = search.keyword_search(queries, blocks).where(F.col("query_id") == query).orderBy("pos").collect()
        assert [r["page_id"] for r in got] == [r["page_id"] for r in scores]


def test_a_query_meets_pages_in_few_blocks(spark):
    """Made-up pages, all equally popular: what a query has to be matched with does not grow with every hundred pages."""
    index = spark.range(6000).selectExpr("explode(array('left', 'right')) AS term", "id AS page_id", "1 + id % 7 AS tf")
    docs = index.select("page_id").distinct()
    blocks = search.posting_blocks(docs, index, docs.selectExpr("page_id", "0.5D AS composite")).checkpoint()
    terms = spark.createDataFrame([("left right", "left"), ("left right", "right")], "terms string, term string")
    assert search.needed_blocks(terms, blocks, 10).count() == 1
    queries = spark.createDataFrame([(1, "right LEFT"), (2, "left"), (3, "neither")], "query_id int, query_text string")
    got = search.keyword_search(queries, blocks).orderBy("query_id", "pos").collect()
    assert [(r["query_id"], r["page_id"]) for r in got] == [(q, 6 + 7 * n) for q in (1, 2) for n in range(10)]


def test_whole_run_writes_every_part(spark, case, tmp_path):
    d, docs, _ = case
    out = str(tmp_path / "index")
    run.run_job(spark, "index", d, out, index="pages")
    actions = spark.read.parquet(f"{out}/actions").collect()
    assert {json.loads(a["action"])["index"]["_id"] for a in actions} == {str(p) for p in docs}
    for a in actions:
        assert json.loads(a["source"]) == {k: v for k, v in docs[a["page_id"]].items() if k != "page_id"}
    for part, rows in [("rejects", documents.search_document_rejects), ("quarantine/pages", ranking.page_quarantine),
                       ("quarantine/links", ranking.malformed_link_rows), ("stage-counts", ranking.stage_row_counts)]:
        assert Counter(map(tuple, spark.read.parquet(f"{out}/{part}").collect())) == Counter(
            map(tuple, rows(spark, d).collect()))
    run.run_job(spark, "merge", d, str(tmp_path / "merged"), into=f"{out}/documents")
    merged = spark.read.parquet(str(tmp_path / "merged"))
    assert {r["page_id"] for r in merged.collect()} == set(docs) and merged.count() == len(docs)


def test_text_outputs(spark, tmp_path):
    d = data_dir("odd")
    run.run_job(spark, "views", d, str(tmp_path / "views"))
    views = read_tsv(spark, str(tmp_path / "views"), "title string, pageview bigint").collect()
    assert dict(map(tuple, views)) == brute.view_totals(d)
    run.run_job(spark, "links-no-redirect-pairs", d, str(tmp_path / "links"))
    pairs = {r[:2] for r in brute.redirects(d)}
    want = Counter((f, t or "", n) for f, t, n in brute.links_ns0(d) if (f, t) not in pairs)
    links = read_tsv(spark, str(tmp_path / "links"), "from_id bigint, to_title string, ns int").collect()
    assert Counter(map(tuple, links)) == want
    with pytest.raises(Exception, match="(?i)exists"):
        run.run_job(spark, "views", d, str(tmp_path / "views"))


def test_keyed_json_and_adjacency_come_back(spark, tmp_path):
    rows = [(1, "a\tb", 1.5), (2, 'q"\n', None), (3, None, 0.0)]
    df = spark.createDataFrame(rows, "id bigint, name string, x double")
    write_keyed_json(df, str(tmp_path / "json"), "id", ["name", "x"])
    back = read_keyed_json(spark, str(tmp_path / "json"), "id", "name string, x double")
    assert sorted(map(tuple, back.collect())) == rows
    lists = [(1, 1.0, [2, 3]), (2, 0.15, [])]
    adjacency_line(spark.createDataFrame(lists, "id bigint, rank double, links array<bigint>")).write.text(
        str(tmp_path / "adjacency"))
    assert sorted(map(tuple, read_adjacency(spark, str(tmp_path / "adjacency")).collect())) == lists


def test_bulk_sender_gets_whole_batches(spark, tmp_path):
    actions = spark.createDataFrame([(i, f"a{i}", f"s{i}") for i in range(7)],
                                    "page_id bigint, action string, source string").coalesce(1)
    folder = str(tmp_path)

    def sender(lines):
        with open(f"{folder}/{lines[0]}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines))

    features.push_bulk(actions, sender, batch_size=3)
    sent = {p.name: p.read_text(encoding="utf-8").split("\n") for p in tmp_path.iterdir()}
    assert sent == {f"a{k}": [x for i in range(k, min(k + 3, 7)) for x in (f"a{i}", f"s{i}")] for k in (0, 3, 6)}
