"""Releases in place, movements between rankings, deliveries to a search index, and the index in segments."""

import json
import random
from collections import Counter

import pytest

from linkloom.operators import delivery, features, movements, search, segments
from linkloom.plans import documents, ranking, releases, run
from linkloom.plans.inputs import WikiRun
from linkloom.sources.releases import read_release, release, released_versions
from tests.conftest import data_dir


def test_readers_keep_the_last_table_until_the_next_is_complete(spark, tmp_path):
    place = str(tmp_path / "table")
    assert read_release(spark, place) is None
    first, second = (spark.createDataFrame(rows, "id bigint, x double") for rows in ([(1, 1.0), (2, None)], [(3, 0.5)]))
    assert release(first, place)
    reading = read_release(spark, place)
    failing = spark.range(5).selectExpr("id", "if(id = 3, raise_error('stopped'), 0.5D) AS x")
    with pytest.raises(Exception, match="stopped"):
        release(failing, place)
    assert sorted(map(tuple, read_release(spark, place).collect())) == [(1, 1.0), (2, None)]
    assert not release(first.orderBy("id", ascending=False), place)  # the same rows in another order
    assert release(second, place) and len(released_versions(spark, place)) == 2
    assert read_release(spark, place).collect() == second.collect()
    assert reading.count() == 2  # a reader that had started still finds its files
    assert release(first, place) and read_release(spark, place).count() == 2


def test_ranking_changes(spark):
    old = spark.createDataFrame([(1, "a", 9.0), (2, "b", 5.0), (3, "c", 5.0 + 1e-12), (4, "d", 1.0)], "id bigint, title string, rank double")
    new = spark.createDataFrame([(2, "b2", 9.0), (1, "a", 8.0), (3, "c", 7.0), (5, "e", 0.1)], "id bigint, title string, rank double")
    assert sorted(map(tuple, movements.ranking_changes(old, new).collect())) == [
        (1, "a", 1, 2, "down"), (2, "b2", 2, 1, "up"), (3, "c", 2, 3, "down"), (4, "d", 4, None, "gone"), (5, "e", None, 4, "new")]


def test_ranking_is_released_over_the_last(spark, tmp_path):
    d, place = data_dir("sf0.01"), str(tmp_path / "ranking")
    whole = ranking.article_ranking(spark, d)
    first = releases.release_ranking(whole.where("id % 5 > 0"), place).collect()
    assert {r["change"] for r in first} == {"new"}
    moved = releases.release_ranking(whole, place).collect()
    assert Counter(map(tuple, read_release(spark, place).collect())) == Counter(map(tuple, whole.collect()))
    ranks = {r["id"]: round(r["rank"], 9) for r in whole.collect()}
    for r in moved:
        assert r["new_pos"] == 1 + sum(x > ranks[r["id"]] for x in ranks.values())
        assert (r["change"] == "new") == (r["id"] % 5 == 0)


def picky(batch):
    """Refuses some documents, breaks on others and answers wrongly on batches with id 30. Made up for the test."""
    if any(a.page_id == 20 for a in batch):
        raise OSError("connection reset")
    if len(batch) > 1 and any(a.page_id == 30 for a in batch):
        return []
    return [None if a.page_id % 7 else "no sevens" for a in batch]


def test_one_document_does_not_hold_up_others(spark):
    actions = spark.createDataFrame([(k, "{}", "{}") for k in range(1, 50)], "page_id bigint, action string, source string")
    got = {r["page_id"]: (r["status"], r["reason"]) for r in delivery.deliver(actions, picky, batch_size=8).collect()}
    want = {k: ("accepted", None) if k % 7 else ("refused", "no sevens") for k in range(1, 50)}
    assert got == {**want, 20: ("refused", "OSError: connection reset")}


def test_delivery_of_search_documents(spark, tmp_path):
    d = data_dir("sf0.01")
    docs = {r["page_id"]: r for r in documents.search_documents(spark, d).collect()}
    limit = sorted(len(r["description"]) for r in docs.values())[-20]

    def receiver(batch):
        return ["long" if len(json.loads(a.source).get("description", "")) > limit else None for a in batch]

    run_, held = WikiRun(spark, d), str(tmp_path / "held")
    for k in range(2):  # a second delivery leaves each document once
        releases.deliver_documents(run_, str(tmp_path / f"out{k}"), receiver, held_at=held)
    refused = {p for p, r in docs.items() if len(r["description"]) > limit}
    outcome = {r["page_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out1/delivery")).collect()}
    assert outcome == {p: "long" if p in refused else None for p in docs} and refused
    assert sorted(r["page_id"] for r in read_release(spark, held).collect()) == sorted(set(docs) - refused)
    assert len(released_versions(spark, held)) == 1
    without_page = Counter(map(tuple, documents.search_document_rejects(spark, d).collect()))
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "out1/rejects")).collect())) == without_page + Counter(
        (p, "long") for p in refused)
    assert {r["status"] for r in releases.search_index_delivery(spark, d).collect()} <= {"accepted", "refused"}


def test_default_receiver_measures_bytes():
    rows = [delivery.Action(k, "{}", json.dumps({"description": t})) for k, t in enumerate(["가" * 10_922, "가" * 10_923, ""])]
    assert delivery.description_limit([*rows, delivery.Action(9, "{}", "{}")]) == [None, "description_too_long", None, None]


def test_index_in_segments_equals_a_new_one(spark, tmp_path):
    rng, place = random.Random(4), str(tmp_path / "terms")
    now = {}

    def table(ids):
        return spark.createDataFrame([(k, *now[k]) for k in ids], "page_id bigint, title string, description string")

    def text(n):
        return " ".join(rng.choices(["가나", "b", "C", "dd", "5"], k=n))

    for size in (40, 6, 3, 5, 2):
        batch = rng.sample(range(60), size)
        now.update({k: (text(1), text(rng.randint(0, 6))) for k in batch})
        gone = [k for k in list(now) if k % 13 == size and k not in batch]
        for k in gone:
            del now[k]
        segments.add_documents(table(batch), place, spark.createDataFrame([(k,) for k in gone], "page_id bigint"))
        want = Counter(map(tuple, search.term_index(table(now)).collect()))
        assert Counter(map(tuple, segments.read_terms(spark, place).collect())) == want
    assert 1 < len(segments.segment_list(spark, place)) < 5
