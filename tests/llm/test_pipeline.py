"""Each stage of the corpus pipeline on a few made-up documents: what it drops, keeps and changes."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, others int, score string"
INSULT = "you are a stupid pathetic idiot and everybody hates you, worthless moron "


def prose(rng, n):
    return " ".join("".join(rng.choice("bcdfgaeiou") for _ in range(rng.randint(3, 9))) for _ in range(n))


def rows(docs):
    """Full rows; the last three columns have names that the operators use themselves."""
    return [(i, t, None, "web" if (i or 0) % 2 else None, None if t is None else len(t), "x", k, "s")
            for k, (i, t) in enumerate(docs)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose invented labels and benchmark the stages learn from and look for."""
    rng = random.Random(8)
    out = str(tmp_path_factory.mktemp("corpus"))
    exam = prose(rng, 30)
    docs = [(k, prose(rng, 40) + (" " + INSULT * 2 if k % 4 == 0 else "")) for k in range(400)]
    docs += [(1000, "before " + exam + " after"), (1001, None), (1002, ""), (1003, "word " * 20_000)]
    spark.createDataFrame(rows(docs), COLUMNS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int").write.parquet(
        f"{out}/labels.parquet")
    spark.createDataFrame([("q1", exam), (None, None)], "item_id string, text string").write.parquet(
        f"{out}/benchmark.parquet")
    return out


def test_each_row_is_judged_by_its_own_text(spark, folder):
    rng = random.Random(9)
    clean, toxic = prose(rng, 40), prose(rng, 40) + " " + INSULT * 2
    docs = [(-1, clean), (-1, toxic), (None, toxic), (None, clean), (-2, None), (-3, ""), (-4, clean), (-4, clean)]
    labelled = spark.read.parquet(f"{folder}/documents.parquet").withColumn("others", F.lit(-1))
    kept = corpus_pipeline.drop_toxic(spark, labelled.unionByName(spark.createDataFrame(rows(docs), COLUMNS)), folder)
    assert kept.columns == labelled.columns
    want = [r for r in rows(docs) if r[1] != toxic]
    assert sorted((tuple(r) for r in kept.where("others >= 0").collect()), key=lambda r: r[6]) == want


def test_one_row_stays_of_each_group_of_near_copies(spark, folder):
    rng = random.Random(10)
    a, b = prose(rng, 300), prose(rng, 300)
    docs = [(7, a), (5, a), (5, a), (5, b), (None, a), (None, b), (9, None), (8, ""), (8, ""), (6, "one two")]
    table = spark.createDataFrame(rows(docs), COLUMNS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table, folder)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(5, a), (5, b), (8, ""), (6, "one two")])


def test_an_id_on_two_texts_loses_neither(spark, folder):
    rng = random.Random(12)
    a, b, c = (prose(rng, 300) for _ in range(3))
    table = spark.createDataFrame(rows([(7, a), (5, a), (5, b), (3, b), (None, c), (None, c)]), COLUMNS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table, folder).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(a, 5), (b, 3), (c, None)])


def test_repeated_passages_go_and_documents_stay(spark, folder):
    rng = random.Random(11)
    passage = prose(rng, 90)
    docs = [(1, "first " + passage), (2, passage + " second"), (None, prose(rng, 50)), (3, None), (4, "")]
    table = spark.createDataFrame(rows(docs), COLUMNS)
    cut = {r["others"]: r for r in corpus_pipeline.cut_repeated_passages(spark, table, folder).collect()}
    assert [cut[k]["text"] or "" for k in range(5)] == ["first ", " second", docs[2][1], "", ""]
    assert [cut[k]["n_chars"] for k in range(3)] == [6, 7, len(docs[2][1])]


def test_passages_of_over_fifty_words_go_however_short_the_words(spark, folder):
    rng = random.Random(13)
    long, short = ([rng.choice("bcdfg") + rng.choice("aeiou") for _ in range(n)] for n in (51, 50))
    docs = [(1, "one " + " ".join(long) + " end"), (2, "two " + " ".join(long) + " stop"),
            (3, "three " + " ".join(short) + " end"), (4, "four " + " ".join(short) + " stop")]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows(docs), COLUMNS), folder)
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: "one  end", 2: "two  stop", 3: docs[2][1], 4: docs[3][1]}


def test_contaminated_rows_go(spark, folder):
    exam = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 'q1'").first()["text"]
    part = " ".join(exam.split()[5:15]).upper()
    docs = [(1, "a " + part + "!"), (1, "clean"), (None, part), (None, "clean"), (2, None), (3, ""), (4, part[:40])]
    table = spark.createDataFrame(rows(docs), COLUMNS)
    kept = corpus_pipeline.drop_contaminated(spark, table, folder)
    assert kept.columns == table.columns
    assert sorted(r["others"] for r in kept.collect()) == [1, 3, 4, 5, 6]


def test_stages_take_empty_tables(spark, folder):
    none = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).collect() == []


def test_whole_run(spark, folder):
    mixed = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert all(k % 4 for k in mixed if k < 400) and 1000 not in mixed
    assert {k for k in range(400) if k % 4} <= set(mixed)
    assert sum(r["taken"] for r in mixed.values()) == pytest.approx(
        spark.createDataFrame([(r["size"],) for r in mixed.values()], "n bigint").agg(F.sum("n")).first()[0], abs=3)
