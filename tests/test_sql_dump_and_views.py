"""SQL dump tuples and view-log parsing on small inputs, and view and edit jobs against plain Python."""

from collections import Counter

from pyspark.sql import functions as F

from linkloom.operators import features
from linkloom.plans import documents, reports
from linkloom.sources.sqldump import redirects_from_sql
from linkloom.sources.viewlog import parse_view_lines
from tests import brute
from tests.conftest import data_dir


def test_redirect_tuples_with_quotes_and_escapes(spark):
    # Made-up dump lines for the test: titles with ),( inside, escaped quotes and a NULL fragment.
    lines = [
        (0, "-- comment"),
        (1, "INSERT INTO `redirect` VALUES (1,0,'a),(b','',''),(2,0,'it\\'s','','frag'),(3,14,'X','',''),"
            "(4,0,'back\\\\slash \"q\"','',NULL);"),
        (2, "INSERT INTO `other` VALUES (9,0,'no','','');"),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = sorted(tuple(r) for r in redirects_from_sql(df).collect())
    assert got == [(1, "a),(b", 0), (2, "it's", 0), (4, 'back\\slash "q"', 0)]


def test_view_line_reasons(spark):
    lines = ["ko A 3 0", "ko A", "ko  5 0", "ko B - 0", "", "en C 7", "ko D 2 0 "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r["title"], r["views"], r["reason"]) for r in parse_view_lines(df).collect()]
    assert got == [("A", 3, None), ("A", None, "short"), ("", None, "no_title"), ("B", None, "bad_views"),
                   (None, None, "short"), ("C", 7, None), ("D", 2, None)]


def _as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_view_totals_match_plain_python(spark):
    for name in ["sf0.01", "odd"]:
        d = data_dir(name)
        assert _as_dict(documents.pageview_totals(spark, d), "title", "pageview") == brute.view_totals(d)
        assert _as_dict(documents.pageview_totals_by_project(spark, d), "title", "pageview") == \
            brute.view_totals(d, project="ko")
        assert _as_dict(documents.pageview_totals_dedup(spark, d), "title", "pageview") == \
            brute.view_totals(d, dedup=True)


def test_edit_counts_match_plain_python(spark):
    for name in ["sf0.01", "odd"]:
        d = data_dir(name)
        want = {}
        for title, revs in _group(brute.rows(d, "revisions")).items():
            want[title] = len(revs)
        assert _as_dict(documents.edit_counts(spark, d), "title", "editcount") == want


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r["title"], set()).add(r["rev_id"])
    return out


def test_features_join_small_case(spark):
    descs = spark.createDataFrame([(1, "A", "a😀가"), (2, "B C", "text")], "page_id bigint, title string, description string")
    views = features.pageview_totals(spark.createDataFrame(
        [("ko B_C 3 0",), ("ko B_C 4 0",), ("en B_C 1 0",), ("ko Gone 9 0",)], "line string").withColumn(
        "file_hour", F.lit(None).cast("timestamp")))
    edits = spark.createDataFrame([("A", 2), ("B C", 5)], "title string, editcount bigint")
    ranks = spark.createDataFrame([(1, 1.5), (7, 0.15)], "id bigint, rank double")
    feats = features.join_features(descs, views, edits)
    docs, rejects = features.join_scores(feats, ranks)
    got = sorted(tuple(r) for r in docs.collect())
    assert got == [(1, "A", "a가", 1.5, 4.0, 0.0, 2.0), (2, "B C", "text", 0.0, 4.0, 8.0, 5.0)]
    assert [tuple(r) for r in rejects.collect()] == [(7, "no_page")]
    unfilled = features.join_features(descs, views, edits, fill=False)
    _, rejects2 = features.join_scores(unfilled, ranks)
    assert sorted(tuple(r) for r in rejects2.collect()) == [(1, "missing_feature"), (7, "no_page")]


def test_one_description_per_page(spark):
    descs = spark.createDataFrame([(1, "A", "x"), (1, "B", "a"), (1, "B", "b"), (2, None, "y")],
                                  "page_id bigint, title string, description string")
    assert sorted(tuple(r) for r in features.one_per_page(descs).collect()) == [(1, "B", "b"), (2, None, "y")]


def test_malformed_view_lines_partition_the_log(spark):
    d = data_dir("odd")
    bad = reports.view_file_loads  # the audit must run on the odd table too
    assert bad(spark, d).count() > 0
    malformed = documents.malformed_view_lines(spark, d)
    total = len(brute.rows(d, "view_log"))
    counted = sum(1 for r in brute.rows(d, "view_log") if _counts(r["line"]))
    assert malformed.count() == total - counted
    assert Counter(r["reason"] for r in malformed.collect()).keys() <= {"short", "no_title", "bad_views"}


def _counts(line):
    import re
    f = line.split(" ")
    return len(f) >= 3 and f[1] != "" and re.fullmatch(r"[0-9]+", f[2]) is not None
