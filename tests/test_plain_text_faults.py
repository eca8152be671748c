"""Plain text of nested and unusual markup. All wikitext is made up for these tests."""

import pytest

from linkloom.functions.wikitext import with_plain_text
from tests.conftest import plan

CASES = [
    ("a {{1|{{2|{{3|{{4|{{5|{{6}}}}}}}}}}}} b", "a b"),
    ("x [[A|[https://e.org y]]] z", "x z"),
    ("x [https://e.org a [https://f.org b] c] z", "x z"),
    ("k <ref>a {{b|<ref>c</ref>}}</ref> l", "k l"),
    ("''[https://e.org x]'' y", "y"),
    ("a<br clear=\"all\">b", "a\nb"),
    ("__목차__ a __NOTOC__ b", "a b"),
    ("&check; &#0000065; &unknown;", "✓ A &unknown;"),
    ("== {{gone}} ==\ntext", "1.\n\ntext"),
    ("unclosed {{a b", "unclosed {{a b"),
]


def test_markup_cases(spark):
    df = spark.createDataFrame([(k, c[0]) for k, c in enumerate(CASES)], "k int, t string")
    got = {r["k"]: r["out"] for r in with_plain_text(df, "t", "out").collect()}
    wrong = [(c[0], got[k], c[1]) for k, c in enumerate(CASES) if got[k] != c[1]]
    assert not wrong


@pytest.mark.parametrize("text", [None, ""])
def test_no_text(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert with_plain_text(df, "t", "out").first()["out"] == text


def test_marks_without_markup_stay(spark):
    text = "a {{ b [[ c </ d __ e & f /> g ' h [// i {| j"
    df = spark.createDataFrame([(text,)], "t string")
    assert with_plain_text(df, "t", "out").first()["out"] == text


def test_comments_are_looked_for_once(spark):
    df = spark.createDataFrame([("a",)], "t string")
    assert plan(with_plain_text(df, "t", "out")).count("<!--.*?") == 1
