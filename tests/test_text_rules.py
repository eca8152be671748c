"""Plain-text conversion and text measures on small hand-written inputs."""

import pytest

from linkloom.functions.text import strip_emoji, tokens, utf16_length
from linkloom.functions.wikitext import with_plain_text

CASES = [
    ("'''bold''' and ''italic''", "bold and italic"),
    ("[[Cat]]s and [[Dog|hounds]]", "Cats and hounds"),
    ("a [http://example.org label] b", "a b"),
    ("see http://example.org/x", "see http://example.org/x"),
    ("a {{x|{{y}}}} b<!-- c --><ref>d</ref>", "a b"),
    ("a [[Category:X]] [[분류:Y]] [[File:p.png|see [[Q]]]] b", "a b"),
    ("[[파일:p.png]] keep [[Z]]", "keep Z"),
    ("&#65; &amp; &nosuch; &#x48;", "A & &nosuch; H"),
    ("* a\n* b", "a\nb"),
    ("a<BR>b <span>c</span>", "a\nb c"),
    ("a\n----\nb", "a\n\nb"),
    ("a __NOTOC__\n{|\n| cell\n|}", "a"),
    ("i\n== A ==\nx\n=== B ===\ny", "i\n\n1. A\n\nx\n\n1.1. B\n\ny"),
    ("== a ==\n=== b ===\n== c ==\n==== d ====\n=== e ===", "1. a\n\n1.1. b\n\n2. c\n\n2.1.1. d\n\n2.1. e"),
    ("== a ==\n==== b ====\n=== c ===", "1. a\n\n1.1.1. b\n\n1.1. c"),
    ("[[파일:[[A|B]].png|thumb|cap [[C]]]]\n\n=== [[D]] ===\nx", "1.1. D\n\nx"),
    ("one\ntwo\n\nthree", "one two\n\nthree"),
    ("  spaced   out  ", "spaced out"),
    ("<ref name=\"a\"/>kept <ref>gone</ref>", "kept"),
]


def test_plain_text_rules(spark):
    df = spark.createDataFrame(CASES, "w string, expected string")
    rows = with_plain_text(df, "w", "out").collect()
    for r in rows:
        assert r["out"] == r["expected"], r["w"]


def test_plain_text_keeps_nulls(spark):
    df = spark.createDataFrame([(None,)], "w string")
    assert with_plain_text(df, "w", "out").first()["out"] is None


def test_text_measures(spark):
    df = spark.createDataFrame([("a😀가",), ("#1* 한글 ☀️x",), ("",)], "s string")
    rows = df.select(utf16_length("s").alias("n"), strip_emoji("s").alias("clean"),
                     tokens("s").alias("toks")).collect()
    assert [r["n"] for r in rows] == [4, 10, 0]
    assert [r["clean"] for r in rows] == ["a가", "#1* 한글 x", ""]
    assert rows[0]["toks"] == ["a", "가"]
    assert rows[1]["toks"] == ["1", "한글", "x"]


@pytest.mark.parametrize("text,expected", [("Hello, WORLD!  hello", ["hello", "world", "hello"]),
                                           ("\t  ", []), ("x2y 3", ["x2y", "3"])])
def test_tokens(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(tokens("s").alias("t")).first()["t"] == expected
