"""Wikitext to numbered plain text, as one JVM-side column expression.

Markup nests and regular expressions do not, so nested constructs are removed
innermost first, in passes over a text until one changes nothing. The rules:

* comments, extension tags such as ``<ref>`` (with their content), templates
  and template parameters (nested), tables and page switches vanish;
* ``[[T]]`` gives ``T`` and ``[[T|L]]`` gives ``L``; letters touching ``]]``
  simply follow; category and file links vanish whole, captions included;
* ``[url label]`` vanishes with its label, bare URLs stay;
* bold and italic quotes vanish; ``<br>`` in any case is a line break and
  other tags keep only their body;
* each list item is one line without its marker; paragraphs, ``----`` and
  headings are separated by one blank line; a heading reads ``N. text`` with
  one counter per level (missing levels count 1, the first level is hidden,
  a counter advances when a section of exactly that level closes);
* white space runs collapse to one space, lines and the output are trimmed;
* character references and named HTML entities are decoded last; unknown
  entities stay as written.
"""

from __future__ import annotations

import html.entities
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.common import try_cast

# Link prefixes whose links are removed whole (Korean and English names).
CATEGORY_PREFIXES = ("분류", "Category")
FILE_PREFIXES = ("파일", "File", "Image")

# Extension tags removed together with their content.
EXTENSION_TAGS = (
    "ref", "references", "gallery", "math", "source", "syntaxhighlight", "poem", "timeline",
    "score", "templatedata", "imagemap", "inputbox", "categorytree", "ce", "chem", "hiero",
    "graph", "mapframe", "maplink", "includeonly",
)

# Named entities decoded: all of HTML, with the text of each.
NAMED_ENTITIES = {name[:-1]: text for name, text in html.entities.html5.items() if name.endswith(";")}

# Private markers used while laying out blocks; none can occur in decoded XML text.
_PARA = "\u0005"      # paragraph break (blank line)
_LINE = "\u0006"      # list item boundary (line break)
_BR = "\u0007"        # <br> line break
_HEAD_OPEN = "\u0001"  # start of a heading level tag
_HEAD_CLOSE = "\u0002"  # end of a heading level tag


def _once(c: Column, f: Callable[[Column], Column]) -> Column:
    """``f(c)`` with ``c`` computed once, however often ``f`` reads it."""
    return F.get(F.transform(F.array(c), f), 0)


def _replaced(c: Column, marks: tuple[str, ...], pattern: str, by: str = "") -> Column:
    """``c`` with each match of ``pattern`` replaced; ``marks`` are strings of which every match holds one.

    Looking for a string takes far less time than a regular expression, and most
    texts hold no mark of most patterns.
    """
    return _once(c, lambda t: F.when(
        reduce(or_, (t.contains(m) for m in marks)), F.regexp_replace(t, pattern, by)).otherwise(t))


def _entity_map() -> Column:
    pairs = []
    for name, text in sorted(NAMED_ENTITIES.items()):
        pairs += [F.lit(f"&{name};"), F.lit(text)]
    return F.create_map(*pairs)


def _code_point_text(cp: Column) -> Column:
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    as_text = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(valid, as_text)


def decode_entities(c: Column) -> Column:
    """Decode ``&#N;``, ``&#xH;`` and the named entities of :data:`NAMED_ENTITIES` in one pass."""
    return _once(c, lambda t: F.when(t.contains("&"), _decode_pieces(t)).otherwise(t))


def _decode_pieces(c: Column) -> Column:
    pieces = F.split(
        c, r"(?=&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{0,31});)|(?<=;)", -1)
    names = _entity_map()

    def decode_piece(p: Column) -> Column:
        dec = try_cast(F.regexp_extract(p, r"^&#([0-9]+);$", 1), "int")
        hexa = F.conv(F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);$", 1), 16, 10).cast("int")
        return (
            F.when(p.rlike(r"^&#[0-9]+;$"), F.coalesce(_code_point_text(dec), p))
            .when(p.rlike(r"^&#[xX][0-9a-fA-F]+;$"), F.coalesce(_code_point_text(hexa), p))
            .when(p.rlike(r"^&[A-Za-z][A-Za-z0-9]*;$"), F.coalesce(F.element_at(names, p), p))
            .otherwise(p)
        )

    return F.array_join(F.transform(pieces, decode_piece), "")


def _alternatives(names: tuple[str, ...]) -> str:
    return "|".join(names)


_EXTERNAL_LINK = r"\[(?:https?:|ftp:|mailto:|//)[^\[\]\s]*(?:[ \t][^\[\]\n]*)?\]"


def _remove_nested(c: Column, category_prefixes: tuple[str, ...], file_prefixes: tuple[str, ...]) -> Column:
    """Remove nested markup at any depth; a text has at most as many levels as opening marks."""
    tags = _alternatives(EXTENSION_TAGS)
    removed_links = _alternatives(tuple(category_prefixes) + tuple(file_prefixes))
    special_link = rf"\[\[[ \t]*(?i:{removed_links})[ \t]*:[^\[\]]*\]\]"

    def innermost(c: Column) -> Column:
        c = _replaced(c, ("</",), rf"(?is)<({tags})\b[^<>]*>(?:(?!<\1\b).)*?</\1[ \t]*>")
        c = _replaced(c, ("[http", "[ftp:", "[mailto:", "[//"), _EXTERNAL_LINK)
        c = _replaced(c, ("{{{",), r"\{\{\{[^{}]*\}\}\}")
        c = _replaced(c, ("{{",), r"\{\{[^{}]*\}\}")
        c = _replaced(c, ("{|",), r"(?s)\{\|(?:(?!\{\||\|\}).)*+\|\}")
        c = _replaced(c, ("[[",), special_link)
        c = _replaced(c, ("[[",), r"\[\[[^\[\]|]*\|([^\[\]]*)\]\]", "$1")
        return _replaced(c, ("[[",), r"\[\[([^\[\]|]*)\]\]", "$1")

    def step(state: Column) -> Column:
        changed = F.transform(F.array(innermost(state["t"])), lambda t: F.struct(
            t.alias("t"), (t == state["t"]).alias("done")))
        return F.when(state["done"], state).otherwise(F.get(changed, 0))

    def passes(t: Column) -> Column:
        marks = F.octet_length(t) - F.octet_length(F.replace(F.replace(F.replace(t, F.lit("{")), F.lit("[")), F.lit("<")))
        levels = F.sequence(F.lit(0), marks)
        return F.aggregate(levels, F.struct(t.alias("t"), F.lit(False).alias("done")), lambda state, _: step(state),
                           lambda state: state["t"])

    return _once(c, passes)


_HEADING = r"^(={1,6})[ \t]*(.+?)[ \t]*\1$"


def _classify_line(t: Column) -> Column:
    """``t`` (a trimmed line, as a lambda variable) with its heading marks, if any."""
    return F.struct(t.alias("t"), F.regexp_extract(t, _HEADING, 1).alias("eq"),
                    F.regexp_extract(t, _HEADING, 2).alias("head"))


def _line_piece(x: Column) -> Column:
    """Render one classified line as text plus block markers."""
    t, eq = x["t"], x["eq"]
    return (
        F.when(t == "", F.lit(_PARA))
        .when(eq != "", F.concat(F.lit(_PARA + _HEAD_OPEN), F.length(eq).cast("string"), F.lit(_HEAD_CLOSE),
                                 x["head"], F.lit(_PARA)))
        .when(t.startswith("----"), F.concat(F.lit(_PARA), F.regexp_replace(t, r"^-{4,}[ \t]*", ""), F.lit(" ")))
        .when(t.rlike(r"^[*#:;]"),
              F.concat(F.lit(_LINE), F.regexp_replace(t, r"^[*#:;]+[ \t]*", ""), F.lit(_LINE)))
        .otherwise(F.concat(t, F.lit(" ")))
    )


def _layout(t: Column) -> Column:
    lines = F.transform(F.split(t, "\n", -1), lambda line: F.regexp_replace(line, r"^[ \t]+|[ \t]+$", ""))
    return F.array_join(F.transform(F.transform(lines, _classify_line), _line_piece), "")


def _number_headings(levels: Column) -> Column:
    """Heading number prefixes (``"1.1. "``, or ``""`` for level 1) for a sequence of levels."""
    init = F.struct(
        F.array().cast("array<int>").alias("open"),
        F.array().cast("array<int>").alias("c"),
        F.array().cast("array<string>").alias("out"),
    )

    def step(acc: Column, lvl: Column) -> Column:
        closed = F.filter(acc["open"], lambda m: m >= lvl)
        bumped = F.transform(acc["c"], lambda x, i: x + F.when(F.array_contains(closed, i + 1), 1).otherwise(0))
        resized = F.when(F.size(bumped) >= lvl, F.slice(bumped, 1, lvl)).otherwise(
            F.concat(bumped, F.array_repeat(F.lit(1), lvl - F.size(bumped))))
        label = F.when(lvl >= 2, F.concat(
            F.array_join(F.transform(F.slice(resized, 2, lvl - 1), lambda x: x.cast("string")), "."),
            F.lit(". "))).otherwise(F.lit(""))
        return F.struct(
            F.concat(F.filter(acc["open"], lambda m: m < lvl), F.array(lvl)).alias("open"),
            resized.alias("c"),
            F.concat(acc["out"], F.array(label)).alias("out"),
        )

    return F.aggregate(levels, init, step, lambda acc: acc["out"])


def _strip_markup(t: Column, category_prefixes, file_prefixes) -> Column:
    t = _replaced(t, ("\r",), r"\r\n?", "\n")
    t = _replaced(t, ("<!--",), r"(?s)<!--.*?(?:-->|$)")
    tags = _alternatives(EXTENSION_TAGS)
    t = _replaced(t, ("/>",), rf"(?i)<(?:{tags})\b[^<>]*/>")
    t = _replaced(t, ("''",), r"'''''|'''|''")
    t = _remove_nested(t, category_prefixes, file_prefixes)
    t = _replaced(t, ("__",), r"__[\p{Lu}\p{Lo}]+__")
    t = _replaced(t, ("<",), r"(?i)</?br\b[^<>]*>", _BR)
    t = _replaced(t, ("<",), r"</?[A-Za-z][A-Za-z0-9]*(?:[ \t\n][^<>]*)?/?>")
    return _replaced(t, ("\t", "\u000B", "\u000C"), r"[\t\u000B\u000C]", " ")


def _resolve_markers(laid_out: Column) -> Column:
    s = F.regexp_replace(laid_out, f"[ {_LINE}{_BR}]*{_PARA}[ {_PARA}{_LINE}{_BR}]*", _PARA)
    s = F.regexp_replace(s, f"[ {_LINE}{_BR}]*[{_LINE}{_BR}][ {_LINE}{_BR}]*", "\n")
    s = F.replace(s, F.lit(_PARA), F.lit("\n\n"))
    s = _replaced(s, ("  ",), r" {2,}", " ")
    return F.regexp_replace(s, r"(?m)^ +| +$", "")


_HEAD_TAG = f"{_HEAD_OPEN}([1-6]){_HEAD_CLOSE}"


def with_plain_text(df: DataFrame, source: str, target: str,
                    category_prefixes: tuple[str, ...] = CATEGORY_PREFIXES,
                    file_prefixes: tuple[str, ...] = FILE_PREFIXES) -> DataFrame:
    """Add column ``target`` with the plain text of wikitext column ``source``.

    The conversion runs as a few projections so that each intermediate text
    is computed once even where the next step reads it several times.
    """
    tmp = f"_{target}_text"
    chunks, levels = f"_{target}_chunks", f"_{target}_levels"
    staged = df.withColumn(tmp, _resolve_markers(_layout(
        _strip_markup(F.col(source), category_prefixes, file_prefixes))))
    staged = staged.withColumn(chunks, F.split(F.col(tmp), _HEAD_TAG, -1)).withColumn(
        levels, F.transform(F.regexp_extract_all(F.col(tmp), F.lit(_HEAD_TAG), F.lit(1)),
                            lambda x: x.cast("int")))
    numbered = F.concat(
        F.get(F.col(chunks), 0),
        F.array_join(F.zip_with(_number_headings(F.col(levels)), F.slice(F.col(chunks), 2, F.size(F.col(chunks))),
                                lambda n, ch: F.concat(n, ch)), ""),
    )
    out = staged.withColumn(tmp, F.regexp_replace(F.regexp_replace(numbered, r"(?m) +$", ""), r"^\s+|\s+$", "")).drop(chunks, levels)
    return out.withColumn(target, decode_entities(F.col(tmp))).drop(tmp)
