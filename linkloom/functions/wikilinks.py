"""Links and category names written in wikitext."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.titles import normalize_title

# [[title]] or [[title|label]], with the letters that follow the closing brackets.
LINK = r"\[\[([^\[\]|\r\n]*)(?:\|([^\[\]]*))?\]\](\p{L}*)"
# [[Category:name]] or [[Category:name|sort key]], in Korean or English.
CATEGORY = r"\[\[(?:분류|Category):([^\[\]|]*)(?:\|[^\[\]]*)?\]\]"


def without_comments(wikitext: Column | str) -> Column:
    """The text without ``<!-- ... -->``; an unclosed comment stays."""
    return F.regexp_replace(wikitext, r"(?s)<!--.*?-->", "")


def _one_space(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, r"[ \t\r\n]+", " "))


def page_links(wikitext: Column | str) -> Column:
    """Array of links as written, each with its trailing letters."""
    return F.regexp_extract_all(without_comments(wikitext), F.lit(LINK), F.lit(0))


def link_title(link: Column | str) -> Column:
    """Title a link points to: the part before ``#``, underscores as spaces, trimmed."""
    written = F.substring_index(F.regexp_extract(link, LINK, 1), "#", 1)
    return F.regexp_replace(normalize_title(written), r"^[ \t]+|[ \t]+$", "")


def link_anchor(link: Column | str) -> Column:
    """Words a reader sees: the label, or else the title as written, and the letters right after the link."""
    label = F.when(F.instr(link, "|") > 0, F.regexp_extract(link, LINK, 2)).otherwise(F.regexp_extract(link, LINK, 1))
    return _one_space(F.regexp_replace(F.concat(label, F.regexp_extract(link, LINK, 3)), "'{2,}", ""))


def page_categories(wikitext: Column | str) -> Column:
    """Array of the distinct category names of a page; white space and underscores become single spaces."""
    names = F.regexp_extract_all(without_comments(wikitext), F.lit(CATEGORY), F.lit(1))
    tidy = F.transform(names, lambda n: _one_space(normalize_title(n)))
    return F.array_distinct(F.filter(tidy, lambda n: n != ""))
