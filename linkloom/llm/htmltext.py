"""Main text of web pages: flat blocks, classified by their size, links and neighbours.

A page is read as a flat row of text blocks, cut at block-level tags. Each
block has its word count and link density, those of the blocks before and
after it, and what kind of element holds it. A decision tree trained on a few
labelled pages keeps the blocks of the article.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkloom.llm.htmlexamples import LABELLED_PAGES
from linkloom.llm.textblocks import blocks
from linkloom.sources.tables import read_table

# A comment, a raw-text element with all it holds, a tag, or text. Quotes count only around an attribute's value.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^\s>\"'][^\s>]*)|[^>=]|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|[^<]+|<",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

_INLINE = frozenset("""
a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
strike strong sub sup time tt u var wbr
""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset("article main".split())
_MAIN_TAG = re.compile(r"<(?:article|main)\b", re.IGNORECASE)
_OTHER = frozenset("aside button dialog fieldset footer form header menu nav select".split())
_MAIN_NAMES = re.compile(r"\b(article|content|entry|main|post|story|body[-_]?text)", re.IGNORECASE)
_OTHER_NAMES = re.compile(
    r"\b(ad|ads|advert\w*|banner|breadcrumb\w*|byline|comment\w*|consent|cookie\w*|disqus|footer|header|menu\w*|meta"
    r"|modal|nav\w*|newsletter|notice\w*|pagination|popup|promo\w*|recommend\w*|related|reply|replies|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|tags?|toolbar|widget\w*)(?![a-z])", re.IGNORECASE)


class Block:
    """One run of text without a block-level tag in it."""

    __slots__ = ("linked", "main", "other", "text", "words")

    def __init__(self, text: str, linked: int, main: bool, other: bool):
        self.text, self.linked, self.main, self.other = text, linked, main, other
        self.words = text.count(" ") + 1


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order; references are decoded and white space is one blank."""
    found: list[Block] = []
    open_: list[tuple[str, bool, bool]] = []  # element, inside main, inside something else
    parts: list[str] = []
    linked, link = 0, False
    found_main, elements = False, bool(_MAIN_TAG.search(page))

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append(Block(text, linked, *(open_[-1][1:] if open_ else (False, False))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        name = token[3]
        if name is None:
            piece = token[0]
            if piece[0] != "<" or piece == "<":
                parts.append(piece)
                linked += len(piece.split()) if link else 0
            elif token[1]:
                parts.append(" ")
            continue
        name, ends = name.lower(), bool(token[2])
        if name in _INLINE:
            link = not ends if name == "a" else link
            if name in ("br", "img", "wbr"):
                parts.append(" " if name != "wbr" else "")
            continue
        close()
        if name in _VOID:
            continue
        if ends:
            k = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if k is not None:
                del open_[k:]
            link = False
            continue
        if name == "p" and open_ and open_[-1][0] == "p":
            open_.pop()
        _, main, other = open_[-1] if open_ else ("", False, False)
        named = " ".join(x for m in _NAMED.findall(token[4]) for x in m if x)
        if name not in ("body", "html"):
            # An article's own header holds its title.
            other = other or (name in _OTHER and not (name == "header" and main)) or bool(
                named and _OTHER_NAMES.search(named))
            holds_text = name in _MAIN or bool(named and _MAIN_NAMES.search(named) and not _OTHER_NAMES.search(named))
            if not found_main and (name in _MAIN if elements else holds_text):
                # Whatever holds the article is no sidebar or form, even if its name speaks of one.
                found_main, other = True, False
            main = main or name in _MAIN or bool(named and _MAIN_NAMES.search(named))
        open_.append((name, main, other))
    close()
    return found


def block_features(page: list[Block]) -> np.ndarray:
    """Per block: words and link density of itself, the one before and the one after, then its place."""
    own = np.array([(min(b.words, 100), min(1.0, b.linked / b.words)) for b in page]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b.main, b.other) for b in page], float).reshape(-1, 2)
    any_main = np.full((len(page), 1), float(any(b.main and not b.other for b in page)))
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), place, any_main]) if page else (
        np.zeros((0, 9)))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | bool:
    """A decision tree as nested ``(feature, threshold, low side, high side)``, split by Gini impurity."""
    share = y.mean()
    if not depth or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] < threshold
            impurity = sum(side.sum() * y[side].mean() * (1 - y[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return bool(share >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def apply_tree(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, threshold, low, high = tree
    return np.where(x[:, feature] < threshold, apply_tree(low, x), apply_tree(high, x))


@lru_cache(maxsize=1)
def article_tree() -> tuple | bool:
    """The tree for the labelled pages, whose article blocks start with a plus sign."""
    pages = [text_blocks(page) for page in LABELLED_PAGES]
    kept = np.array([b.text.startswith("+") for page in pages for b in page])
    return grow_tree(np.vstack([block_features(page) for page in pages]), kept)


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The article's blocks with an empty line between them."""
    found = text_blocks(page) if page else []
    keep = apply_tree(tree, block_features(found))
    return "\n\n".join(b.text for b, kept in zip(found, keep, strict=True) if kept)


def extract_articles(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Columns ``keep`` of every page and ``text``, its main text.

    Null, empty and text-free pages give an empty text. Repeated pages keep
    their rows; markup cut off in the middle ends with the page.
    """
    tree = article_tree()
    schema = T.StructType([*(pages.schema[c] for c in keep), T.StructField("text", T.StringType())])

    def run(batches):
        for batch in blocks(batches, "_html"):
            found = [main_text(page, tree) for page in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found, pa.string())],
                                             names=schema.names)

    return pages.select(*keep, F.col(html_col).cast("string").alias("_html")).mapInArrow(run, schema)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
