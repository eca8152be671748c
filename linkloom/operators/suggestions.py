"""Help for readers and editors: suggestions while typing, corrected words, popularity by article, and missing links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import tokens
from linkloom.operators.ordering import top_per_group
from linkloom.operators.search import query_terms
from linkloom.session import checkpoint_root


def decoded_title(c: str) -> Column:
    """A requested title with its percent signs decoded once and ``_`` read as a space.

    ``+`` stays. A title stays as written if a percent sign has no two hex digits
    after it, or if the bytes are no valid UTF-8.
    """
    title = F.col(c)
    decoded = F.try_url_decode(F.replace(title, F.lit("+"), F.lit("%2B")))
    # The decoder puts U+FFFD for bytes that are no text; one that was in the title is no such sign.
    before = F.regexp_count(title, F.lit("(?i)�|%EF%BF%BD"))
    valid = ~title.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit("�")) == before)
    return F.translate(F.when(valid, decoded).otherwise(title), "_", " ")


def article_popularity(articles: DataFrame, names: DataFrame, views: DataFrame, revisions: DataFrame) -> DataFrame:
    """``page_id, title, direct_views, redirect_views, editcount`` of every article.

    ``names`` gives each title's article (``_title, _title_id, redirected``), ``views``
    the totals per requested title. Edits are distinct revisions of the page id.
    """
    asked = views.groupBy(decoded_title("title").alias("_asked")).agg(F.sum("pageview").alias("_views"))
    credited = asked.join(names, F.col("_asked") == F.col("_title")).groupBy("_title_id").agg(
        F.sum(F.when(~F.col("redirected"), F.col("_views"))).alias("_direct"),
        F.sum(F.when(F.col("redirected"), F.col("_views"))).alias("_via"))
    edits = revisions.select(F.col("page_id").alias("_edited"), "rev_id").distinct().groupBy("_edited").agg(
        F.count("rev_id").alias("_edits"))
    titled = articles.groupBy("page_id").agg(F.max("title").alias("title"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return titled.join(credited, F.col("page_id") == F.col("_title_id"), "left").join(
        edits, F.col("page_id") == F.col("_edited"), "left").select(
        "page_id", "title", count("_direct").alias("direct_views"), count("_via").alias("redirect_views"),
        count("_edits").alias("editcount"))


def title_suggestions(names: DataFrame, composite: DataFrame, k: int = 10) -> DataFrame:
    """``prefix, pos, page_id, composite``: per beginning of a name, the ``k`` most popular articles named so.

    ``names`` has ``page_id, name`` for every name of an article. Case and the width of
    blanks do not matter. Each task keeps its best ``k`` per prefix before the
    shuffle, so a letter that many names begin with moves few rows.
    """
    plain = F.trim(F.regexp_replace(F.lower("name"), r"[ \t\r\n]+", " "))
    spelled = names.select("page_id", plain.alias("_name")).where("_name <> ''").distinct().join(composite, "page_id")
    lengths = F.sequence(F.lit(1), F.length("_name"))
    begun = spelled.select("page_id", "composite", F.explode(
        F.transform(lengths, lambda n: F.substring(F.col("_name"), F.lit(1), n))).alias("prefix")).where(
        ~F.col("prefix").endswith(" "))
    order = [F.round("composite", 9).desc(), F.col("page_id").asc()]
    return top_per_group(begun.distinct(), ["prefix"], order, k).select(
        "prefix", F.col("pos").cast("int").alias("pos"), "page_id", "composite")


def _one_left_out(c: str) -> Column:
    """The word and all words that lack one of its letters."""
    word = F.col(c)
    return F.array_distinct(F.concat(F.array(word), F.transform(F.sequence(F.lit(1), F.length(word)), lambda k: F.concat(
        F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.length(word))))))


def _neighbours_swapped(a: str, b: str) -> Column:
    word = F.col(a)
    swapped = lambda k: F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.lit(1)),
                                 F.substring(word, k, F.lit(1)), F.substring(word, k + 2, F.length(word)))
    return F.exists(F.sequence(F.lit(1), F.length(word) - 1), lambda k: swapped(k) == F.col(b))


def word_corrections(queries: DataFrame, index: DataFrame, articles: DataFrame) -> DataFrame:
    """``word, queries, suggestion`` for each searched word that ``index`` lacks.

    The suggestion is the term on most ``articles`` (``page_id``) that is one slip
    away: a letter added, left out or replaced, or two neighbours swapped. Two such
    words agree once a letter is left out of one or both, which is how they meet.
    """
    asked = query_terms(queries).groupBy(F.col("term").alias("word")).agg(F.countDistinct("query_id").alias("queries"))
    unknown = asked.join(index.select(F.col("term").alias("word")).distinct(), "word", "left_anti")
    terms = index.join(articles.select("page_id").distinct(), "page_id", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("pages"))
    slips = unknown.where(F.length("word") > 1).select("word", F.explode(_one_left_out("word")).alias("_rest")).join(
        terms.select("term", "pages", F.explode(_one_left_out("term")).alias("_rest")), "_rest")
    near = (F.levenshtein("word", "term") == 1) | (
        (F.length("word") == F.length("term")) & _neighbours_swapped("word", "term"))
    best = slips.where(near).groupBy("word").agg(F.min(F.struct((-F.col("pages")).alias("less"), "term")).alias("best"))
    return unknown.join(best, "word", "left").select("word", "queries", F.col("best.term").alias("suggestion"))


def link_suggestions(pages: DataFrame, articles: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, target_id, mentions``: articles that a page's description names without a link to them.

    ``pages`` has ``page_id, description``, ``articles`` ``page_id, title`` and ``links``
    ``src, dst``. Only words count, not case, signs or blanks. ``mentions`` is the number
    of places where a title of the article begins.

    The first two words of all titles tell where in a text a title may begin and how
    many words it may have. Only these stretches are cut out and looked up, so titles
    of any length cost no more than the places where they can stand. Places and titles
    meet by a hash of these words, which is far smaller; the lookup settles what is named.
    """
    checkpoint_root(pages.sparkSession)
    titles = articles.select(F.col("page_id").alias("target_id"), tokens("title").alias("_words")).where(
        F.size("_words") > 0).select(
        "target_id", F.array_join("_words", " ").alias("_name"), F.size("_words").alias("_size"),
        F.hash(F.array_join(F.slice("_words", 1, 2), " ")).alias("_start")).distinct().checkpoint()
    # Stored before the join, so that Spark can split the places of a common word.
    starts = titles.groupBy("_start").agg(F.collect_set("_size").alias("_sizes")).checkpoint()
    texts = pages.select("page_id", tokens("description").alias("_text"))
    begun = F.transform("_text", lambda word, k: F.struct(k.alias("at"), F.array_distinct(F.array(
        F.hash(word), F.hash(F.concat_ws(" ", word, F.get("_text", k + 1))))).alias("starts")))
    places = texts.select("page_id", F.explode(begun).alias("_p")).select(
        "page_id", F.col("_p.at").alias("at"), F.explode("_p.starts").alias("_start")).join(starts, "_start")
    by_page = places.groupBy("page_id").agg(F.collect_list(F.struct("at", "_sizes")).alias("_places"))
    # A stretch that the text's end cuts short may equal a shorter title; its place then counts once all the same.
    stretches = F.flatten(F.transform("_places", lambda p: F.transform(p["_sizes"], lambda n: F.struct(
        p["at"].alias("at"), F.array_join(F.slice("_text", p["at"] + 1, n), " ").alias("_name")))))
    # Texts move as they are and are split into words afterwards.
    placed = pages.select("page_id", "description").join(by_page, "page_id").select(
        "page_id", tokens("description").alias("_text"), "_places")
    named = placed.select("page_id", F.explode(stretches).alias("_s")).select(
        "page_id", "_s.at", "_s._name").join(titles.select("target_id", "_name"), "_name")
    linked = (F.col("page_id") == F.col("src")) & (F.col("target_id") == F.col("dst"))
    return named.where("page_id <> target_id").groupBy("page_id", "target_id").agg(
        F.countDistinct("at").alias("mentions")).join(links.select("src", "dst"), linked, "left_anti")
