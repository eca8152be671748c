"""Search index tables and keyword search over the search documents.

Scores are computed as table jobs: a term table ``(term, page_id, tf)``,
per-term statistics, a popularity blend, and BM25 (Robertson and Zaragoza,
2009) times ``1 + composite`` for each logged query. Collection-wide scalars
(maxima, document count, mean length) are one-row aggregates joined on a
constant key, so they stay inside the plan and are broadcast as one row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import tokens
from linkloom.operators.ordering import top_per_group
from linkloom.session import checkpoint_root

COMPOSITE_FEATURES = ("score", "pageview", "editcount", "descriptionsize")
DEFAULT_WEIGHTS = {"score": 0.25, "pageview": 0.25, "editcount": 0.25, "descriptionsize": 0.25}
BM25_K1 = 1.2
BM25_B = 0.75
BLOCK_PAGES = 16384
BLOCK_TOPS = 10
POPULARITY_LEVELS = 32


def _with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (one-row broadcast)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one", "inner").drop("_one")


def composite_scores(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id, composite``: weighted sum of ``ln(1 + x) / max ln(1 + x)`` (0 when the max is 0)."""
    w = dict(DEFAULT_WEIGHTS, **(weights or {}))
    logs = docs.select("page_id", *[F.log1p(F.col(f)).alias(f"_l_{f}") for f in COMPOSITE_FEATURES])
    maxima = logs.agg(*[F.max(f"_l_{f}").alias(f"_m_{f}") for f in COMPOSITE_FEATURES])
    joined = _with_scalars(logs, maxima)
    terms: list[Column] = []
    for f in COMPOSITE_FEATURES:
        m = F.col(f"_m_{f}")
        norm = F.when(m > 0, F.col(f"_l_{f}") / m).otherwise(F.lit(0.0))
        terms.append(F.lit(float(w[f])) * norm)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return joined.select("page_id", total.alias("composite"))


def term_index(docs: DataFrame) -> DataFrame:
    """``term, page_id, tf``: token counts per page over title and description pooled.

    A page's words are sorted and counted inside its row. So the texts move, which are
    far smaller than one row per word, and no task keeps a table of all its words.
    """
    text = F.concat("title", F.lit(" "), "description")
    pages = docs.groupBy("page_id").agg(F.array_join(F.collect_list(text), " ").alias("_text"))
    words = pages.select("page_id", F.sort_array(tokens("_text")).alias("_words"))
    last = F.transform("_words", lambda word, k: F.when(~word.eqNullSafe(F.get("_words", k + 1)), k))
    ends = words.select("page_id", "_words", F.array_compact(last).alias("_ends"))
    counted = F.transform("_ends", lambda end, k: F.struct(
        F.get("_words", end).alias("term"),
        (end - F.coalesce(F.get("_ends", k - 1), F.lit(-1))).cast("bigint").alias("tf")))
    return ends.select("page_id", F.inline(counted)).select("term", "page_id", "tf")


def term_statistics(index: DataFrame, docs: DataFrame) -> DataFrame:
    """``term, df, cf, idf`` with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))`` over N documents."""
    n = docs.agg(F.count(F.lit(1)).alias("_n"))
    stats = index.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf"))
    with_n = _with_scalars(stats, n)
    idf = F.log(F.lit(1.0) + (F.col("_n") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    return with_n.select("term", "df", "cf", idf.alias("idf"))


def query_term_sets(queries: DataFrame) -> DataFrame:
    """``query_id, terms``: the distinct tokens of each query, sorted and joined by spaces; none: no row."""
    terms = F.array_join(F.array_sort(F.array_distinct(tokens("query_text"))), " ")
    return queries.select("query_id", terms.alias("terms")).where("terms <> ''")


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id, term``: distinct tokens of each query text."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens("query_text"))).alias("term"))


def posting_blocks(docs: DataFrame, index: DataFrame, composite: DataFrame, k1: float = BM25_K1,
                   b: float = BM25_B) -> DataFrame:
    """``term, block, tops, postings``: the index with everything a score needs, in blocks of similarly popular pages.

    ``postings`` lists ``page_id, part, composite`` of the term's pages in the block,
    where ``part`` is the term's BM25 share; ``tops`` are the ``BLOCK_TOPS`` highest
    ``part * (1 + composite)`` among them. A page has one block for all terms.
    """
    checkpoint_root(docs.sparkSession)
    lengths = index.groupBy("page_id").agg(F.sum("tf").alias("_len"))
    scored = _with_scalars(lengths, lengths.agg(F.avg("_len").alias("_avglen"))).join(composite, "page_id")
    scored = scored.withColumn("_level", F.floor(F.col("composite") * POPULARITY_LEVELS)).checkpoint()
    levels = scored.groupBy("_level").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PAGES).alias("_parts"))  # a few rows
    pages = scored.join(F.broadcast(levels), "_level").select(
        "page_id", "composite", (F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_len") / F.col("_avglen"))).alias("_norm"),
        F.concat_ws("-", "_level", F.pmod(F.xxhash64("page_id"), "_parts")).alias("block"))
    tf = F.col("tf").cast("double")
    weighed = index.join(pages, "page_id").join(term_statistics(index, docs).select("term", "idf"), "term").select(
        "term", "block", "page_id", "composite", (F.col("idf") * tf * F.lit(k1 + 1.0) / (tf + F.col("_norm"))).alias("part"))
    listed = weighed.groupBy("term", "block").agg(F.collect_list(F.struct("page_id", "part", "composite")).alias("postings"))
    alone = F.transform("postings", lambda p: p["part"] * (F.lit(1.0) + p["composite"]))
    return listed.select("term", "block", F.slice(F.sort_array(alone, asc=False), 1, BLOCK_TOPS).alias("tops"), "postings")


def needed_blocks(terms: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """``terms, block, floor``: where one of the ``k`` best pages of a query (``terms, term``) may be.

    A page scores at least what one term alone gives it, so a query's tenth best page
    scores no less than the tenth best page of any of its terms. A page scores at
    most the sum of its block's tops over the terms; blocks below that stay closed.
    ``floor`` is that least score, 0 if no term has ``k`` pages.
    """
    tops = blocks.select("term", "block", "tops")
    single = terms.select("term").distinct().join(tops, "term").select("term", F.explode("tops").alias("_floor"))
    floors = terms.join(top_per_group(single, ["term"], [F.col("_floor").desc()], k).where(F.col("pos") == k), "term")
    floors = floors.groupBy(F.col("terms").alias("_terms")).agg(F.max("_floor").alias("_floor"))
    most = terms.join(tops, "term").groupBy("terms", "block").agg(F.sum(F.get("tops", F.lit(0))).alias("most"))
    slack = 1 + 1e-9  # sums in another order differ in their last digits
    return most.join(floors, F.col("terms") == F.col("_terms"), "left").where(
        F.col("_floor").isNull() | (F.col("most") * slack >= F.col("_floor"))).select(
        "terms", "block", (F.coalesce("_floor", F.lit(0.0)) / slack).alias("floor"))


def _best_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores the queries of one block: ``terms, floor`` against ``term, postings``, the ``k`` best pages each."""
    def best(asked: pa.Table, opened: pa.Table) -> pa.Table:
        found: list[tuple[str, np.ndarray, np.ndarray]] = []
        if asked.num_rows and opened.num_rows:
            lists = opened.combine_chunks()["postings"].chunk(0)
            page, part, composite = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            ids, at = np.unique(page, return_inverse=True)
            factor, bm25 = np.ones(len(ids)), np.zeros(len(ids))
            factor[at] += composite
            places = {t: slice(a, b) for t, a, b in zip(opened["term"].to_pylist(), [0, *ends[:-1]], ends)}
            for terms, floor in zip(asked["terms"].to_pylist(), asked["floor"].to_pylist()):
                held = [places[t] for t in terms.split(" ") if t in places]
                for s in held:
                    bm25[at[s]] += part[s]
                high = np.unique(np.concatenate([at[s][bm25[at[s]] * factor[at[s]] >= floor] for s in held]))
                score = bm25[high] * factor[high]
                first = np.argsort(-score, kind="stable")[:k]  # ids ascend, so ties go to the smaller one
                found.append((terms, ids[high[first]], score[first]))
                for s in held:
                    bm25[at[s]] = 0.0
        return pa.table({
            "terms": pa.array([terms for terms, pages, _ in found for _ in pages], pa.string()),
            "page_id": pa.array(np.concatenate([np.empty(0, "int64"), *(f[1] for f in found)]), pa.int64()),
            "score": pa.array(np.concatenate([np.empty(0), *(f[2] for f in found)]), pa.float64())})
    return best


def keyword_search(queries: DataFrame, blocks: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, pos, page_id, score``: the ``k`` best pages per query.

    ``blocks`` are the stored :func:`posting_blocks`. ``score = bm25 * (1 +
    composite)``; ties go to the smaller page id. Pages matching no query term and
    composite)``; ties go to the smaller page id. Pages matching no query term and
    queries without terms give no rows. Queries with the same terms are scored once.

    A block's postings meet all queries that need it in one place, and only pages that
    may be among the best leave it. So what moves does not grow with the number of
    pages times the number of queries.
    """
    checkpoint_root(queries.sparkSession)
    asked = query_term_sets(queries)
    terms = asked.select("terms").distinct().select("terms", F.explode(F.split("terms", " ")).alias("term")).checkpoint()
    needed = needed_blocks(terms, blocks, k)
    opened = blocks.join(terms.select("term").distinct(), "term", "left_semi").select(
        F.col("block").alias("_block"), "term", "postings")
    scored = needed.groupBy("block").cogroup(opened.groupBy("_block")).applyInArrow(
        _best_in_block(k), "terms string, page_id bigint, score double")
    top = top_per_group(scored, ["terms"], [F.col("score").desc(), F.col("page_id").asc()], k)
    return asked.join(top, "terms").select("query_id", F.col("pos").cast("int").alias("pos"), "page_id", "score")


def queries_without_results(queries: DataFrame, index: DataFrame) -> DataFrame:
    """``query_id, query_text, reason``: ``no_terms`` or ``no_match`` for unanswerable queries."""
    terms = F.array_distinct(tokens("query_text"))
    no_terms = queries.where(F.size(terms) == 0).select(
        "query_id", "query_text", F.lit("no_terms").alias("reason"))
    known = index.select("term").distinct()
    answered = query_terms(queries).join(known, "term", "left_semi").select("query_id").distinct()
    with_terms = queries.where(F.size(terms) > 0)
    no_match = with_terms.join(answered, "query_id", "left_anti").select(
        "query_id", "query_text", F.lit("no_match").alias("reason"))
    return no_terms.unionByName(no_match)
