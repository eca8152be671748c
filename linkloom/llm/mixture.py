"""Mix document sources to target weights with a low-discrepancy schedule.

Training steps are slots. Slot ``t`` belongs to the source whose stretch of
the cumulative weights holds the ``t``-th van der Corput point, so every run
of slots, short or long, has each source close to its share. A source's
documents stand in shuffled order on one line of words, walked again from the
start when the target is longer than the line. The line is cut into blocks of
equal length, one for each slot of the source, in order.

Nothing here depends on how large a source is: lines and slots are numbered
in chunks with running totals over the chunks, and the join of blocks with
slots has a distinct key per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators.ordering import number_rows
from linkloom.session import checkpoint_root
from linkloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 512
CHUNK_ROWS = 1 << 13
_DIGITS = 44  # binary digits of a slot number; bounds a run at 17 trillion slots


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_no, source_size, weight, target`` for rows of ``source, size``.

    Sources in code point order, null last, take the weights in turn. The
    targets share the sum of all sizes by weight, but no target exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by
    weight. Each pass settles the sources that hit their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = number_rows(totals, [F.col("source").asc_nulls_last()], "source_no")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = ordered.withColumn("weight", weight).withColumn(
        "most", (F.col("source_size") * max_repeats).cast("double")).checkpoint()
    level, settled = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        left = table.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)).alias("capped"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
            F.count(F.when(full, 1)).alias("n")).first()
        if left["n"] == settled or not left["weight"]:
            break
        level, settled = (left["total"] - left["capped"]) / left["weight"], left["n"]
    return table.select("source", "source_no", "source_size", "weight",
                        F.least("most", F.col("weight") * level).alias("target"))


def slot_schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source_no, block``: which block of which source each training slot takes.

    A source with a target too small to meet a point gets one slot at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    n = int(total // block_words) + (total > 0)
    # Sources stand side by side on [0, 1); both sides meet in cells of that line.
    cells = 1 << 12
    before = F.coalesce(F.sum("share").over(
        Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shares = targets.where(F.col("target") >= 1).select("source_no", (F.col("target") / F.lit(total or 1.0)).alias("share"))
    lines = shares.withColumn("low", before).withColumn(
        "high", F.when(F.lead("source_no").over(Window.orderBy("source_no")).isNull(), F.lit(2.0))
        .otherwise(F.col("low") + F.col("share")))
    cell = lambda x: F.least(F.lit(cells - 1), F.floor(x * cells)).cast("int")
    stretches = lines.select("source_no", "low", "high",
                             F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
    digits = F.reverse(F.lpad(F.bin("id"), _DIGITS, "0"))
    points = spark.range(n).select(F.col("id").alias("slot"),
                                   (F.conv(digits, 2, 10).cast("double") / float(1 << _DIGITS)).alias("u"))
    slots = points.withColumn("cell", cell(F.col("u"))).join(stretches, "cell").where(
        (F.col("u") >= F.col("low")) & (F.col("u") < F.col("high"))).select("slot", "source_no")
    missed = targets.where(F.col("target") >= 1).join(slots, "source_no", "left_anti").select(
        (F.lit(n) + F.col("source_no")).alias("slot"), "source_no")
    return running(slots.unionByName(missed), "source_no", F.shiftright("slot", 16), [F.col("slot")], F.lit(1),
                   "block")


def running(rows: DataFrame, group: str, chunk: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of ``group`` by ``chunk``, then ``order``.

    Rows are summed inside their chunk and the chunk totals are added, so no
    task holds a whole group.
    """
    rows = rows.withColumn("_chunk", chunk).withColumn("_value", value.cast("bigint"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(group, "_chunk").agg(F.sum("_value").alias("_sum")).select(
        group, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_in", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return summed.join(chunks, [group, "_chunk"]).withColumn(name, F.col("_base") + F.col("_in")).drop(
        "_chunk", "_value", "_base", "_in")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mix as stretches of documents.

    The first result is ``row, id, source_no, size, source_size, target``, one
    row per document. The second is ``slot, row, first_word, n_words``: reading
    it by slot and first word gives the mix. Null or blank texts have size 0
    and never appear in the mix; null is a source of its own. The same
    documents give the same mix; equal rows are interchangeable.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(sizes, weights, max_repeats).checkpoint()
    slots = slot_schedule(targets, block_words).checkpoint()

    known = targets.withColumnRenamed("source", "_source")
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "id", "source_no", "size", "source_size", "target").checkpoint()
    # Shuffled order: by a hash of the id, whose leading bits are the chunk.
    chunks = max(1, sized.count() // CHUNK_ROWS)
    shuffled = sized.where("size > 0").withColumn("_key", F.xxhash64("id"))
    lined = running(shuffled, "source_no", F.pmod("_key", F.lit(chunks)),
                    [F.col("_key"), F.col("id"), F.col("size"), F.col("row")], F.col("size"), "begin")
    blocks = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks"))
    lined = lined.join(blocks, "source_no").withColumn("goal", F.floor("target")).withColumn(
        "length", F.ceil(F.col("goal") / F.col("blocks")))
    # The target may walk the source's line several times; cut each pass at block borders.
    passes = lined.where("goal > 0").withColumn(
        "start", F.explode(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                                       lambda k: k * F.col("source_size") + F.col("begin")))).where("start < goal")
    stop = F.least(F.col("start") + F.col("size"), F.col("goal"))
    cut = passes.withColumn("stop", stop).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / F.col("length")), F.floor((F.col("stop") - 1) / F.col("length")))))
    low = F.greatest(F.col("start"), F.col("block") * F.col("length"))
    high = F.least(F.col("stop"), (F.col("block") + 1) * F.col("length"))
    mix = cut.join(slots, ["source_no", "block"]).select(
        "slot", "row", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"))
    return sized, mix


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix to target weights takes."""
    return mixture_of(read_table(spark, data_dir, "documents"))


def mixture_of(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each of ``docs``."""
    sized, mix = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
