"""Rebuild conversations from event logs and render them for training.

A log holds what a chat service saw: messages, streamed pieces of them, edits
and regenerations. Folding the events gives each message its final text; the
rendered form marks every turn and says which characters the loss covers.
All of it is DataFrame expressions, with one shuffle by conversation.

The template puts ``<|role|>``, ``<|text|>`` and ``<|end|>`` around a turn's
parts. A text that holds such a mark itself, or anything like it, gets a
backslash between ``<`` and ``|``; one more where there are some already. So
marks are always the template's own, and removing one backslash restores the
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, message, role, text`` of a log.

    ``events`` has ``conv_id, seq, event, message, role, text``. By ``seq``, a
    ``message`` event opens the conversation's next message; ``delta`` adds to
    a message, ``edit`` replaces its text and ``regenerate`` empties it for
    new deltas. The last three name the ``message`` they change by its number
    from 1, or leave it null for the latest one. Events before any message, or
    for one that never opened, have no effect. Null texts are empty, null
    roles stay null, a null ``seq`` comes first and equal ones go by role and
    text. A repeated ``message`` event is a message again.
    """
    log = Window.partitionBy("conv_id").orderBy(F.col("seq"), F.col("role"), F.col("text"))
    opened = F.col("event") == "message"
    number = F.sum(F.when(opened, 1).otherwise(0)).over(log.rowsBetween(Window.unboundedPreceding, 0))
    placed = events.select(
        "conv_id", "event", "role", F.coalesce("text", F.lit("")).alias("text"),
        F.row_number().over(log).alias("at"), number.alias("latest"), F.col("message").cast("bigint").alias("named"))
    placed = placed.withColumn("message", F.when(F.col("event") == "message", F.col("latest")).otherwise(
        F.coalesce("named", "latest")))
    steps = F.array_sort(F.collect_list(F.struct("at", "event", "text")))
    messages = placed.groupBy("conv_id", "message").agg(
        steps.alias("steps"), F.max(F.when(F.col("event") == "message", F.struct("at", "role"))).alias("first"),
        F.max(F.when(F.col("event") != "delta", F.col("at"))).alias("since"))
    kept = F.filter("steps", lambda s: (s["at"] >= F.col("since")) & (s["event"] != "regenerate"))
    return messages.where(F.col("first").isNotNull()).select(
        "conv_id", "message", F.col("first.role").alias("role"),
        F.array_join(F.transform(kept, lambda s: s["text"]), "").alias("text"))


def render(messages: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id, formatted, loss_spans`` with one row per conversation.

    ``loss_spans`` are ``start, length`` in characters of ``formatted``: the
    texts of ``learned_role``, without their marks. A null role reads as empty.
    """
    turn = messages.select(
        "conv_id", "message", F.col("role").eqNullSafe(learned_role).alias("learned"),
        F.concat(F.lit(ROLE), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    turn = turn.withColumn("start", F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.length("head"))
    turns = F.array_sort(F.collect_list(F.struct(
        "message", F.concat("head", "body", F.lit(END)).alias("piece"), "learned", "start",
        F.length("body").alias("length"))))
    return turn.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation as ``array<struct<role, text>>``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1).substr(F.lit(len(ROLE) + 1), F.length(t))).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render a table of finished turns (``conv_id, turn, role, text``), each row one message."""
    events = turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"),
                          F.lit(None).cast("bigint").alias("message"), "role", "text")
    return render(fold_events(events))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its loss text, both read back from the rendered form."""
    masked = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"]))), "")
    read = format_conversations(turns).select(
        "conv_id", parse(F.col("formatted")).alias("turns"), masked.alias("loss"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
