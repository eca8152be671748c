"""Sending documents to a search index and recording what became of each.

A receiver is a function that takes a batch of :class:`Action` and gives one answer
per document: None if it was accepted, else the reason why not. It runs in the
tasks. A task that is run again sends its documents again, under the same ids, so
a receiver has to replace by id, as search indexes do.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_SIZE = 500
LONGEST_TERM_BYTES = 32_766  # what a search index takes as one untokenized term


class Action(NamedTuple):
    page_id: int
    action: str
    source: str


Receiver = Callable[[list[Action]], Sequence[str | None]]


def description_limit(batch: list[Action]) -> list[str | None]:
    """A receiver without network that refuses descriptions longer than ``LONGEST_TERM_BYTES`` in UTF-8."""
    sizes = [len((json.loads(a.source).get("description") or "").encode()) for a in batch]
    return ["description_too_long" if n > LONGEST_TERM_BYTES else None for n in sizes]


def _answers(batch: list[Action], receiver: Receiver) -> list[str | None]:
    """One answer per document. A batch on which the receiver fails is sent again document by document."""
    try:
        answers = list(receiver(batch))
        if len(answers) != len(batch):
            raise ValueError(f"{len(answers)} answers to {len(batch)} documents")
        return [None if a is None else str(a) or "refused" for a in answers]
    except Exception as e:  # whatever goes wrong in a receiver concerns its documents, not the job
        if len(batch) > 1:
            return [x for a in batch for x in _answers([a], receiver)]
        return [f"{type(e).__name__}: {e}"]


def deliver(actions: DataFrame, receiver: Receiver = description_limit, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Send each row of ``actions`` (``page_id, action, source``): ``page_id, status, reason``.

    ``status`` is ``accepted`` or ``refused``. Documents are sent whenever the result
    is computed, so write it once and read that.
    """
    def send(batches):
        for whole in batches:
            for lo in range(0, len(whole), batch_size):
                batch = whole.slice(lo, batch_size)
                ids = batch.column("page_id")
                reasons = _answers([Action(*x) for x in zip(*(c.to_pylist() for c in batch.columns), strict=True)], receiver)
                status = ["accepted" if r is None else "refused" for r in reasons]
                yield pa.RecordBatch.from_arrays([ids, pa.array(status), pa.array(reasons, pa.string())],
                                                 names=["page_id", "status", "reason"])

    return actions.select("page_id", "action", "source").mapInArrow(send, "page_id bigint, status string, reason string")


def held_documents(held: DataFrame | None, actions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What an index holds after a delivery: accepted documents replace those of the same id in ``held``."""
    accepted = actions.join(outcomes.where("status = 'accepted'").select("page_id"), "page_id", "left_semi")
    if held is None:
        return accepted
    return held.join(accepted.select("page_id"), "page_id", "left_anti").unionByName(accepted)


def refused_documents(outcomes: DataFrame) -> DataFrame:
    """``page_id, reason`` of the refused documents, in the form of the other rejects."""
    return outcomes.where(F.col("status") == "refused").select("page_id", "reason")
