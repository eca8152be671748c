"""Title helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_title(c: Column | str) -> Column:
    """Underscores to spaces; no case folding and no percent decoding."""
    return F.translate(F.col(c) if isinstance(c, str) else c, "_", " ")


def namespace_prefix(c: Column | str) -> Column:
    """The part of a title before its first ``:``, underscores read as spaces; null without ``:``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.contains(":"), normalize_title(F.substring_index(col, ":", 1)))
