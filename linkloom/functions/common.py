"""Small expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def try_cast(c: Column | str, data_type: str) -> Column:
    """Cast that gives null instead of failing on text that is not a valid value."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(data_type)
