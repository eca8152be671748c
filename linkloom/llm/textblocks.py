"""Arrow text columns in bounded pieces, as raw UTF-8 bytes for numpy.

Tasks see documents as Arrow batches of thousands of rows. Vectorised byte
work needs several times the text's size in memory, so the operators walk a
batch in blocks of a few megabytes; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
SMALL_BLOCK_BYTES = 512 << 10  # for work that holds over a hundred bytes for each byte of text


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text in them; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def texts(column: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; null reads as empty."""
    return [x or b"" for x in pc.cast(column, pa.large_binary()).to_pylist()]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``limit`` bytes of column ``text`` each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = done = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, end - start)
            start, done = end, ends[end - 1]
