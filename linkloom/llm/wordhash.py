"""64-bit hashes of all words of a text block at once.

The hash of bytes ``b_s..b_e`` is a polynomial in a fixed odd multiplier,
modulo 2^64. With running sums over the block, any span's hash is one
subtraction and one multiplication, so words and word prefixes cost the same.
Callers compare the actual bytes wherever a collision would matter.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Letters, digits and every non-ASCII byte form words; A-Z reads as a-z, all else separates.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2^64; the longest table asked for is kept."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(max(n, 1 << 16) + 1, base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n + 1]


class SpanHasher:
    """Hashes of any spans of ``data`` (a uint8 array)."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * powers(_BASE, len(data))[:-1], out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 1 << 64), len(data))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        return h ^ (h >> np.uint64(29))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k:k + n]
        out ^= out >> np.uint64(32)
    return out


def word_lines(column: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts joined by blanks, each word's start and end in that, and each text's first word."""
    words = [x.translate(_WORD_BYTES).split() for x in column]
    first = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
    line = b" ".join([b" ".join(w) for w in words if w])
    breaks = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    ends = np.append(breaks, len(line)) if line else breaks
    starts = np.concatenate([[0], breaks + 1]) if line else breaks
    return line, starts, ends, first
