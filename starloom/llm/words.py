"""Words and their hashes for whole Arrow string columns at once.

Texts are handled as UTF-8 bytes in blocks of a few megabytes, so memory is
bounded by the block size or by the longest single text.  A hash is a polynomial
over the bytes modulo 2**64, taken from running sums and then mixed; upper-case
A-Z count as lower case, all other characters as themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A table that is True for the bytes in the given inclusive spans."""
    table = np.zeros(256, dtype=bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


_VALUES = _byte_values()
#: Digits, letters and every character beyond ASCII.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, kept up to the block size."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) >= n:
            return cls.up, cls.down
        up, down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        if n <= 2 * BLOCK_BYTES:
            cls.up, cls.down = up, down
        return up, down


class TextBlock(NamedTuple):
    """Some rows of a batch with their texts as one run of bytes."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, start: int, end: int) -> str:
        return self.data[start:end].tobytes().decode("utf-8", "replace")


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks of about ``block_bytes`` of text; a NULL text is empty.

    Python workers outlive their tasks, so what Arrow has freed goes back to the system at the end.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1)
            end = min(end, len(texts))
            yield TextBlock(batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                            offsets[start:end + 1] - offsets[start])
            start = end
    pa.default_memory_pool().release_unused()


class SpanHash:
    """Hashes of any spans of one run of bytes, or of other small numbers with ``values`` for each."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _VALUES):
        up, self._down = _Powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Runs(NamedTuple):
    """Runs of bytes of one class; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def runs(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> Runs:
    """Longest runs of member bytes that stay within one text."""
    inside = members[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Runs(np.searchsorted(starts, offsets), starts, np.flatnonzero(last) + 1)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words per text, and the bounds of each text's.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], n)
    left = np.repeat(bounds[1:], n) - at
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = left > k
        part = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else total
        total = total * np.uint64(_BASE) + np.where(here, part, np.uint64(k + 1))
    return mix(total), out
