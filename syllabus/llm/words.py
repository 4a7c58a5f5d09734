"""Words of whole text columns as NumPy arrays, for functions that run on Arrow batches.

A word is a run of bytes between separators (by default the ASCII white space).
Words are found and hashed for many texts at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Texts are handled together up to this many bytes; a longer text is handled alone.
BLOCK_BYTES = 1 << 19

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for at least ``size`` values of i."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        size = max(size, BLOCK_BYTES + 1)
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
        known = tuple(np.cumprod(steps, axis=1))
        if size <= 8 * BLOCK_BYTES:
            _powers[base] = known
    return known


class Spans:
    """Hashes of any span of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray, base: int):
        power, self.inverse = powers(base, len(values) + 1)
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.prefix[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` values, by its start."""
        count = len(self.prefix) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.prefix[length:] - self.prefix[:count]) * self.inverse[:count])


class Words:
    """The words of a block of texts.

    ``data`` holds the bytes of all texts, ``bounds`` where each text starts, ``start``
    and ``end`` the bytes of each word, ``first`` the number of each text's first word.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE):
        self.data, self.bounds = data, bounds
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        word = inside[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        filled = bounds[:-1] < bounds[1:]
        heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
        begins[heads], ends[tails] = word[heads], word[tails]
        self._index(np.flatnonzero(begins), np.flatnonzero(ends) + 1)

    def _index(self, start: np.ndarray, end: np.ndarray) -> None:
        self.start, self.end = start, end
        self.first = np.searchsorted(start, self.bounds)
        self.counts = np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return Spans(self.data.astype(np.uint64) + np.uint64(1), BYTE_BASE).hash(
            self.start, self.end)

    def within(self, length: int) -> np.ndarray:
        """Which windows of ``length`` words lie inside one text, by their first word."""
        size = max(0, len(self.start) - length + 1)
        left = np.repeat(self.first[1:], self.counts)[:size]
        return np.arange(size) + length <= left


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into runs of rows of about ``size`` bytes.

    Yields the first row, the row after the last, their bytes and their offsets.
    """
    data, bounds = text_bytes(column)
    row, n = 0, len(bounds) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        stop = min(stop, n)
        yield row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return running[bounds[1:]] - running[bounds[:-1]]
