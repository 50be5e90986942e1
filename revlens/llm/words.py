"""Words of many texts at once, as arrays of byte positions and 64-bit names.

Tasks that look at every word of a corpus cannot afford a Python step per word.
These helpers view the text column of an Arrow batch as one byte array and find
words, name them and combine neighbouring names with NumPy, a few megabytes of
whole texts at a time, so memory depends on the longest text and not on the
batch. A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
#: A random 64-bit value for each byte, and odd multipliers for positions.
BYTE_NAMES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEPS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each seed)."""
    x = x + np.uint64((BASE * (2 * seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for step in (BASE, pow(BASE, -1, 2**64)):
            steps = np.full(n + n // 16, step, np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, out=steps))
    return _powers[0][:n], _powers[1][:n]


def span_names(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit name for each span values[start:end]: equal spans have equal names."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mixed((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of some whole texts; ``rows`` of the batch hold the texts."""

    rows: range
    data: np.ndarray    # bytes of all texts
    text_at: np.ndarray  # where each text starts, and the end of the last
    start: np.ndarray   # where each word starts
    end: np.ndarray
    word_at: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def names(self, lower: bool = False) -> np.ndarray:
        """A 64-bit name for each word; ``lower`` takes A-Z as a-z."""
        return span_names(BYTE_NAMES[LOWER[self.data] if lower else self.data], self.start, self.end)

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.word_at[1:], self.counts) - np.arange(len(self.start))

    def per_text(self, marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Sum marks over the stretches between consecutive positions in ``at``."""
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return total[at[1:]] - total[at[:-1]]


def texts_in(column: pa.Array, chunk_bytes: int = CHUNK_BYTES, apart: np.ndarray = SPACE,
             chunk_rows: int | None = None) -> Iterator[Words]:
    """Split a text column into runs of whole texts and find their words; null counts as empty.

    ``apart`` marks the bytes that stand between words. ``chunk_rows`` bounds the
    texts of a run, for callers that hold much for each text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, first + (chunk_rows or last))
        at = offsets[first:last + 1] - offsets[first]
        yield _words(range(first, last), data[offsets[first]:offsets[last]], at, apart)
        first = last


def _words(rows: range, data: np.ndarray, at: np.ndarray, apart: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(apart[data], out=inside[1:-1])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word also ends where its text ends and another begins.
    starts[at] |= inside[1:][at]
    ends[at] |= inside[:-1][at]
    start = np.flatnonzero(starts)
    return Words(rows, data, at, start, np.flatnonzero(ends), np.searchsorted(start, at))


def window_names(names: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Name every run of ``size`` neighbouring words; the last size - 1 places hold no whole run."""
    if len(names) < size:
        return np.zeros(0, np.uint64)
    many = len(names) - size + 1
    out = np.zeros(many, np.uint64)
    for k in range(size):
        out += names[k:k + many] * STEPS[k]
    return mixed(out, seed)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mark the keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
