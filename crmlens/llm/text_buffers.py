"""Vectorised access to the words, lines and characters of a batch of texts.

A column of texts is one byte buffer plus offsets.  Working on the buffer
with numpy costs a few nanoseconds per byte, where Python strings would cost
as much per character.  Hashes of spans come from a prefix sum of
``byte * BASE**position`` (mod 2**64): the hash of any span is a difference of
two prefix sums, moved back to position 0 by an inverse power.

Words are maximal runs of bytes other than space and ``\\x09``-``\\x0D``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Texts are processed in slices of about this many bytes, so memory does not
#: grow with the batch; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and low bits of them are usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of BASE and of its inverse, kept up to twice the slice size."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    tables = []
    for base in (BASE, BASE_INVERSE):
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    if n <= 2 * SLICE_BYTES:
        _powers[:] = tables
    return tables[0], tables[1]


class TextSlice:
    """Consecutive texts of a batch: ``data`` holds their bytes, text i being
    ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self.first = first
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs without ``separator`` bytes, per text."""
        inside = ~separator[self.data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        firsts, lasts = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        begins[firsts] = inside[firsts]
        finishes[lasts] = inside[lasts]
        return np.flatnonzero(begins), np.flatnonzero(finishes) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(SEPARATOR)

    def bounds(self, starts: np.ndarray) -> np.ndarray:
        """Index into ``starts`` at which each text begins, and the total at the end."""
        return np.searchsorted(starts, self.offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, lower: bool = False) -> Iterator[TextSlice]:
    """The texts of an Arrow string column (null: empty) in slices of bounded size."""
    texts = column.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        own = offsets[at : stop + 1]
        yield TextSlice(data[own[0] : own[-1]], own - own[0], at, lower)
        at = stop


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; n - 1 fewer than there are words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * BASE + words[k : len(words) - n + 1 + k]
    return mix(total + np.uint64(n))
