"""Vectorized words, lines and n-word windows over the UTF-8 buffer of an Arrow string column.

A batch is cut into chunks of whole texts (about :data:`CHUNK_BYTES` each), so
working memory follows the chunk or, for a longer text, that one text.  Words
are maximal runs of bytes outside a separator set.  Every separator is ASCII,
and all bytes of non-ASCII characters are above 0x7F, so byte runs are exactly
the character runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_RNG = np.random.default_rng(20240131)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_WINDOW_FACTORS = _RNG.integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def separator_table(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for bytes inside words."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words are runs of anything but space and the ASCII controls from tab to carriage return.
NON_SPACE = separator_table(b" \t\n\x0b\x0c\r")


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers_to(base: int, n: int) -> np.ndarray:
    return _powers(base, max(20, int(n).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Texts:
    """Some whole texts as one byte buffer; ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1
        self._running: np.ndarray | None = None

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return running[self.bounds[1:]] - running[self.bounds[:-1]]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of true bytes; no run crosses a text's border."""
        if not len(inside):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        borders = self.bounds[1:-1]
        borders = borders[(borders > 0) & (borders < len(inside))]
        starts[borders] = inside[borders]
        ends[borders - 1] = inside[borders - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal ranges hash alike wherever they stand."""
        if self._running is None:
            terms = _BYTE_CODES[self.data] * _powers_to(_BASE, len(self.data))[: len(self.data)]
            self._running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        back = _powers_to(_BASE_INVERSE, len(self.data))
        return mix((self._running[ends] - self._running[starts]) * back[starts])


def split_texts(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in order, null as empty, in chunks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def windows(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words inside one text, and the index of their first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = words[:n] * _WINDOW_FACTORS[0]
    for k in range(1, size):
        out = out + words[k : n + k] * _WINDOW_FACTORS[k]
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(out[whole]), whole


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's ``size``-word shingles, repeats included, and their texts, in text order.

    A text of one to ``size - 1`` words has a single shingle of all its words;
    a text without words has none.
    """
    starts, ends = texts.runs(NON_SPACE[texts.data])
    words, text = texts.hashes(starts, ends), texts.text_of(starts)
    hashed, first = windows(words, text, size)
    owner = text[first]
    counts = np.bincount(text, minlength=texts.n)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begins = np.concatenate(([0], np.cumsum(counts)))
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] += words[begins[short[has]] + k] * _WINDOW_FACTORS[k]
        hashed, owner = np.concatenate((hashed, mix(extra + np.uint64(1)))), np.concatenate((owner, short))
        order = np.argsort(owner, kind="stable")
        hashed, owner = hashed[order], owner[order]
    return hashed, owner
