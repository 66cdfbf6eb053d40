"""Runs of repeated words: maximal stretches of a text that recur with a fixed period.

A run of period q holds two places a multiple of q apart that can be extended
to all of it, forwards and backwards.  So for every q only the places q, 2q, 3q, ...
are tried, which makes n log n tries for n words.  Each try needs the longest
common extension of two places.  :class:`CommonExtensions` sorts only suffixes
at the places of a difference cover: any two places reach sorted ones after a
few words, and a sparse table of minima tells how far those agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyledger.llm.byte_words import NON_SPACE, Texts, mix, split_texts

#: Fewest words of a run.
LEAST_WORDS = 12
#: Sampled places modulo SPAN; every distance modulo SPAN lies between two of them.
COVER, SPAN = (0, 1, 3, 9), 13
#: Pairs of places that are extended at once.
PAIRS_AT_ONCE = 1 << 16

RUNS_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"

_FACTORS = np.random.default_rng(3).integers(1, 2**62, SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _meeting_shifts() -> np.ndarray:
    """For two places modulo SPAN, how many words ahead both are sampled."""
    sampled = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
    return np.array([[next(h for h in range(SPAN) if sampled[a + h] and sampled[b + h]) for b in range(SPAN)] for a in range(SPAN)])


_SHIFTS, _COLUMN = _meeting_shifts(), np.searchsorted(COVER, np.arange(SPAN))


def equal_words(words: np.ndarray, i: np.ndarray, j: np.ndarray, most, step: int = 1) -> np.ndarray:
    """How many words from ``i[k]`` and ``j[k]`` on are equal, ``most`` at most."""
    count = np.zeros(len(i), np.int64)
    most = np.broadcast_to(most, len(i))
    at = np.flatnonzero(most > 0)
    while len(at):
        reach = step * count[at]
        at = at[words[i[at] + reach] == words[j[at] + reach]]
        count[at] += 1
        at = at[count[at] < most[at]]
    return count


class CommonExtensions:
    """How many words from two different places on are equal, for many pairs at once.

    The last word, and one after each text, must occur only once in ``words``.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate((words, np.zeros(3 * SPAN, np.uint64)))
        width = len(COVER)
        places = (np.arange(len(words) // SPAN + 2)[:, None] * SPAN + np.array(COVER)).ravel()
        block = np.zeros(len(places), np.uint64)
        for k, factor in enumerate(_FACTORS):
            block += self.words[places + k] * factor
        # Ranks by the first 1, 2, 4, ... blocks of SPAN words, until no two places have one rank.
        ranks, step = [np.unique(mix(block), return_inverse=True)[1]], width
        n = len(places)
        while ranks[-1].max() + 1 < n and step < n:
            later = np.zeros(n, np.int64)
            later[:-step] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1])
            step *= 2
        order = np.argsort(ranks[-1], kind="stable")
        self.rank = np.empty(n, np.int64)
        self.rank[order] = np.arange(n)

        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int32)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < n)
            same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
            shared[same] += 1 << level
            a[same] += width << level
            b[same] += width << level
        self.least = [shared]
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(shared):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _equal_blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = (self.rank[p // SPAN * len(COVER) + _COLUMN[p % SPAN]] for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = _SHIFTS[i % SPAN, j % SPAN]
        length = equal_words(self.words, i, j, shift)
        far = np.flatnonzero(length == shift)
        i, j = i[far] + shift[far], j[far] + shift[far]
        more = self._equal_blocks(i, j) * SPAN
        length[far] += more + equal_words(self.words, i + more, j + more, SPAN)
        return length


def _grid(words: np.ndarray, longest_period: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiples of each period where the word equals the one a period later, with that period."""
    n = len(words)
    root = min(isqrt(n), longest_period)
    for q in range(1, root + 1):
        at = np.flatnonzero(words[:-q:q] == words[q::q]) * q
        yield at, np.full(len(at), q)
    first = root + 1
    for k in range(n):  # long periods have few multiples, so all of them are tried for one k at once
        last = min(longest_period, (n - 1) // (k + 1))
        if last < first:
            return
        here = words[k * first : k * last + 1 : k] if k else words[0]
        period = np.flatnonzero(here == words[(k + 1) * first : (k + 1) * last + 1 : k + 1]) + first
        yield k * period, period


def _extended(words: np.ndarray, longest_period: int, least: int) -> Iterator[np.ndarray]:
    """Start, end and period of the stretches found; one may come again with a multiple of its period."""
    n = len(words)
    ahead, back = CommonExtensions(words), CommonExtensions(words[::-1])
    # The end and period of one stretch around each place.  Pairs inside it whose period is a multiple only find it again.
    end_at, period_at = np.zeros(n, np.int64), np.ones(n, np.int64)

    def extend(at: np.ndarray, period: np.ndarray) -> np.ndarray:
        new = (end_at[at] <= at + period) | (period % period_at[at] != 0)
        at, period = at[new], period[new]
        before, after = back.lengths(n - at, n - at - period), ahead.lengths(at, at + period)
        found = before + after >= period
        found = np.unique(np.stack((at - before, at + period + after, period))[:, found], axis=1)
        for start, end, q in found.T.tolist():
            if end > end_at[start]:
                end_at[start:end], period_at[start:end] = end, q
        return found

    held, size = [], 0
    for at, period in _grid(words, longest_period):
        new = (end_at[at] <= at + period) | (period % period_at[at] != 0)
        at, period = at[new], period[new]
        near = _could_repeat(words, at, period, least)
        held.append((at[near], period[near]))
        size += len(held[-1][0])
        if size >= PAIRS_AT_ONCE:
            at, period = map(np.concatenate, zip(*held))
            for first in range(0, size, PAIRS_AT_ONCE):
                yield extend(at[first : first + PAIRS_AT_ONCE], period[first : first + PAIRS_AT_ONCE])
            held, size = [], 0
    if size:
        yield extend(*map(np.concatenate, zip(*held)))


def _could_repeat(words: np.ndarray, at: np.ndarray, period: np.ndarray, least: int) -> np.ndarray:
    """A run has at least half of ``least`` equal words in a row around such a place."""
    need = least // 2
    after = equal_words(words, at, at + period, need)
    near = np.flatnonzero(after)
    before = equal_words(words, at[near] - 1, at[near] + period[near] - 1, need, -1)
    return near[before + after[near] >= need]


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Text, start, length and period of every run as four rows, sorted by text, start and period.

    ``words`` holds a number over the number of texts for each word, and
    ``bounds[t]:bounds[t + 1]`` are the words of text ``t``.
    """
    texts = len(bounds) - 1
    # Each text stands between words that occur nowhere else.
    sequence = np.insert(words, bounds, np.arange(texts + 1, dtype=np.uint64))
    begins = bounds + np.arange(texts + 1)
    owner = np.repeat(np.arange(texts + 1), np.diff(np.append(begins, len(sequence))))

    # Most texts have no run, and only those that could have one are sorted.
    repeats = np.zeros(texts + 1, bool)
    for at, period in _grid(sequence, int(np.diff(bounds).max(initial=0)) // 2):
        open_ = np.flatnonzero(~repeats[owner[at]])
        at, period = at[open_], period[open_]
        repeats[owner[at[_could_repeat(sequence, at, period, least)]]] = True
    repeats[-1] = True
    if repeats.sum() == 1:
        return np.empty((4, 0), np.int64)
    inside = repeats[owner]
    place = np.flatnonzero(inside)
    longest = int(np.diff(bounds)[repeats[:-1]].max())
    start, end, period = np.concatenate(list(_extended(sequence[inside], longest // 2, least)) or [np.empty((3, 0), np.int64)], axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)  # of equal stretches, that with the smallest period
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    new &= end - start >= least
    start, length, period = place[start[new]], (end - start)[new], period[new]
    text = owner[start]
    order = np.lexsort((length, period, start))
    return np.stack((text, start - begins[text] - 1, length, period))[:, order]


def _collapsed(texts: Texts, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, owner: np.ndarray) -> list[pa.Array]:
    """Each text's kept words joined by one space."""
    starts, ends, owner = starts[kept], ends[kept], owner[kept]
    change = np.zeros(len(texts.data) + 1, np.int64)
    change[starts] += 1
    follows = np.zeros(len(ends), bool)  # a separator stands after every word but the last of a text
    follows[:-1] = owner[1:] == owner[:-1]
    np.add.at(change, ends + follows, -1)
    chosen = np.cumsum(change[:-1]) > 0
    data = np.where(NON_SPACE[texts.data], texts.data, np.uint8(0x20))[chosen]
    offsets = np.concatenate(([0], np.cumsum(texts.per_text(chosen))))
    return pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def repeated_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """Runs of each whole text, and the text without their repeats, as a struct column.

    Words are separated by white space and numbered from 0.  A run is a stretch
    of at least ``least`` words, and of twice its smallest period, that no word
    next to it continues.  ``runs`` lists start, length and period by start,
    then period.  ``collapsed`` joins the words left by one space when each run
    keeps only its first period.  A null or blank text has no runs and an empty
    ``collapsed``.
    """

    @F.arrow_udf(RUNS_TYPE)
    def search(column: pa.Array) -> pa.Array:
        lists, collapsed = [], []
        for texts in split_texts(column):
            starts, ends = texts.runs(NON_SPACE[texts.data])
            owner = texts.text_of(starts)
            bounds = np.searchsorted(owner, np.arange(texts.n + 1))
            words = texts.hashes(starts, ends) | np.uint64(1 << 63)
            in_text, start, length, period = find_runs(words, bounds, least)
            first = bounds[in_text] + start
            covered = np.bincount(first + period, minlength=len(words) + 1) - np.bincount(first + length, minlength=len(words) + 1)
            collapsed.append(_collapsed(texts, starts, ends, np.cumsum(covered)[:-1] == 0, owner))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            cuts = np.searchsorted(in_text, np.arange(texts.n + 1))
            lists.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs))
        if not lists:
            return pa.array([], pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                                           ("collapsed", pa.string())]))
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(collapsed).cast(pa.string())], ["runs", "collapsed"])

    return search(text)
