"""Stretches of text that repeat one phrase over and over, as stuck generators, templates
and copied boilerplate leave them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lasttouch.llm.columns import add_columns
from lasttouch.llm.words import EXACT_WORDS, Words, hash_words, range_hashes

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def collapse_runs(docs: DataFrame, text: str = "text", *, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``: the periodic runs of each text, ordered by
    start and period, and its words without those that repeat, joined by single spaces.

    A run is a stretch of words whose smallest period is q (words q apart are equal) and
    that no neighbouring word extends, with at least ``min_words`` words and ``min_repeats``
    periods. Words are split at ASCII white space and compared as they stand. Of every run
    the first period stays, unless another run drops it. A null or blank text has no runs
    and collapses to an empty text. Other columns pass through; columns named runs or
    collapsed are replaced.

    Every text is searched on its own and whole, so nothing is shuffled, and memory follows
    the longest text. Words and factors are compared by 64-bit hashes.
    """
    if min_repeats < 4:
        raise ValueError("factors of power-of-two lengths only find runs of four periods or more")
    at = docs.columns.index(text)

    def collapse(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(at)
        counts, found, collapsed = np.zeros(len(batch) + 1, np.int64), [], []
        for words in hash_words(texts, EXACT_WORDS):
            start, length, period = find_runs(words, min_words, min_repeats)
            row = np.searchsorted(words.bounds, start, side="right") - 1
            counts[1:] += np.bincount(words.rows[row], minlength=len(batch))
            found.append(np.stack([start - words.bounds[row], length, period]))
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            stays = np.cumsum(edges)[:-1] == 0
            for i, a, b in zip(words.rows.tolist(), words.bounds, words.bounds[1:]):
                pieces = (texts[i].as_py() or "").encode().split()
                if not stays[a:b].all():
                    pieces = [pieces[j] for j in np.flatnonzero(stays[a:b]).tolist()]
                collapsed.append(b" ".join(pieces).decode())
        values = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        runs = pa.StructArray.from_arrays([pa.array(v) for v in values], names=["start", "length", "period"])
        return [pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), runs), pa.array(collapsed, pa.string())]

    return add_columns(docs, RUNS, lambda: collapse)


def find_runs(words: Words, min_words: int, min_repeats: int) -> np.ndarray:
    """start, length and period of all runs, ordered by start and period."""
    at, period = _proposals(words, min_repeats)
    text = np.searchsorted(words.bounds, at, side="right") - 1
    back = _equal_words(words.hashes, at, at + period, at - words.bounds[text], -1)
    ahead = _equal_words(words.hashes, at, at + period, words.bounds[text + 1] - at - period, 1)
    start, length = at - back, back + ahead + period
    keep = length >= np.maximum(min_words, min_repeats * period)
    start, length, period = start[keep], length[keep], period[keep]
    # A run is also proposed at multiples of its period; the smallest one names it.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return np.stack([start[order], length[order], period[order]])


def _proposals(words: Words, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions inside possible runs and their periods, from a dictionary of basic factors.

    The factors of n words, n a power of two, are named by their hashes. Where a factor's
    next two occurrences follow at the same distance of at most 2 n, that distance is
    proposed. A run of period q shows itself at the smallest n of at least q: a factor that
    holds a whole period cannot recur sooner, and four periods hold three of them in a row.
    A factor that occurs once in its text cannot begin a longer one that recurs, so each
    length only looks at what the last one left.
    """
    sizes = np.diff(words.bounds)
    longest = int(sizes.max(initial=0))
    left = np.repeat(words.bounds[1:], sizes) - np.arange(len(words.hashes))
    text = np.repeat(np.arange(len(sizes)), sizes)
    at, n, found = np.arange(len(words.hashes)), 1, []
    while min_repeats * (n // 2 + 1) <= longest and len(at):
        at = at[left[at] >= n]
        names = words.hashes[at] if n == 1 else range_hashes(words.hashes, at, at + n)
        order = np.lexsort((at, names))
        a, b = at[order[:-1]], at[order[1:]]
        equal = (names[order[1:]] == names[order[:-1]]) & (text[a] == text[b])
        a, b = a[equal], b[equal]
        gap = np.zeros(len(words.hashes), np.int64)
        gap[a] = b - a
        three = (gap[a] <= 2 * n) & (gap[b] == gap[a])
        a = np.sort(a[three])
        new = np.ones(len(a), bool)  # neighbours with one distance lie in one run
        new[1:] = (np.diff(a) != 1) | (gap[a[1:]] != gap[a[:-1]])
        found.append(np.stack([a[new], gap[a[new]]]))
        recurs = gap > 0
        recurs[b] = True
        at, n = np.flatnonzero(recurs), 2 * n
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = np.unique(np.concatenate(found, axis=1), axis=1)
    return at, period


def _equal_words(hashes: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, at most ``limit``; with
    ``step`` -1, how many before them. Found by halving steps over range hashes."""
    equal = np.zeros(len(a), np.int64)
    size = 1 << int(limit.max(initial=0)).bit_length()
    while size := size // 2:
        open_ = np.flatnonzero(equal + size <= limit)
        x, y = (v[open_] + step * equal[open_] - (size if step < 0 else 0) for v in (a, b))
        same = range_hashes(hashes, x, x + size) == range_hashes(hashes, y, y + size)
        equal[open_[same]] += size
    return equal
