"""Hashing the words of whole Arrow text columns with numpy.

Texts are read as UTF-8 bytes. A character table says which bytes belong to words and may
fold letters, so no Python string is made per word. Every word gets a 64-bit hash that
depends on its bytes alone; runs of words are hashed from the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, so that memory follows the longest
# text and not the batch.
GROUP_BYTES = 4 << 20
_BLOCK_WORDS = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def word_table(delimiters: str, *, fold_case: bool) -> np.ndarray:
    """256 entries: 0 for a byte that separates words, else the byte a word byte is read
    as. ``delimiters`` are ASCII characters; bytes of other characters belong to words. NUL
    is read as 0xFF, which no text holds."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if fold_case:
        table[ord("A") : ord("Z") + 1] += 32
    table[[ord(c) for c in delimiters]] = 0
    return table


SPACES = " \t\n\x0b\x0c\r"
# Words split at white space, as they stand or with A-Z lower-cased.
EXACT_WORDS = word_table(SPACES, fold_case=False)
FOLDED_WORDS = word_table(SPACES, fold_case=True)
# Words of a-z, digits and all characters beyond ASCII; A-Z are lower-cased.
ALPHANUMERIC_WORDS = word_table("".join(c for c in map(chr, range(128)) if not c.isalnum()), fold_case=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each range, whatever its place in ``values``."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a run of consecutive texts.

    rows: index of each text in its batch; bounds: words of text i are
    bounds[i]:bounds[i + 1]; hashes: one per word; starts, ends: byte positions in data.
    """

    rows: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that start n consecutive words of one text, and the
        hashes of those runs."""
        counts = np.diff(self.bounds)
        left = np.repeat(self.bounds[1:], counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= n)
        return at, range_hashes(self.hashes, at, at + n) if len(at) else np.zeros(0, np.uint64)


def hash_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of every text (null: none), in groups of consecutive texts."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    group = (offsets[:-1] - offsets[0]) // GROUP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        at = offsets[a : b + 1] - offsets[a]
        yield _group(np.arange(a, b), at, data[offsets[a] : offsets[b]], table)


def _group(rows: np.ndarray, at: np.ndarray, data: np.ndarray, table: np.ndarray) -> Words:
    inside = (table != 0)[data]
    edge = np.zeros(len(data) + 1, bool)  # a word byte follows or precedes another kind, or another text
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[at] = True
    cuts = np.flatnonzero(edge)
    keep = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    hashes = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[table]
    for i in range(0, len(starts), _BLOCK_WORDS):
        s, e = starts[i : i + _BLOCK_WORDS], ends[i : i + _BLOCK_WORDS]
        hashes[i : i + _BLOCK_WORDS] = range_hashes(values[data[s[0] : e[-1]]], s - s[0], e - s[0])
    return Words(rows, np.searchsorted(starts, at), hashes, starts, ends, data)
