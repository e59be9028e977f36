"""A minimal perfect hash: n distinct 64-bit keys to the positions 0 to n - 1.

Every level hashes the keys that are left into a bitmap twice their number and settles
those that are alone in their slot; a key's position is the number of set bits before its
own. Looking up a key probes three levels on average, whatever n is.
"""

from __future__ import annotations

import numpy as np

from lasttouch.llm.words import mix

_LEVELS = 64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys + seed) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The level sizes and the bits of all levels for distinct ``keys``."""
    sizes, bits, left = [], [], keys
    while len(left):
        if len(sizes) == _LEVELS:
            raise ValueError("the keys are not distinct")
        size = 2 * len(left)
        slots = _slots(left, len(sizes), size)
        alone = np.bincount(slots, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[slots]]
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool)


def positions(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Each key's position; -1 for some keys that were not built in, while others of
    them get a position, which a stored fingerprint must rule out."""
    before = np.cumsum(bits) - 1
    found = np.full(len(keys), -1, np.int64)
    first = 0
    for level, size in enumerate(sizes.tolist()):
        open_ = np.flatnonzero(found < 0)
        if not len(open_):
            break
        slots = _slots(keys[open_], level, size) + first
        hit = bits[slots]
        found[open_[hit]] = before[slots[hit]]
        first += size
    return found
