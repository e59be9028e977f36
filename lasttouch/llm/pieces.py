"""Encoding texts piece by piece with the tokenizers library.

A text is cut where the tokenizer never looks across, and each distinct piece is encoded
once. Most of a corpus is repeated words, so the tokenizer sees a small part of it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Distinct pieces remembered before starting afresh; bounds the memory of a task.
MAX_PIECES = 600_000
# Pieces handed to the tokenizer at once; its results take far more memory than the ids.
_CALL_PIECES = 5_000


class _Codes(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceEncoder:
    """Encodes lists of texts; ``cut`` gives the pieces of a text."""

    def __init__(self, tokenizer: Tokenizer, cut: Callable[[str], list[str]], max_pieces: int = MAX_PIECES) -> None:
        self.tokenizer, self.cut, self.max_pieces = tokenizer, cut, max_pieces
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self._reset()

    def _reset(self) -> None:
        self.codes, self.known = _Codes(), 0
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, lengths.sum()), lengths

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if len(self.codes) > self.max_pieces:
            self._reset()
        code, counts = self.codes.__getitem__, np.zeros(len(texts), np.int64)
        found = []
        for i, text in enumerate(texts):
            pieces = self.cut(text)
            counts[i] = len(pieces)
            found.append(np.fromiter(map(code, pieces), np.int64, len(pieces)))
        if len(self.codes) > self.known:
            fresh = list(self.codes)[self.known :]
            calls = (fresh[i : i + _CALL_PIECES] for i in range(0, len(fresh), _CALL_PIECES))
            ids, lengths = zip(*map(self._encode, calls))
            self.ids = np.concatenate([self.ids, *ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])
            self.known = len(self.codes)
        codes = np.concatenate(found) if found else np.zeros(0, np.int64)
        lengths = self.ends[codes + 1] - self.ends[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return self.ids[spread(self.ends[codes], lengths)], ends


_shared: dict[str, PieceEncoder] = {}


def shared_encoder(name: str, make: Callable[[], PieceEncoder]) -> PieceEncoder:
    """This Python process's encoder called ``name``. Tasks that run one after the other in
    a worker go on with the pieces that earlier ones encoded."""
    if name not in _shared:
        _shared.clear()
        _shared[name] = make()
    return _shared[name]
