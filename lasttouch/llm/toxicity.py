"""Toxicity by compression distance.

Two zstandard dictionaries are learned from labelled texts: words typical of toxic texts
and words typical of ordinary ones. Every word of a text is a window that is compressed
with both. A window counts as toxic when the toxic dictionary nearly covers it and the
ordinary one leaves clearly more bytes; both thresholds are calibrated on labelled texts
that the dictionaries have not seen, as is the step from toxic windows to a score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.columns import BatchFunction, add_columns
from lasttouch.llm.compression import compressor
from lasttouch.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
# Closes every window and dictionary entry, so that a whole word is copied in one piece
# and even a short one is long enough for the compressor to try.
_FRAME = b" .:!?;,"
# How much evidence (a log-likelihood ratio) a word needs to enter the toxic dictionary;
# calibration picks the level. Rare labels support low levels, many labels high ones.
_EVIDENCE = (6, 12, 24, 32, 48, 64)
_TOXIC_BYTES, _ORDINARY_BYTES = 1 << 14, 1 << 15
_MAX_REMEMBERED = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """toxic, ordinary: dictionaries; most: bytes a toxic window may take with the toxic
    dictionary; gain: bytes more it must take with the ordinary one; weights: of the
    logistic score."""

    toxic: bytes
    ordinary: bytes
    most: int = 0
    gain: int = 0
    weights: tuple[float, ...] = (-9.0, 0.0, 0.0)


class _Lengths(dict):
    """Compressed lengths of windows with both dictionaries, each worked out once."""

    def __init__(self, model: ToxicityModel) -> None:
        settings = dict(window_log=17, chain_log=16, hash_log=15, search_log=9, min_match=4, target_length=64)
        self.tools = [compressor(d, strategy=zstandard.STRATEGY_GREEDY, **settings) for d in (model.toxic, model.ordinary)]

    def measure(self, word: str) -> tuple[int, int]:
        window = word.encode() + _FRAME
        return tuple(len(t.compress(window)) for t in self.tools)

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) > _MAX_REMEMBERED:
            self.clear()
        self[word] = lengths = self.measure(word)
        return lengths


class _Hits(dict):
    """Whether a window counts as toxic."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.lengths = model, _Lengths(model)

    def __missing__(self, word: str) -> bool:
        if len(self) > _MAX_REMEMBERED:
            self.clear()
        toxic, ordinary = self.lengths.measure(word)
        self[word] = hit = toxic <= self.model.most and ordinary - toxic >= self.model.gain
        return hit


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.sqrt(100 * hits / (words + 5))], axis=1)


def _dictionary(own: Counter, n_own: int, other: Counter, n_other: int, least: float, size: int) -> bytes:
    """The words seen in more texts here than there; the most telling ones stand last,
    where they are the cheapest to copy."""
    evidence = {w: n * log((n / n_own) / ((other[w] + 1) / (n_other + 1))) for w, n in own.items()}
    chosen = sorted((w for w, e in evidence.items() if e >= least), key=lambda w: (evidence[w], w))
    return b"".join(w.encode() + _FRAME for w in chosen)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by Newton's method with a light ridge, and their mean log loss."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
        w += step
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame | None = None, *, key: str = "doc_id", text: str = "text", toxic: str = "toxic", max_docs: int = 12_000
) -> ToxicityModel:
    """A model from the rows of ``docs`` whose ``toxic`` is 0 or 1. The column may stand in
    a table of its own, ``labels``, beside the documents' ``key``.

    At most ``max_docs`` different texts, chosen by a hash, reach the driver, and only the
    counts of their words stay there. Two thirds make the dictionaries, the rest the thresholds and
    the score. Without texts of both kinds, every text gets a score near 0.
    """
    fit, check = [], []
    sample = _sample(docs, text, toxic, max_docs) if labels is None else _sample_by_key(docs, labels, key, text, toxic, max_docs)
    for row in sample.toLocalIterator():
        (check if (row["hash"] >> 20) % 3 == 0 else fit).append((row["toxic"], Counter(_words(row["text"]))))
    fit.sort(key=lambda r: (r[0], len(r[1])))
    seen = [Counter(w for y, words in fit if y == kind for w in words) for kind in (0, 1)]
    sizes = [sum(y == kind for y, _ in fit) for kind in (0, 1)]
    if not all(sizes) or len({y for y, _ in check}) < 2:
        return ToxicityModel(b"", b"")
    ordinary = _dictionary(seen[0], sizes[0], seen[1], sizes[1], 0, _ORDINARY_BYTES)
    labels = np.array([y for y, _ in check], float)
    total = np.array([sum(words.values()) for _, words in check], float)
    tried = []
    for evidence in _EVIDENCE:
        dictionary = _dictionary(seen[1], sizes[1], seen[0], sizes[0], evidence, _TOXIC_BYTES)
        lengths = _Lengths(ToxicityModel(dictionary, ordinary))
        for most, gain in product(range(14, 18), range(4, 7)):
            hits = np.zeros(len(check))
            for i, (_, words) in enumerate(check):
                hits[i] = sum(n for w, n in words.items() if lengths[w][0] <= most and lengths[w][1] - lengths[w][0] >= gain)
            weights, loss = _logistic(_features(hits, total), labels)
            tried.append((loss, ToxicityModel(dictionary, ordinary, most, gain, tuple(weights.tolist()))))
    return min(tried, key=lambda t: t[0])[1]


def _sample(docs: DataFrame, text: str, toxic: str, max_docs: int) -> DataFrame:
    """hash, toxic and text of at most ``max_docs`` labelled texts, copies left out."""
    labelled = docs.filter(F.col(toxic).isin(0, 1) & F.col(text).isNotNull()).select(
        F.xxhash64(text).alias("hash"), F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text")
    )
    chosen = _chosen(labelled.select("hash", "toxic").distinct(), max_docs)
    return labelled.filter(chosen).dropDuplicates(["hash", "toxic"])


def _sample_by_key(docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str, max_docs: int) -> DataFrame:
    """The same with labels by key. Documents meet their labels as hashes; only the texts
    of the sample are fetched."""
    hashes = docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    known = labels.filter(F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    different = materialize(hashes.join(known, "key").groupBy("hash", "toxic").agg(F.min("key").alias("key")), "labelled-texts")
    wanted = different.filter(_chosen(different, max_docs))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    return texts.join(F.broadcast(wanted), ["key", "hash"]).select("hash", "toxic", "text").dropDuplicates(["hash", "toxic"])


def _chosen(different: DataFrame, max_docs: int) -> Column:
    """A condition on ``hash`` that at most ``max_docs`` rows of ``different`` meet."""
    share = (1 << 20) * max_docs // max(different.count(), max_docs, 1)
    chosen = F.pmod("hash", F.lit(1 << 20)) < share
    # The share holds for the average; the few texts beyond the limit go by their hash.
    hashes = sorted(row["hash"] for row in different.filter(chosen).select("hash").toLocalIterator())
    return chosen & (F.col("hash") < hashes[max_docs]) if len(hashes) > max_docs else chosen


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: 0 to 1, higher when the whole text is likelier toxic. A
    null text is scored like an empty one."""
    position = docs.columns.index(text)

    def make() -> BatchFunction:
        hits = _Hits(model)

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            counts = np.zeros((len(batch), 2))
            for i, value in enumerate(batch.column(position)):
                words = _words(value.as_py())
                counts[i] = sum(map(hits.__getitem__, words)), len(words)
            x = _features(counts[:, 0], counts[:, 1]) @ np.array(model.weights)
            return [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))]

        return run

    return add_columns(docs, "score double", make)
