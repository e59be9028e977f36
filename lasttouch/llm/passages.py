"""Removing passages that an earlier document already has, by seed and extend.

Every run of ``window`` words has an anchor: the run of ten words in it with the smallest
hash. Equal runs have equal anchors, so only anchors that several documents share can lie
in a repeat. From each shared anchor the text is extended both ways as far as runs with
that anchor reach. Such a stretch is compared as a whole first, which settles copies;
where stretches differ, the runs in them are compared one by one. Adjoining repeats join
up, so a passage is removed from its first repeated word to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.columns import BatchFunction, add_columns
from lasttouch.llm.words import EXACT_WORDS, Words, hash_words, range_hashes
from lasttouch.session import materialize

SEED_WORDS = 10


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each n consecutive values."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - (n - width)], values[n - width :])


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of ``window`` words: its first word, its hash and its anchor."""
    at, runs = words.windows(window)
    if not len(at):
        return at, runs, runs
    every = np.arange(len(words.hashes) - SEED_WORDS + 1)
    return at, runs, _least(range_hashes(words.hashes, every, every + SEED_WORDS), window - SEED_WORDS + 1)[at]


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """For every row: ``key``, n_words, n_removed and kept (the remaining words, joined by
    one space).

    Words are what white space separates. A word goes when it lies in a run of ``window``
    words that also stands in a document with a smaller key, all judged on the input. Null
    and empty texts have no words. Rows with the same key are separate documents of which
    none is earlier; one with a null key is neither changed nor compared.
    """
    if window < SEED_WORDS:
        raise ValueError(f"window must be at least {SEED_WORDS} words")
    table = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = table.schema["id"].dataType.simpleString()
    known = table.filter("id is not null and text is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), EXACT_WORDS):
                at, _, seeds = _windows(words, window)
                row = words.rows[np.searchsorted(words.bounds, at, side="right") - 1]
                new = np.ones(len(at), bool)
                new[1:] = (seeds[1:] != seeds[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row[new])), pa.array(seeds[new].astype(np.int64))], names=["id", "anchor"])

    seeds = materialize(known.mapInArrow(anchors, f"id {kind}, anchor bigint"), "anchors")
    several = seeds.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a != b").select("anchor")
    shared = seeds.join(several, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            for words in hash_words(batch.column(1), EXACT_WORDS):
                at, runs, seeds = _windows(words, window)
                cuts, rows, found = np.searchsorted(at, words.bounds), [], []
                for i, row in enumerate(words.rows.tolist()):
                    a, b = cuts[i : i + 2]
                    inside = np.flatnonzero(np.isin(seeds[a:b], wanted[row].values.to_numpy().astype(np.uint64))) + a
                    if len(inside):
                        breaks = np.flatnonzero((np.diff(inside) != 1) | (np.diff(seeds[inside].view(np.int64)) != 0)) + 1
                        first, last = inside[np.r_[0, breaks]], inside[np.r_[breaks - 1, len(inside) - 1]] + 1
                        rows += [row] * len(first)
                        found.append(np.stack([first, last, at[first] - words.bounds[i]]))
                if found:
                    first, last, start = np.concatenate(found, axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows, pa.int64())), pa.array(start), pa.array(last - first),
                            pa.array(range_hashes(runs, first, last).astype(np.int64)),
                            pa.array([runs[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                        ],
                        names=["id", "start", "n", "stretch", "runs"],
                    )

    extended = materialize(
        known.join(shared, "id").mapInArrow(stretches, f"id {kind}, start bigint, n bigint, stretch bigint, runs binary"), "stretches"
    )
    earliest = extended.groupBy("stretch").agg(F.min("id").alias("first"))
    whole = extended.select("id", "start", "n", "stretch").join(earliest, "stretch").filter("first < id").select("id", "start", "n")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(2).to_numpy()
            runs = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int64)
            start = np.repeat(batch.column(1).to_numpy() - (np.cumsum(n) - n), n) + np.arange(n.sum())
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(n)), n)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(runs)], names=["id", "start", "run"])

    firsts = extended.join(earliest, "stretch").filter("first = id").select("id", "start", "n", "runs")
    runs = firsts.mapInArrow(single, f"id {kind}, start bigint, run bigint")
    seen = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last")
    parts = runs.join(seen, "run").filter("first < id").select("id", "start", F.lit(1).cast("bigint").alias("n"))
    repeats = whole.unionByName(parts).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, kept = np.zeros((len(batch), 2), np.int64), []
        for i, (value, starts, sizes) in enumerate(zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("text", "starts", "sizes")))):
            words = (value.as_py() or "").encode().split()
            counts[i, 0] = len(words)
            if starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                first = starts.values.to_numpy()
                np.add.at(edges, first, 1)
                np.add.at(edges, first + sizes.values.to_numpy() + window - 1, -1)
                stay = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
                counts[i, 1] = len(words) - len(stay)
                words = [words[j] for j in stay]
            kept.append(b" ".join(words).decode())
        return [pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(kept, pa.string())]

    function: BatchFunction = cut
    found = add_columns(table.join(repeats, "id", "left"), "n_words bigint, n_removed bigint, kept string", lambda: function)
    return found.select(F.col("id").alias(key), "n_words", "n_removed", "kept")
