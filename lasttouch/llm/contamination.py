"""Finding benchmark passages in a corpus with a positional inverted index.

The corpus is indexed in segments of consecutive documents, as search engines do. A segment
lists for each term the positions at which it stands. A phrase is looked up from its
rarest term on: that term's positions, less the term's place in the phrase, are the
possible starts, and every further term's list, adjusted alike, thins them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.words import ALPHANUMERIC_WORDS, hash_words
from lasttouch.session import materialize


@dataclass(frozen=True)
class Phrases:
    """Runs of benchmark words. terms: sorted distinct word hashes; words: one row per
    phrase of indices into terms, -1 beyond its end; owners, ends: the items (by number)
    that hold phrase i are owners[ends[i - 1]:ends[i]]; items: their ids."""

    terms: np.ndarray
    words: np.ndarray
    owners: np.ndarray
    ends: np.ndarray
    items: list


def read_phrases(benchmark: DataFrame, *, item: str, text: str, window: int, max_phrases: int = 5_000_000) -> Phrases:
    """All runs of ``window`` words of the items; an item with fewer words is one phrase.
    The benchmark is held whole by every task, so it may have ``max_phrases`` at most."""
    items: dict = {}
    runs: dict[bytes, set[int]] = {}
    for row in benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).filter("item is not null").toLocalIterator():
        for words in hash_words(pa.array([row["text"]], pa.string()), ALPHANUMERIC_WORDS):
            for start in range(max(1, len(words.hashes) - window + 1) if len(words.hashes) else 0):
                owner = items.setdefault(row["item"], len(items))
                runs.setdefault(words.hashes[start : start + window].tobytes(), set()).add(owner)
        if len(runs) > max_phrases:
            raise ValueError(f"the benchmark has more than {max_phrases} phrases; search for it in parts")
    found = [np.frombuffer(r, np.uint64) for r in runs]
    terms = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    words = np.full((len(found), window), -1, np.int64)
    for i, run in enumerate(found):
        words[i, : len(run)] = np.searchsorted(terms, run)
    owners = [sorted(o) for o in runs.values()]
    return Phrases(terms, words, np.array([x for o in owners for x in o], np.int64), np.cumsum([len(o) for o in owners], dtype=np.int64), list(items))


def build_index(docs: DataFrame, terms: np.ndarray, *, key: str, text: str) -> DataFrame:
    """The positions of ``terms`` in all texts, one row per segment, written to the shared
    checkpoint folder. ``ids`` numbers the documents of a segment by their place in
    ``keys``."""
    filtered = np.zeros(1 << 16, bool)
    filtered[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), ALPHANUMERIC_WORDS):
                at = np.flatnonzero(filtered[(words.hashes & np.uint64(0xFFFF)).astype(np.int64)]) if len(terms) else np.zeros(0, np.int64)
                term = np.searchsorted(terms, words.hashes[at])
                known = terms[np.minimum(term, len(terms) - 1)] == words.hashes[at] if len(terms) else np.zeros(0, bool)
                at, term = at[known], term[known]
                order = np.argsort(term, kind="stable")
                present, counts = np.unique(term, return_counts=True)
                lists = [words.bounds.astype("<i8"), present.astype("<i4"), np.cumsum(counts).astype("<i8"), at[order].astype("<i4")]
                keys = batch.column(0).take(pa.array(words.rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), *(pa.array([x.tobytes()], pa.binary()) for x in lists)],
                    names=["keys", "bounds", "terms", "ends", "positions"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{kind}>, bounds binary, terms binary, ends binary, positions binary"
    return materialize(docs.select(key, text).mapInArrow(index, schema), "term-positions")


def term_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term stands in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                total[np.frombuffer(row["terms"], "<i4")] += np.diff(np.frombuffer(row["ends"], "<i8"), prepend=0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    total = np.zeros(n_terms, np.int64)
    sums = index.select("terms", "ends").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    for row in sums.toLocalIterator():
        total[row["term"]] = row["n"]
    return total


def find_passages(
    docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id", window: int = 10, slack: int = 0
) -> DataFrame:
    """For every row of ``docs``: ``key``, n_words, n_hit and items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
    ``items`` are the benchmark items of which ``window`` consecutive words (or all, if
    there are fewer) occur in the text, and n_hit counts the text's words inside such
    places. With ``slack``, proximity matches count too: every word may stand that many
    words before or after its place. Null and empty texts have no words; items without
    words or id are never found.
    """
    phrases = read_phrases(benchmark, item=item, text=text, window=window)
    index = build_index(docs, phrases.terms, key=key, text=text)
    counts = np.append(term_counts(index, len(phrases.terms)), np.iinfo(np.int64).max)  # -1, no word, comes last
    order = np.argsort(counts[phrases.words], axis=1, kind="stable")
    lengths = (phrases.words >= 0).sum(axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                bounds, terms, ends, positions = (np.frombuffer(batch.column(i)[row].as_py(), t) for i, t in enumerate(("<i8", "<i4", "<i8", "<i4"), 1))
                phrase, start = _starts(phrases.words, order, len(phrases.terms), terms, ends, positions.astype(np.int64), slack)
                doc = np.searchsorted(bounds, start, side="right") - 1
                inside = (start >= 0) & (start + lengths[phrase] <= bounds[np.minimum(doc + 1, len(bounds) - 1)])
                phrase, start, doc = phrase[inside], start[inside], doc[inside]
                edges = np.zeros(bounds[-1] + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + lengths[phrase], -1)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
                found: list[set] = [set() for _ in bounds[1:]]
                for d, p in set(zip(doc.tolist(), phrase.tolist())):
                    found[d].update(phrases.owners[phrases.ends[p - 1] if p else 0 : phrases.ends[p]].tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row].values, pa.array(np.diff(bounds)), pa.array(np.diff(hit[bounds])),
                        pa.array([[phrases.items[x] for x in sorted(f)] for f in found], pa.list_(item_type)),
                    ],
                    names=[key, "n_words", "n_hit", "items"],
                )

    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    item_type = pa.string() if item_kind == "string" else pa.int32() if item_kind == "int" else pa.int64()
    return index.mapInArrow(search, f"`{key}` {kind}, n_words bigint, n_hit bigint, items array<{item_kind}>")


def _starts(
    words: np.ndarray, order: np.ndarray, n_terms: int, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """The phrases found in a segment and where each begins. ``order`` lists the places of
    a phrase's words, rarest word first."""
    size = np.zeros(n_terms + 1, np.int64)
    size[terms] = np.diff(ends, prepend=0)
    first = np.zeros(n_terms + 1, np.int64)
    first[terms] = ends - size[terms]
    span = (int(positions.max()) if len(positions) else 0) + 4 * slack + 2 * words.shape[1] + 2
    postings = np.repeat(terms.astype(np.int64), size[terms]) * span + positions
    every = np.arange(len(words))
    rarest = words[every, order[:, 0]] if len(words) else every
    n = size[rarest]
    phrase = np.repeat(every, n)
    start = positions[np.repeat(first[rarest] - (np.cumsum(n) - n), n) + np.arange(n.sum())] - order[phrase, 0]
    for step in range(1, words.shape[1]):
        place = order[phrase, step]
        word = words[phrase, place]
        at = word * span + np.maximum(start + place - slack, 0)
        after = np.searchsorted(postings, at)
        near = (after < len(postings)) & (postings[np.minimum(after, len(postings) - 1)] <= word * span + start + place + slack) if len(postings) else after < 0
        keep = (word < 0) | near
        phrase, start = phrase[keep], start[keep]
    return phrase, start
