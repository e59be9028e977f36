"""Periodic runs against a direct Python version. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from lasttouch.llm.periodic_runs import collapse_runs


def _runs(words, min_words=6, min_repeats=4):
    """Tries every period at every place."""
    found = {}
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(min_words, min_repeats * q):
                found.setdefault((i, length), q)
            i = max(j, i) + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def _texts():
    rng = random.Random(5)
    phrase = lambda n: [rng.choice("abcdefgh") for _ in range(n)]
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a\ta\na a  a a é é é é é é é", "x " * 5000, "A a A a A a A a"]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 120))) for _ in range(120)]
    for _ in range(120):
        words = phrase(rng.randint(0, 20))
        for _ in range(rng.randint(1, 3)):
            period = phrase(rng.randint(1, 40))
            length = int(len(period) * rng.uniform(3.5, 7))
            words += (period * 8)[:length] + phrase(rng.randint(0, 9))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("partitions", [1, 3])
def test_runs_match_direct_version(spark, partitions):
    texts = _texts()
    table = spark.createDataFrame([(i, "r", t) for i, t in enumerate(texts)], "doc_id bigint, runs string, text string").repartition(partitions)
    several = 0
    for r in collapse_runs(table).collect():
        words = (texts[r["doc_id"]] or "").split()
        runs = _runs(words)
        assert [tuple(x) for x in r["runs"]] == runs, words
        dropped = {j for i, length, q in runs for j in range(i + q, i + length)}
        assert r["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
        several += len(runs) > 1
    assert several > 50


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
