"""The conversation trie against a direct Python version. All turns are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lasttouch.llm.list_rank import distance_to_end
from lasttouch.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, key string"


def _expected(conversations):
    """Nodes as (owner, depth) -> the other columns, and each conversation's last node."""
    members = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    name = {prefix: (ids[0], len(prefix)) for prefix, ids in members.items()}
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def subtree(prefix):
        below = [subtree(q) for q in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    nodes = {
        name[p]: (name[p[:-1]][0] if p else None, len(ids), len(children[p]), *subtree(p)) for p, ids in members.items()
    }
    return nodes, {conv: name[tuple(turns)] for conv, turns in conversations.items()}


def _check(spark, conversations, rows, turnless):
    turns = spark.createDataFrame([(*r, "d", "k") for r in rows], SCHEMA)
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in turnless], "conv_id bigint"))
    nodes, ends = _expected(conversations)
    columns = ["parent_owner", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert {(r["owner"], r["depth"]): tuple(r[c] for c in columns) for r in trie.nodes.collect()} == nodes
    assert {r["conv_id"]: (r["owner"], r["depth"]) for r in trie.ends.collect()} == ends


@pytest.mark.parametrize("seed", [1])
def test_trie_matches_direct_version(spark, seed):
    rng = random.Random(seed)
    conversations = {}
    for conv in rng.sample(range(1000), 60):
        start = list(rng.choice(list(conversations.values()) or [[]]))[: rng.randint(0, 5)]
        conversations[conv] = start + [(rng.choice(["user", ""]), rng.choice(["a", "a b", "", "c  d\te"])) for _ in range(rng.randint(0, 4))]
    conversations[5000] = [("user", "again and again")] * 70
    conversations[5001] = conversations[5000][:65] + [("user", "x")]
    rows = [(c, None if i == 0 else i, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check(spark, conversations, [*rows, (None, 1, "user", "no conversation")], [c for c, turns in conversations.items() if not turns])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_edge_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    trie = prefix_trie(empty)
    assert trie.nodes.count() == trie.ends.count() == 0
    _check(spark, {4: [], 7: []}, [], [4, 7, 7])
    tied = spark.createDataFrame([(c, 1, "user", t, "d", "k") for c, t in [(1, "a"), (1, "b"), (2, "b"), (2, "a")]], SCHEMA)
    assert prefix_trie(tied).nodes.filter("n_convs = 2").count() == 3


def test_distance_to_end(spark):
    n = 37
    links = spark.range(n).select("id", F.when(F.col("id") < n - 1, F.col("id") + 1).alias("next"), (F.col("id") % 3).alias("size"))
    assert {r["id"]: r["after"] for r in distance_to_end(links).collect()} == {i: sum(j % 3 for j in range(i, n)) for i in range(n)}
