"""Stitched visitors against a union-find in Python."""

from __future__ import annotations

import random

import pytest

from lasttouch.operators.people import connected_components, stitch_visitors
from lasttouch.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir


def _union(links):
    """node -> smallest connected node."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize("kind", ["random", "chain", "star", "shuffled chain", "none"])
def test_components(spark, kind):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 400)
    links = {
        "random": [tuple(rng.sample(range(500), 2)) for _ in range(330)] + [(7, 7)],
        "chain": [(i, i + 1) for i in range(300)],
        "star": [(150, i) for i in range(300) if i != 150] + [(150, 3)],
        "shuffled chain": list(zip(names, names[1:])),
        "none": [],
    }[kind]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = _union([x for x in links if x[0] != x[1]])
    assert {r["node"]: r["component"] for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stitched_visitors(spark, folder):
    hits = tables.hit_log(spark, data_dir(folder))
    lines, links, seen = {}, [], {}
    for r in hits.select("hit_seq", "ip", "user_agent", "visid_high", "visid_low").collect():
        agent = ("agent", bf.clean(r["ip"]), bf.clean(r["user_agent"]))
        cookie = ("cookie", r["visid_high"], r["visid_low"])
        found = [x for x in (agent, cookie) if bf.clean(x[1]) and bf.clean(x[2]) and x != ("cookie", "0", "0")]
        for x in found:
            lines[x] = lines.get(x, 0) + 1
            seen[x] = min(seen.get(x, r["hit_seq"]), r["hit_seq"])
            links.append((found[0], x))
    group = _union(links)
    person = {}
    for x, root in group.items():
        person[root] = min(person.get(root, seen[x]), seen[x])
    got = stitch_visitors(hits).collect()
    assert {tuple(r)[:3]: (r["lines"], r["person"]) for r in got} == {x: (n, person[group[x]]) for x, n in lines.items()}
    assert len(got) == len(lines) > len(person) > 10
