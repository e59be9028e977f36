"""The removal effect against chains solved by hand and by linear algebra."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from lasttouch.operators.removal_effect import Chain, engine_removal_effect
from lasttouch.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir


def test_chain_solved_by_hand():
    # Paths a-b-bought, a-lost and b-b-bought. Who reaches b buys, at once or after b again;
    # a leads to b in one of two paths. So two of three paths buy, one without a, none without b.
    steps = [("", "a", 2), ("", "b", 1), ("a", "b", 1), ("b", "b", 1), ("b", "", 2)]
    chance = Chain(pd.DataFrame(steps, columns=["a", "b", "n"])).chance_to_buy(pd.Series(["", "a", "b"]))
    assert chance == pytest.approx([2 / 3, 1 / 3, 0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_removal_effect(spark, folder):
    hits = tables.hit_log(spark, data_dir(folder))
    rows = bf.enrich([r.asDict() for r in hits.select("hit_seq", *bf.REQUIRED).collect()])
    paths, steps, touches, revenue = defaultdict(list), Counter(), Counter(), 0
    for e in sorted(rows, key=lambda e: e["hit_seq"]):
        if not e["identified"]:
            continue
        path = paths[e["ip"], e["user_agent"]]
        if e["search_domain"]:
            touches[e["search_domain"]] += 1
            path.append(e["search_domain"])
        if e["is_purchase"] and e["revenue"] > 0 and path:
            steps.update(zip(["start", *path], [*path, "bought"]))
            path.clear()
    for path in paths.values():
        if path:
            steps.update(zip(["start", *path], [*path, "lost"]))
    revenue = float(sum(c[3] for c in bf.attribute_sequence(rows).values()))
    names = ["start", *touches]
    leaving = {a: sum(n for (x, _), n in steps.items() if x == a) for a in names}

    def chance(removed):
        move = np.array([[0 if b == removed else steps[a, b] / leaving[a] for b in names] for a in names])
        return np.linalg.solve(np.eye(len(names)) - move, [steps[a, "bought"] / leaving[a] for a in names])[0]

    effect = {d: max(0, 1 - chance(d) / chance(None)) for d in touches}
    got = {r["search_domain"]: tuple(r)[1:] for r in engine_removal_effect(hits).collect()}
    total = sum(effect.values())
    want = {d: (touches[d], e, e / total, e / total * revenue) for d, e in effect.items()}
    assert got == {d: pytest.approx(v, rel=1e-7, abs=1e-9) for d, v in want.items()} and len(got) > 3


def test_no_purchases(spark):
    hits = tables.hit_log(spark, data_dir("sf0.001")).filter("event_list is null")
    assert engine_removal_effect(hits).count() == 0
