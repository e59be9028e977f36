"""Credit models against a direct Python version that lists every purchase's touches."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from lasttouch.operators.credit_models import keyword_credit_models
from lasttouch.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_credit_models(spark, folder):
    hits = tables.hit_log(spark, data_dir(folder))
    rows = bf.enrich([r.asDict() for r in hits.select("hit_seq", *bf.REQUIRED).collect()])
    touches, want = defaultdict(list), defaultdict(lambda: [Decimal(0), Decimal(0), 0.0, 0])
    for e in sorted(rows, key=lambda e: e["hit_seq"]):
        if not e["identified"]:
            continue
        known = touches[e["ip"], e["user_agent"]]
        if e["search_domain"] is not None:
            known.append((e["search_domain"], e["search_keyword"]))
        if e["is_purchase"] and e["revenue"] > 0 and known:
            want[known[0]][0] += e["revenue"]
            want[known[-1]][1] += e["revenue"]
            for touch in known:
                want[touch][2] += float(e["revenue"]) / len(known)
            for touch in set(known) - {known[-1]}:
                want[touch][3] += 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r)[:2]: tuple(r)[2:] for r in keyword_credit_models(hits).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {k: (v[0], v[1], pytest.approx(v[2], rel=1e-9), v[3]) for k, v in want.items()} == got
    assert any(v[3] for v in want.values())
    totals = [sum(v[i] for v in got.values()) for i in range(3)]
    assert totals[0] == totals[1] and float(totals[0]) == pytest.approx(totals[2])
