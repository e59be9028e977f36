"""The visit table and the search funnel against a direct Python version."""

from __future__ import annotations

import pytest

from lasttouch.operators import visits
from lasttouch.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir

IDS = ("visid_high", "visid_low", "visit_num")
CODES = ("2", "12", "11", "1")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_and_funnel(spark, folder):
    hits = tables.hit_log(spark, data_dir(folder))
    first, groups = {}, {}
    for r in sorted((r.asDict() for r in hits.collect()), key=lambda r: r["hit_seq"]):
        first.setdefault(tuple(v for c, v in r.items() if c not in ("hit_seq", "file_name")), r)
    for r in first.values():
        key = tuple(r[c] for c in IDS)
        if all(bf.clean(v) is not None for v in key) and key[:2] != ("0", "0"):
            groups.setdefault(key, []).append(r)
    want, funnel = {}, {}
    for key, lines in groups.items():
        when = {r["hit_seq"]: bf.hit_time(r["hit_time_gmt"]) for r in lines}
        start = min(lines, key=lambda r: (when[r["hit_seq"]] is None, when[r["hit_seq"]] or 0, r["hit_seq"]))
        known = [t for t in when.values() if t is not None]
        paid = [bf.revenue(r["product_list"]) for r in lines if bf.is_purchase(r["event_list"]) and bf.revenue(r["product_list"]) > 0]
        search = bf.touch(start["referrer"]) or (None, None)
        want[key] = (start["hit_seq"], start["page_url"], *search[:2], len(lines), min(known, default=None), max(known, default=None), len(paid), sum(paid))
        if search[0] is not None:
            codes = {c.strip() for r in lines for c in (r["event_list"] or "").split(",")}
            steps = max((i for i, c in enumerate(CODES, 1) if c in codes), default=0)
            row = funnel.setdefault(search[:2], [0] * 5)
            for i in range(steps + 1):
                row[i] += 1
    table = visits.visits(hits)
    assert {tuple(r)[:3]: tuple(r)[3:-1] for r in table.collect()} == want
    assert {tuple(r)[:2]: list(r)[2:] for r in visits.search_funnel(table).collect()} == funnel and funnel
