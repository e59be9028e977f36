"""Search lines and feed audits against values computed in Python over whole tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from lasttouch.operators import hits, quality
from lasttouch.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def log(spark, folder):
    table = tables.hit_log(spark, folder)
    return table, [r.asDict() for r in table.select("hit_seq", "file_name", *bf.REQUIRED).collect()]


def test_search_hits(log):
    table, rows = log
    columns = ("hit_seq", "ip", "user_agent", "hit_time", "search_domain", "search_keyword")
    want = {tuple(e[c] for c in columns) for e in bf.enrich(rows) if e["identified"] and e["search_domain"] is not None}
    got = [tuple(r[c] for c in columns) for r in hits.search_hits(table).collect()]
    assert set(got) == want and len(got) == len(want) > 10


def test_busiest_visitors(log):
    table, rows = log
    lines = Counter((e["ip"], e["user_agent"]) for e in bf.enrich(rows) if e["identified"])
    order = sorted(lines.items(), key=lambda x: (-x[1], x[0][0].encode(), x[0][1].encode()))[:20]
    want = [(*visitor, n, n / lines.total(), i) for i, (visitor, n) in enumerate(order, 1)]
    assert sorted((tuple(r) for r in quality.busiest_visitors(table).collect()), key=lambda r: r[-1]) == want


def test_late_hits(log):
    table, rows = log
    want = {}
    for r in rows:
        time, name = bf.hit_time(r["hit_time_gmt"]), re.search(r"(\d{8})-(\d\d)_", r["file_name"])
        if time is not None and name:
            delivered = datetime.strptime(" ".join(name.groups()), "%Y%m%d %H").replace(tzinfo=timezone.utc).timestamp()
            delay = int(delivered) // 3600 - time // 3600
            if delay >= 1:
                want[r["hit_seq"]] = (time, delay)
    assert {r["hit_seq"]: (r["hit_time"], r["delay_hours"]) for r in quality.late_hits(table).collect()} == want and want


def test_event_mix(spark, folder, log):
    table, rows = log
    names = {r["event_code"]: r["event_name"] for r in tables.event_codes(spark, folder).collect()}
    want = Counter(code for r in rows for code in {c.strip() for c in (r["event_list"] or "").split(",")} - {""})
    got = {r["event_code"]: (r["event_name"], r["hits"]) for r in quality.event_mix(table, tables.event_codes(spark, folder)).collect()}
    assert got == {code: (names.get(code), n) for code, n in want.items()}
