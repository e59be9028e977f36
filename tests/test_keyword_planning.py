"""Keyword products, related keywords, bid values and revenue versions against direct
Python versions over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lasttouch.operators import attribution, hits as hit_operators, report
from lasttouch.operators.keyword_planning import keyword_bid_values, keyword_products, related_keywords
from lasttouch.operators.phrases import words_of
from lasttouch.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def hits(spark, request):
    return tables.hit_log(spark, data_dir(request.param))


def test_products(hits):
    keep = ("product_list",)
    want, holding, buyers, purchases = defaultdict(lambda: [0, Decimal(0)]), Counter(), Counter(), 0
    for r in report.credits(hits, keep=keep).collect():
        purchases += 1
        buyers[r["search_keyword"]] += 1
        names = set()
        for item in r["product_list"].split(","):
            fields = [f.strip() for f in item.split(";")] + [""] * 4
            try:
                price = Decimal(fields[3])
            except ArithmeticError:
                continue
            names.add(fields[1])
            want[r["search_keyword"], fields[1]][1] += price
        for name in names:
            holding[name] += 1
            want[r["search_keyword"], name][0] += 1
    got = {tuple(r)[:2]: tuple(r)[2:] for r in keyword_products(hits).collect()}
    assert got == {
        (k, p): (n, revenue, pytest.approx(n / buyers[k] / (holding[p] / purchases))) for (k, p), (n, revenue) in want.items()
    }


def _related(visitors):
    found = defaultdict(list)
    for a, b in combinations(visitors, 2):
        shared = len(visitors[a] & visitors[b])
        if shared >= 2:
            similarity = shared / len(visitors[a] | visitors[b])
            found[a].append((-similarity, -shared, b.encode()))
            found[b].append((-similarity, -shared, a.encode()))
    return {(k, b.decode()): (-n, pytest.approx(-s), i) for k, v in found.items() for i, (s, n, b) in enumerate(sorted(v)[:10], 1)}


def test_related_keywords(hits):
    visitors = defaultdict(set)
    for r in hit_operators.search_hits(hits).collect():
        visitors[r["search_keyword"]].add((r["ip"], r["user_agent"]))
    want = _related(visitors)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in related_keywords(hits).collect()} == want


def test_bid_values(hits):
    searches = hit_operators.search_hits(hits).select("hit_seq", "search_domain", "search_keyword", words_of(F.col("search_keyword")).alias("words")).collect()
    credited = attribution.attribute_sequence(hits).collect()
    won = {r["touch_seq"] for r in credited}
    terms = {}
    rows = [[terms.setdefault(t, len(terms)) for t in {("domain", r["search_domain"]), *(("word", w) for w in r["words"])}] for r in searches]
    x = np.zeros((len(rows), len(terms) + 1))
    x[:, -1] = 1
    for i, row in enumerate(rows):
        x[i, row] = 1
    y = np.array([r["hit_seq"] in won for r in searches], float)
    penalty = np.diag([1.0] * len(terms) + [0.0])
    w = np.zeros(len(terms) + 1)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    chance = {(r["search_domain"], r["search_keyword"]): p for r, p in zip(searches, 1 / (1 + np.exp(-x @ w)))}
    got = keyword_bid_values(hits).collect()
    assert {tuple(r)[:2]: r["win_chance"] for r in got} == {k: pytest.approx(p, rel=1e-4) for k, p in chance.items()}
    assert sum(r["searches"] * r["expected_revenue"] for r in got) == pytest.approx(float(sum(r["revenue"] for r in credited)), rel=1e-6)


def test_bid_values_without_sales(hits):
    assert {(r["win_chance"], r["expected_revenue"]) for r in keyword_bid_values(hits.withColumn("event_list", F.lit(""))).collect()} == {(0.0, 0.0)}
    assert keyword_bid_values(hits.limit(0)).count() == 0


def test_revenue_history(hits):
    groups = defaultdict(lambda: defaultdict(list))
    dated = hits.withColumn("day", F.to_date(F.try_to_timestamp("date_time")))
    for r in report.credits(dated, keep=("day", "file_name")).collect():
        try:
            delivered = datetime.strptime((r["file_name"] or "")[5:13], "%Y%m%d").date()
        except ValueError:
            continue
        groups[r["day"], r["search_domain"], r["search_keyword"]][delivered].append(r["revenue"])
    want = set()
    for key, deliveries in groups.items():
        days, known = sorted(deliveries), []
        for day, after in zip(days, [*days[1:], None]):
            known += deliveries[day]
            want.add((*key, day, after, sum(known).quantize(Decimal("0.01"), ROUND_HALF_UP), len(known)))
    assert {tuple(r) for r in report.revenue_history(hits).collect()} == want
