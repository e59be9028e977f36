"""The 14-hit scenario that separates line-order and event-time attribution."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lasttouch.config import AttributionConfig
from lasttouch.operators import attribution, report

G = "http://www.google.com/search?q="
B = "http://www.bing.com/search?q="

# (hit_seq, hit_time, ip, user_agent, referrer, amount); made-up visitors for the test.
SCENARIO = [
    (1, 100, "a", "X", G + "ipod", None),
    (2, 110, "a", "X", B + "zune", None),
    (3, 120, "a", "X", None, "10"),
    (4, 130, "a", "X", None, "20"),
    (5, 140, "a", "Y", None, "40"),
    (6, 200, "b", "X", G + "same", "80"),
    (7, 310, "c", "X", None, "160"),
    (8, 300, "c", "X", G + "late", None),
    (9, 400, "d", "X", G + "twin", None),
    (10, 410, "d", "X", None, "320"),
    (11, 410, "d", "X", None, "320"),
    (12, 500, None, "X", G + "anon", "640"),
    (13, 600, "e", "X", G + "zero", None),
    (14, 610, "e", "X", None, "0"),
]


@pytest.fixture(scope="module")
def hits(spark):
    rows = [
        (seq, str(t), f"2009-09-27 06:{seq:02d}:00", ip, ua, "1" if amt is not None else None,
         f"A;x;1;{amt};" if amt is not None else None, ref)
        for seq, t, ip, ua, ref, amt in SCENARIO
    ]
    schema = ("hit_seq bigint, hit_time_gmt string, date_time string, ip string, user_agent string, "
              "event_list string, product_list string, referrer string")
    return spark.createDataFrame(rows, schema)


def _report(df):
    return [(r["search_engine_domain"], r["search_keyword"], str(r["revenue"])) for r in df.orderBy("rank").collect()]


CONFIGS = [AttributionConfig(), AttributionConfig(seq_bucket_lines=2)]


@pytest.mark.parametrize("cfg", CONFIGS)
def test_sequence_report(hits, cfg):
    assert _report(report.keyword_report(hits, cfg, report.SEQUENCE)) == [
        ("google.com", "twin", "640.00"), ("google.com", "same", "80.00"), ("bing.com", "zune", "30.00")
    ]


@pytest.mark.parametrize("cfg", CONFIGS)
def test_event_time_report(hits, cfg):
    assert _report(report.keyword_report(hits, cfg, report.EVENT_TIME)) == [
        ("google.com", "twin", "640.00"), ("google.com", "late", "160.00"), ("bing.com", "zune", "30.00")
    ]


def test_counters_and_issues(hits):
    q = report.quality_summary(hits).first().asDict()
    assert q == {"total_rows": 14, "skipped_rows": 1, "purchase_rows": 8, "attributed_rows": 5}
    issues = {(r["hit_seq"], r["reason"]) for r in report.quality_issues(hits).collect()}
    assert issues == {(12, "missing_identity"), (5, "no_search_touch"), (7, "no_search_touch")}


@pytest.mark.parametrize("per_task", [1, 2, 1000])
def test_pairs_then_latest_equal_event_time(hits, per_task):
    cfg = AttributionConfig()
    pairs = attribution.purchase_search_pairs(hits, cfg, pairs_per_task=per_task)
    assert sorted((r["purchase_seq"], r["search_seq"]) for r in pairs.collect()) == [(3, 1), (3, 2), (4, 1), (4, 2), (7, 8), (10, 9), (11, 9)]
    latest = attribution.latest_search_per_purchase(pairs)
    a = {(r["purchase_seq"], r["search_seq"], r["revenue"]) for r in latest.collect()}
    b = {(r["hit_seq"], r["touch_seq"], r["revenue"]) for r in attribution.attribute_event_time(hits, cfg).collect()}
    assert a == b and len(a) == 5
    assert {tuple(r) for r in latest.collect()} == {tuple(r) for r in attribution.latest_earlier_search(hits, cfg).collect()}


def test_pairs_of_a_busy_visitor_need_few_copies(spark):
    purchases = spark.range(200).selectExpr("'v' AS visitor", "id AS purchase_seq")
    searches = spark.range(200).selectExpr("'v' AS visitor", "id AS search_seq")
    across, down = attribution._pair_blocks(purchases, searches, ["visitor"], 100)
    assert across.count() + down.count() == 200 * 20 * 2
    assert across.join(down, ["visitor", "_row", "_column"]).distinct().count() == 200 * 200


def test_mode_diff_and_comparison(hits):
    diff = {r["hit_seq"]: (r["seq_touch_seq"], r["time_touch_seq"]) for r in attribution.attribution_mode_diff(hits).collect()}
    assert diff == {6: (6, None), 7: (None, 8)}
    cmp = {(r["search_engine_domain"], r["search_keyword"]): r["difference"] for r in report.report_mode_comparison(hits).collect()}
    assert cmp[("google.com", "same")] == Decimal("-80.00") and cmp[("google.com", "late")] == Decimal("160.00")


def test_visitor_latest_touch(hits):
    got = {(r["ip"], r["user_agent"]): (r["touch_seq"], r["touch_count"]) for r in attribution.visitor_latest_touch(hits).collect()}
    assert got == {("a", "X"): (2, 2), ("b", "X"): (6, 1), ("c", "X"): (8, 1), ("d", "X"): (9, 1), ("e", "X"): (13, 1)}


def test_out_of_order(hits):
    got = [(r["hit_seq"], r["prior_max_time"]) for r in attribution.out_of_order_hits(hits).collect()]
    assert got == [(8, 310)]


def test_reconciliation(hits):
    r = report.revenue_reconciliation(hits).first()
    assert r["purchase_revenue"] == Decimal("950") and r["attributed_revenue"] == Decimal("750")
    assert r["unattributed_revenue"] == Decimal("200") and r["unattributed_purchases"] == 2
    assert r["unidentified_purchase_revenue"] == Decimal("640")
