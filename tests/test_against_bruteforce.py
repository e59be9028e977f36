"""Spark jobs against the row-at-a-time Python versions, over whole small tables: the
sf0.01 hit log and the odd table (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest

from lasttouch.config import AttributionConfig
from lasttouch.operators import attribution, hits, report
from lasttouch.sources import tables
from tests import bruteforce as bf
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def feed(request, spark):
    df = tables.hit_log(spark, data_dir(request.param))
    rows = [r.asDict() for r in df.select("hit_seq", *bf.REQUIRED).collect()]
    return df, bf.enrich(rows)


def _by_seq(df, *cols):
    return {r["hit_seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_enrich_matches(feed):
    df, expected = feed
    got = _by_seq(
        hits.enrich_hits(df),
        "ip", "user_agent", "identified", "hit_time", "event_date_time", "is_purchase", "revenue",
        "search_domain", "search_keyword",
    )
    want = {
        e["hit_seq"]: (
            e["ip"], e["user_agent"], e["identified"], e["hit_time"], e["event_date_time"], e["is_purchase"],
            e["revenue"], e["search_domain"], e["search_keyword"],
        )
        for e in expected
    }
    bad = [(k, got.get(k), want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, bad[:5]
    assert len(got) == len(want)


def test_search_domain_and_keyword(feed, spark):
    df, _ = feed
    rows = {r["hit_seq"]: r["referrer"] for r in df.select("hit_seq", "referrer").collect()}
    got_d = _by_seq(hits.search_domain(df), "domain")
    want_d = {k: (bf.domain(v),) for k, v in rows.items() if bf.domain(v) is not None}
    assert got_d == want_d
    got_k = _by_seq(hits.search_keyword(df), "search_keyword")
    want_k = {k: (bf.keyword_and_param(v)[0],) for k, v in rows.items() if bf.keyword_and_param(v)[0] is not None}
    assert got_k == want_k
    got_e = _by_seq(hits.external_referrers(df), "domain")
    want_e = {k: (bf.domain(v),) for k, v in rows.items() if bf.external(v)}
    assert got_e == want_e


def test_attribute_sequence(feed):
    df, expected = feed
    got = _by_seq(attribution.attribute_sequence(df), "touch_seq", "search_domain", "search_keyword", "revenue")
    assert got == bf.attribute_sequence(expected)


def test_attribute_event_time(feed):
    df, expected = feed
    got = _by_seq(attribution.attribute_event_time(df), "touch_seq", "search_domain", "search_keyword", "revenue")
    assert got == bf.attribute_event_time(expected)


def test_keyword_report(feed):
    df, expected = feed
    got = report.keyword_report(df).collect()
    want = bf.report(bf.attribute_sequence(expected))
    assert {(r["search_engine_domain"], r["search_keyword"]): r["revenue"] for r in got} == want
    ordered = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(got) + 1))
    keys = [(-r["revenue"], r["search_engine_domain"], r["search_keyword"]) for r in ordered]
    assert keys == sorted(keys)


SMALL = AttributionConfig(seq_bucket_lines=64)


def test_small_buckets_same_credits(feed):
    df, expected = feed
    seq = _by_seq(attribution.attribute_sequence(df, SMALL), "touch_seq", "search_domain", "search_keyword", "revenue")
    assert seq == bf.attribute_sequence(expected)
    tim = _by_seq(attribution.attribute_event_time(df, SMALL), "touch_seq", "search_domain", "search_keyword", "revenue")
    assert tim == bf.attribute_event_time(expected)


def test_out_of_order_small_buckets(feed):
    df, expected = feed
    got = _by_seq(attribution.out_of_order_hits(df, SMALL), "hit_time", "prior_max_time")
    best, want = {}, {}
    for e in sorted(expected, key=lambda x: x["hit_seq"]):
        if not e["identified"] or e["hit_time"] is None:
            continue
        v = (e["ip"], e["user_agent"])
        if v in best and best[v] > e["hit_time"]:
            want[e["hit_seq"]] = (e["hit_time"], best[v])
        best[v] = max(best.get(v, e["hit_time"]), e["hit_time"])
    assert got == want


def test_report_per_file(spark):
    from lasttouch.plans import jobs

    df = tables.hit_log(spark, data_dir("sf0.01"))
    rows = [r.asDict() for r in df.select("hit_seq", "file_name", *bf.REQUIRED).collect()]
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    want = {}
    for name, lines in by_file.items():
        totals = bf.report(bf.attribute_sequence(bf.enrich(lines)))
        ordered = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
        for i, ((d, k), rev) in enumerate(ordered):
            want[(name, d, k)] = (rev, i + 1)
    got = {(r["file_name"], r["search_engine_domain"], r["search_keyword"]): (r["revenue"], r["rank"])
           for r in jobs.keyword_report_per_file(df, SMALL).collect()}
    assert got == want


def _raw(df):
    return [r.asDict() for r in df.select("hit_seq", *bf.REQUIRED).collect()]


def test_field_parse_failures(feed):
    from lasttouch.operators import quality

    df, _ = feed
    rows = _raw(df)
    want = {"hit_time_gmt": [0, 0], "date_time": [0, 0], "price": [0, 0]}
    for r in rows:
        if bf.clean(r["hit_time_gmt"]):
            want["hit_time_gmt"][0] += 1
            want["hit_time_gmt"][1] += bf.hit_time(r["hit_time_gmt"]) is None
        if bf.clean(r["date_time"]):
            want["date_time"][0] += 1
            want["date_time"][1] += bf.event_date_time(r["date_time"]) is None
        for item in (r["product_list"] or "").split(","):
            fields = item.split(";")
            if len(fields) >= 4 and fields[3].strip():
                want["price"][0] += 1
                want["price"][1] += bf.price(fields[3]) is None
    got = {r["field"]: [r["present"], r["invalid"]] for r in quality.field_parse_failures(df).collect()}
    assert got == want


def test_referrer_mix_and_param_usage(feed):
    from lasttouch.operators import quality

    df, expected = feed
    rows = _raw(df)
    ident = {e["hit_seq"]: e["identified"] for e in expected}
    mix, usage = {}, {}
    for r in rows:
        ref = r["referrer"]
        if bf.clean(ref) is None:
            cls = "direct"
        elif bf.domain(ref) is None:
            cls = "unparsable"
        elif not bf.external(ref):
            cls = "internal"
        elif bf.touch(ref) is not None:
            cls = "search"
            key = (bf.domain(ref), bf.keyword_and_param(ref)[1])
            usage[key] = usage.get(key, 0) + 1
        else:
            cls = "other_external"
        hits_, idn = mix.get(cls, (0, 0))
        mix[cls] = (hits_ + 1, idn + ident[r["hit_seq"]])
    got = {r["referrer_class"]: (r["hits"], r["identified"]) for r in quality.referrer_mix(df).collect()}
    assert got == mix and sum(h for h, _ in got.values()) == len(rows)
    got_usage = {(r["search_domain"], r["param"]): r["touches"] for r in hits.search_param_usage(df).collect()}
    assert got_usage == usage


def test_reconciliation_and_daily_revenue(feed):
    from decimal import ROUND_HALF_UP, Decimal

    df, expected = feed
    credits = bf.attribute_sequence(expected)
    paid = [e for e in expected if e["is_purchase"] and e["revenue"] > 0]
    ident = [e for e in paid if e["identified"]]
    r = report.revenue_reconciliation(df).first()
    assert r["purchase_revenue"] == sum((e["revenue"] for e in ident), Decimal(0))
    assert r["attributed_revenue"] == sum((c[3] for c in credits.values()), Decimal(0))
    assert r["unattributed_purchases"] == sum(1 for e in ident if e["hit_seq"] not in credits)
    assert r["unattributed_revenue"] == sum((e["revenue"] for e in ident if e["hit_seq"] not in credits), Decimal(0))
    assert r["unidentified_purchase_revenue"] == sum((e["revenue"] for e in paid if not e["identified"]), Decimal(0))
    by_seq = {e["hit_seq"]: e for e in expected}
    sums = {}
    for seq, (_, d, k, rev) in credits.items():
        t = by_seq[seq]["event_date_time"]
        key = (t.date() if t else None, d, k)
        total, n = sums.get(key, (Decimal(0), 0))
        sums[key] = (total + rev, n + 1)
    want = {k: (v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), n) for k, (v, n) in sums.items()}
    got = {(x["purchase_date"], x["search_domain"], x["search_keyword"]): (x["revenue"], x["purchases"])
           for x in report.daily_keyword_revenue(df).collect()}
    assert got == want


def test_event_time_with_all_lines_in_one_second(spark):
    # Made-up lines of one visitor: searches at second 5, purchases at 5 and 6, some both.
    rows = [(i, "1.1.1.1", "UA", 6 if i % 7 == 0 else 5, ("g.com", f"k{i}") if i % 3 == 0 else None, 1 if i % 2 else None) for i in range(900)]
    schema = "hit_seq bigint, ip string, user_agent string, hit_time bigint, touch struct<search_domain: string, search_keyword: string>, revenue int"
    lines = spark.createDataFrame(rows, schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["hit_seq"]: r["touch_seq"] for r in attribution.credit_event_time(lines, AttributionConfig()).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    latest = max(i for i, _, _, time, touch, _ in rows if touch and time == 5)
    assert got == {i: latest for i, _, _, time, _, paid in rows if paid and time == 6}
