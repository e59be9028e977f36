"""Edge vectors of the per-line rules, as small DataFrames."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lasttouch.operators import hits

# Referrer URLs made up for the test (malformed ones on purpose): (referrer, domain, keyword).
REFERRERS = [
    ("https://www.finder.example/s?q=kettle", "finder.example", "kettle"),
    ("https://look.example/all?lang=en&q=desk+lamp", "look.example", "desk lamp"),
    ("https://www.finder.example/s?q=Kettle", "finder.example", "kettle"),
    ("http://search.yahoo.com/search?p=cd+player", "search.yahoo.com", "cd player"),
    ("http://g.com/?p=b&q=a", "g.com", "a"),
    ("http://g.com/?q=a&q=b", "g.com", "a"),
    ("http://g.com/?q=&q=b", "g.com", "b"),
    ("http://g.com/?q=+&q=b&p=c", "g.com", "c"),
    ("http://g.com/?%71=a", "g.com", "a"),
    ("http://g.com/?q=caf%C3%A9", "g.com", "café"),
    ("http://g.com/?q=100%", "g.com", "100%"),
    ("http://g.com/?q=a b|c", "g.com", "a b|c"),
    ("http://g.com/?q=a%ffb", "g.com", "a�b"),
    ("http://g.com/?q=a%09b", "g.com", "a\tb"),
    ("http://g.com/?q=a=b;p=c", "g.com", "a=b;p=c"),
    ("http://U@WWW.G.com:8080/?q=a", "u@g.com:8080", "a"),
    ("http://awww.b.www.c/?q=a", "ab.www.c", "a"),
    ("//g.com/?q=a", "g.com", "a"),
    ("http://g.com/?q=shop.example", "g.com", "shop.example"),
    ("http://blog.example.net/?p=123", "blog.example.net", "123"),
    ("http://g.com/?Q=a", None, None),
    ("http://g.com/#q=a", None, None),
    ("http://www.shop.example/?q=a", None, None),
    ("http://notshop.example.org/?q=a", None, None),
    ("www.google.com/search?q=a", None, None),
    ("http://[bad/?q=a", None, None),
    ("", None, None),
    (None, None, None),
    ("  http://g.com/?q=%20x%20  ", "g.com", "x"),
    ("http://g.com/?q= ", None, None),
]


def _frame(spark, column, values):
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"hit_seq bigint, {column} string")


def test_referrer_vectors(spark):
    df = _frame(spark, "referrer", [r for r, _, _ in REFERRERS])
    got = {r["hit_seq"]: (r["search_domain"], r["search_keyword"]) for r in hits.search_touch(df).collect()}
    for i, (ref, dom, kw) in enumerate(REFERRERS):
        assert got.get(i, (None, None)) == (dom, kw), ref


def test_search_param_usage_names_the_parameter(spark):
    df = _frame(spark, "referrer", ["http://g.com/?text=a", "http://g.com/?p=b&q=", "http://h.com/?keyword=c"])
    got = {(r["search_domain"], r["param"]): r["touches"] for r in hits.search_param_usage(df).collect()}
    assert got == {("g.com", "text"): 1, ("g.com", "p"): 1, ("h.com", "keyword"): 1}


@pytest.mark.parametrize(
    "events, expected",
    [("1", True), ("1,12", True), ("2 , 1", True), (" 2 , 1", True), ("2,12", False), ("10,11,21", False),
     ("1.0", False), ("01", False), ("1=5", False), (None, False), ("", False), ("　1　,3", True)],
)
def test_purchase_flag(spark, events, expected):
    df = _frame(spark, "event_list", [events])
    assert hits.purchase_flag(df).first()["is_purchase"] is expected


# Product lists made up for the test, some deliberately malformed: (list, revenue).
PRODUCTS = [
    ("Kitchen;Kettle (steel);1;38.25;", "38.25"),
    ("A;x;2;10;,B;y;1; 5.5 ;", "15.5"),
    ("A;x;1;;", "0"),
    ("A;x", "0"),
    (None, "0"),
    ("A;x;1;$5;,B;y;1;7", "7"),
    ("A;x;1;30;,B;y;1;-40;", "-10"),
    ("A;x;1;1,299.00;", "1"),
    ("A;x, red;1;50;", "0"),
    ("A;x;1;1e2;", "100"),
    ("A;x;1;nan;,B;y;1;inf;,C;z;1;1_000;", "0"),
    ("A;x;1;1000000000000;,B;y;1;999999999999.5;", "999999999999.5"),
    ("A;x;1;.5;,B;y;1;5.;,C;z;1;+2E-1", "5.7"),
    ("A;x;1;0.0000005;", "0.000001"),
]


def test_product_revenue(spark):
    df = _frame(spark, "product_list", [p for p, _ in PRODUCTS])
    got = {r["hit_seq"]: r["revenue"] for r in hits.product_revenue(df).collect()}
    for i, (plist, want) in enumerate(PRODUCTS):
        assert got[i] == Decimal(want), plist


def test_product_items_sum_to_revenue(spark):
    df = _frame(spark, "product_list", ["A;x;2;10;,B;y;1; 5.5 ;", "A;x;1;$5;,B;y", "  "])
    df = df.withColumn("event_list", df.product_list)
    items = hits.product_items(df).collect()
    assert [(r["hit_seq"], r["item_no"], r["category"], r["product"], r["quantity"], r["price"]) for r in items] == [
        (0, 1, "A", "x", "2", Decimal("10")),
        (0, 2, "B", "y", "1", Decimal("5.5")),
        (1, 1, "A", "x", "1", None),
        (1, 2, "B", "y", None, None),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [("1254033280", 1254033280), (" -5 ", -5), ("+7", 7), ("NaN", None), ("1e9", None), ("1.0", None),
     ("", None), (None, None), ("1234567890123456789", None)],
)
def test_hit_time(spark, text, expected):
    df = _frame(spark, "hit_time_gmt", [text]).withColumn("date_time", hits.F.lit(None).cast("string"))
    assert hits.parse_hit_times(df).first()["hit_time"] == expected


@pytest.mark.parametrize(
    "text, ok",
    [("2025-9-7 6:04:00", True), ("2025-09-07 06:04:00", True), ("2025-09-31 12:00:00", False),
     ("0000-00-00 00:00:00", False), ("2025-09-07T06:04:00", False), ("2025-09-07 06:04:60", False),
     ("2024-02-29 23:59:59", True), ("2023-02-29 00:00:00", False), ("  2025-9-7 6:4:0 ", True), (None, False)],
)
def test_date_time(spark, text, ok):
    df = _frame(spark, "date_time", [text]).withColumn("hit_time_gmt", hits.F.lit(None).cast("string"))
    assert (hits.parse_hit_times(df).first()["event_date_time"] is not None) is ok


def test_normalize_strips_unicode_space(spark):
    df = spark.createDataFrame(
        [(1, "　 a b \t", "\x1c", None, "x", "y", "z", "w")],
        "hit_seq bigint, ip string, user_agent string, referrer string, event_list string, "
        "product_list string, hit_time_gmt string, date_time string",
    )
    row = hits.normalize_hits(df).first()
    assert row["ip"] == "a b" and row["user_agent"] is None and row["referrer"] is None
