"""Merged keyword spellings: made-up edge cases, and whole tables against Python."""

from __future__ import annotations

import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from lasttouch.operators import report
from lasttouch.operators.phrases import keyword_spellings
from lasttouch.sources import tables
from tests.conftest import data_dir


def _phrase(keyword):
    kept = [c if unicodedata.category(c)[0] in "LMN" else " " for c in unicodedata.normalize("NFC", keyword)]
    return " ".join(sorted("".join(kept).split(" "), key=str.encode)).strip() or keyword


def test_spellings(spark):
    rows = [
        ("a.com", "usb-c  cable", 5), ("b.com", "cable usb c", 3), ("a.com", "cable usb c", 3), ("a.com", "usb c cable%", 6), ("a.com", "caf\u00e9", 1),
        ("a.com", "cafe\u0301", 1), ("a.com", "cafe", 2), ("a.com", "?!", 1), ("a.com", "a\ufffdb b", 1), ("a.com", "Ⅸ x²", 1),
    ]
    table = spark.createDataFrame([(d, k, Decimal(v)) for d, k, v in rows], "search_domain string, search_keyword string, revenue decimal(28,6)")
    got = {tuple(r)[0]: tuple(r)[1:] for r in keyword_spellings(table).collect()}
    assert got == {
        "c cable usb": (3, "cable usb c", 17), "caf\u00e9": (2, "cafe\u0301", 2), "cafe": (1, "cafe", 2), "?!": (1, "?!", 1), "a b b": (1, "a\ufffdb b", 1),
        "x² Ⅸ": (1, "Ⅸ x²", 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spellings_of_a_feed(spark, folder):
    totals = report.revenue_by_keyword(report.credits(tables.hit_log(spark, data_dir(folder)))).cache()
    keywords, want = {}, {}
    for r in totals.collect():
        keywords[r["search_keyword"]] = keywords.get(r["search_keyword"], 0) + r["revenue"]
    for k in sorted(keywords, key=lambda k: (-keywords[k], k.encode())):
        row = want.setdefault(_phrase(k), [0, k, Decimal(0)])
        row[0], row[2] = row[0] + 1, row[2] + keywords[k]
    got = {r["phrase"]: tuple(r)[1:] for r in keyword_spellings(totals).collect()}
    assert got == {p: (n, k, v.quantize(Decimal("0.01"), ROUND_HALF_UP)) for p, (n, k, v) in want.items()}
