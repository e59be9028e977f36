"""The skew-safe primitives against direct Python computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lasttouch.operators.scan import global_rank, in_slices, prior_max, running


def test_global_rank_many_slices(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 30), f"d{rng.randint(0, 5)}", f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "revenue int, domain string, keyword string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df, [("revenue", True), ("domain", False), ("keyword", False)])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {(r["domain"], r["keyword"]): r["rank"] for r in ranked.collect()}
    want = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert got == {(d, k): i + 1 for i, (_, d, k) in enumerate(want)}


def test_global_rank_empty(spark):
    df = spark.createDataFrame([], "a int")
    assert global_rank(df, [("a", False)]).count() == 0


@pytest.mark.parametrize("width", [1, 3, 50, 10_000])
@pytest.mark.parametrize("inclusive", [True, False])
def test_prior_max_matches_naive(spark, width, inclusive):
    rng = random.Random(width)
    # One key holds most rows, as a shared gateway would.
    rows = [(i, rng.choice(["hot"] * 8 + ["a", "b"]), rng.choice([None, None, rng.randint(0, 100)]), rng.random() < 0.3)
            for i in range(600)]
    df = spark.createDataFrame(rows, "o bigint, k string, v int, t boolean")
    out = prior_max(df, ["k"], F.floor(F.col("o") / width), "o", F.col("v"), inclusive=inclusive, targets=F.col("t"))
    got = {r["o"]: r["prior"] for r in out.collect()}
    want = {}
    for o, k, _, t in rows:
        if t:
            vals = [v for o2, k2, v, _ in rows if k2 == k and v is not None and (o2 <= o if inclusive else o2 < o)]
            want[o] = max(vals) if vals else None
    assert got == want


@pytest.mark.parametrize(("backward", "inclusive"), [(False, True), (True, True), (True, False)])
def test_running_totals_over_a_key_of_many_slices(spark, backward, inclusive):
    rng = random.Random(11)
    rows = [(i, rng.choice(["hot"] * 8 + ["a", None]), rng.randint(0, 3), rng.choice([None, rng.randint(0, 100)])) for i in range(900)]
    df = spark.createDataFrame(rows, "i bigint, k string, o int, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sliced = in_slices(df, ["k"], ["o", "i"])
        assert sliced.filter("k = 'hot'").select("_slice").distinct().count() > 2
        out = running(sliced, ["k"], sums={"total": F.col("v")}, last={"latest": F.col("v")}, backward=backward, inclusive=inclusive).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r["i"]: (r["total"], r["latest"]) for r in out}
    want, total, latest = {}, {}, {}
    for i, k, _, v in sorted(rows, key=lambda r: (r[2], r[0]), reverse=backward):
        before = (total.get(k, 0), latest.get(k))
        total[k] = before[0] + (v or 0)
        latest[k] = before[1] if v is None else v
        want[i] = (total[k], latest[k]) if inclusive else before
    assert got == want


def test_running_totals_of_no_rows(spark):
    sliced = in_slices(spark.createDataFrame([], "k string, o int"), ["k"], ["o"])
    assert running(sliced, ["k"], sums={"n": F.lit(1)}).count() == 0
