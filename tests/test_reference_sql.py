"""Spark queries against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from lasttouch.plans import queries
from lasttouch.sql_files import reference_sql
from tests.conftest import data_dir

TABLES = ("hit_log", "feed_lines", "event_codes", "events")
SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    con = duckdb.connect()
    folder = data_dir(request.param)
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return request.param, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, duck, name):
    folder, con = duck
    df = getattr(queries, name)(spark, data_dir(folder))
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = con.sql(SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
