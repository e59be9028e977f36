"""Streaming and incremental jobs equal their batch versions, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lasttouch.operators import attribution, hits, quality, report
from lasttouch.plans import incremental
from lasttouch.sources import tables
from lasttouch.streaming import attribution as sa
from lasttouch.streaming import event_time as se
from lasttouch.streaming import ingest as si
from tests.conftest import data_dir

CHUNKS = 5


@pytest.fixture(scope="module")
def feed(spark):
    return tables.hit_log(spark, data_dir("sf0.01"))


def _land(spark, df, tmp, chunks=CHUNKS):
    """Write df as ``chunks`` files in hit_seq order with increasing file times."""
    top = df.agg(F.max("hit_seq")).first()[0] + 1
    folder = tmp / "landing"
    folder.mkdir()
    for i in range(chunks):
        part = df.filter((F.col("hit_seq") * chunks / top >= i) & (F.col("hit_seq") * chunks / top < i + 1))
        part.coalesce(1).write.parquet(str(tmp / f"stage{i}"))
        (src,) = [p for p in os.listdir(tmp / f"stage{i}") if p.startswith("part-")]
        os.link(tmp / f"stage{i}" / src, folder / f"{i:04d}.parquet")
        os.utime(folder / f"{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def _stream(spark, folder, schema, per_trigger):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


CREDIT = ("hit_seq", "touch_seq", "search_domain", "search_keyword", "revenue")


def test_attribute_stream_restart_equals_batch(spark, feed, tmp_path):
    landing = _land(spark, feed, tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    # First run sees two files only, then the query is started again from its checkpoint.
    first = tmp_path / "partial"
    first.mkdir()
    for name in sorted(os.listdir(landing))[:2]:
        os.link(os.path.join(landing, name), first / name)
        os.utime(first / name, (os.stat(os.path.join(landing, name)).st_mtime,) * 2)
    sa.attribute_stream(_stream(spark, str(first), feed.schema, 1), out, ckpt).awaitTermination()
    for name in sorted(os.listdir(landing))[2:]:
        os.link(os.path.join(landing, name), first / name)
        os.utime(first / name, (os.stat(os.path.join(landing, name)).st_mtime,) * 2)
    sa.attribute_stream(_stream(spark, str(first), feed.schema, 2), out, ckpt).awaitTermination()
    streamed = sa.credited_purchases(spark, out)
    assert _rows(streamed, *CREDIT) == _rows(attribution.attribute_sequence(feed), *CREDIT)


def test_keyword_totals_and_counters_stream(spark, feed, tmp_path):
    landing = _land(spark, feed, tmp_path)
    totals = str(tmp_path / "totals")
    sa.keyword_report_stream(_stream(spark, landing, feed.schema, 2), totals, str(tmp_path / "c1")).awaitTermination()
    got = {(r[0], r[1]): r[2] for r in sa.running_totals(spark, totals).collect()}
    want = {(r[0], r[1]): r[2] for r in report.keyword_report(feed).collect()}
    assert got == want
    counters, credits = str(tmp_path / "counters"), str(tmp_path / "credits")
    sa.line_counters_stream(_stream(spark, landing, feed.schema, 1), counters, str(tmp_path / "c2")).awaitTermination()
    sa.attribute_stream(_stream(spark, landing, feed.schema, 3), credits, str(tmp_path / "c3")).awaitTermination()
    assert sa.quality_summary_of(spark, counters, credits).first().asDict() == report.quality_summary(feed).first().asDict()


def test_event_time_stream_with_late_files(spark, feed, tmp_path):
    landing = _land(spark, feed, tmp_path)
    # Deliver the files in reverse order: later searches arrive before earlier ones.
    for i, name in enumerate(sorted(os.listdir(landing), reverse=True)):
        os.utime(os.path.join(landing, name), (2_000_000 + i, 2_000_000 + i))
    state = str(tmp_path / "state")
    se.attribute_stream_event_time(_stream(spark, landing, feed.schema, 2), state, str(tmp_path / "ck")).awaitTermination()
    assert _rows(se.event_time_credits(spark, state), *CREDIT) == _rows(attribution.attribute_event_time(feed), *CREDIT)


def test_dedup_stream_equals_batch(spark, feed, tmp_path):
    landing = _land(spark, feed, tmp_path)
    out = str(tmp_path / "dedup")
    si.dedup_hits_stream(_stream(spark, landing, feed.schema, 2), out, str(tmp_path / "ck")).awaitTermination()
    got = si.distinct_hits(spark, out)
    want = quality.dedup_hits(feed)
    assert _rows(got, *feed.columns) == _rows(want, *feed.columns)
    copies = quality.repeated_hits(feed).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert got.count() == feed.count() - copies


def test_feed_ingest_stream(spark, tmp_path):
    from lasttouch.sources import feed as feed_src

    lines = tables.feed_lines(spark, data_dir("sf0.01"))
    folder = tmp_path / "landing"
    folder.mkdir()
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for i, name in enumerate(names):
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(str(tmp_path / f"s{i}"))
        (src,) = [p for p in os.listdir(tmp_path / f"s{i}") if p.startswith("part-")]
        os.link(tmp_path / f"s{i}" / src, folder / f"{i:04d}.parquet")
    out = str(tmp_path / "ingest")
    si.feed_ingest_stream(_stream(spark, str(folder), lines.schema, 3), out, str(tmp_path / "ck")).awaitTermination()
    cols = ("file_name", "line_no", "hit_time_gmt", "referrer")
    assert _rows(si.ingested_hits(spark, out), *cols) == _rows(feed_src.scan_hits_tsv(lines), *cols)
    bad = {r["file_name"] for r in feed_src.validate_columns(lines).filter("not valid").collect()}
    assert {r["file_name"] for r in si.quarantined_files(spark, out).collect()} == bad


def test_incremental_merge_per_file_equals_one_run(spark, feed, tmp_path):
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    assert incremental.merge_files(spark, feed, one) > 0
    while incremental.merge_files(spark, feed, many, max_files=60):
        pass
    assert incremental.merge_files(spark, feed, many) == 0
    touch_cols = ("ip", "user_agent", "touch_seq", "search_domain", "search_keyword", "touch_count")
    want_touch = _rows(attribution.visitor_latest_touch(feed), *touch_cols)
    assert _rows(incremental.visitor_touch_table(spark, one), *touch_cols) == want_touch
    assert _rows(incremental.visitor_touch_table(spark, many), *touch_cols) == want_touch
    total_cols = ("search_domain", "search_keyword", "revenue", "purchases")
    want_totals = _rows(report.revenue_by_keyword(report.credits(feed)), *total_cols)
    assert _rows(incremental.keyword_totals_table(spark, many), *total_cols) == want_totals
    assert _rows(incremental.keyword_totals_table(spark, one), *total_cols) == want_totals


def test_change_store_writes_what_changed(spark, tmp_path):
    store = incremental.state_store(spark, str(tmp_path / "state"))
    known, written = {}, {}
    for version in range(1, 17):
        new = [(f"ip{i}", "UA", 100 * version + i, "g.com", "k", 1) for i in {version % 5, 7, 20 + version}]
        for _ in range(2):  # a repeated run replaces what the first one wrote
            store.write(version, {"touches": spark.createDataFrame(new, incremental.TOUCH_SCHEMA)})
        store.commit(version)
        for ip, _, seq, *_ in new:
            known[ip] = (seq, known.get(ip, (0, 0))[1] + 1)
        written[version] = spark.read.parquet(str(tmp_path / "state" / f"v={version}" / "touches")).count()
        got = {r["ip"]: (r["touch_seq"], r["touch_count"]) for r in incremental.visitor_touch_table(spark, store.root).collect()}
        assert got == known
    assert all(written[v] == 3 for v in range(1, 17, 2)) and written[16] == len(known)
    assert len([f for f in os.listdir(tmp_path / "state") if f.startswith("v=")]) <= 6


def test_dedup_stream_tells_apart_which_column_is_null(spark, feed, tmp_path):
    # Three made-up deliveries of one line: the second has the city's value as its region.
    line = feed.orderBy("hit_seq").limit(1).drop("hit_seq", "geo_city", "geo_region")
    places = spark.createDataFrame([(0, "x", None), (1, None, "x"), (2, "x", None)], "hit_seq bigint, geo_city string, geo_region string")
    hits = line.crossJoin(places).select(feed.columns)
    stream = _stream(spark, _land(spark, hits, tmp_path, chunks=3), feed.schema, 1)
    si.dedup_hits_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert _rows(si.distinct_hits(spark, str(tmp_path / "out")), "hit_seq") == [(0,), (1,)]
