"""No row is lost or repeated: report files, arriving files, state commits and large ids.
All hits and files are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lasttouch.operators import attribution, quality, report
from lasttouch.plans import incremental, jobs
from lasttouch.sources import feed, sink, tables
from lasttouch.sources.tsv import read_hits_tsv
from lasttouch.streaming import attribution as sa
from lasttouch.streaming import ingest as si
from tests import bruteforce as bf
from tests.conftest import data_dir

HEADER = ["hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "product_list", "referrer"]
HIT_SCHEMA = "hit_seq bigint, " + ", ".join(f"{c} string" for c in HEADER)


def _bought(seq, keyword):
    return (seq, str(seq % 10**6), "2024-05-01 10:00:00", "UA", "1.1.1.1", "1", "A;x;1;5;", f"http://find.example/?q={keyword}")


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def _land(spark, frames, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        (name,) = [n for n in os.listdir(tmp_path / f"part{i}") if n.startswith("part-")]
        os.link(tmp_path / f"part{i}" / name, folder / f"{i:03d}.parquet")
        os.utime(folder / f"{i:03d}.parquet", (1_000_000 + i,) * 2)
    return folder


def test_report_keeps_every_row_when_files_are_limited(spark, tmp_path):
    hits = spark.createDataFrame([_bought(i, f"k{i}") for i in range(5)], HIT_SCHEMA)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        path = sink.write_report_tsv(report.keyword_report(hits), str(tmp_path), "r.tab")
        per_file = jobs.write_hit_reports_per_file(spark, hits.withColumn("file_name", F.lit("f")), str(tmp_path / "each"))
        assert per_file.count() == 5
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(open(path).readlines()) == 6
    assert len(open(tmp_path / "each" / "f" / "2024-05-01_SearchKeywordPerformance.tab").readlines()) == 6


def test_run_counts_and_reads_keywords_with_line_breaks(spark, tmp_path):
    rows = [_bought(1, "a%0Ab"), _bought(2, "c%0Dd"), _bought(3, "plain")]
    spark.createDataFrame(rows, HIT_SCHEMA).write.parquet(str(tmp_path / "hits"))
    out = tmp_path / "out[1]"
    out.mkdir()
    result = jobs.run_keyword_report(spark, str(tmp_path / "hits"), str(out), fmt="parquet")
    assert result.keywords_found == 3
    lines = [r["line"] for r in sink.read_report_lines(spark, result.output_path).orderBy("line_no").collect()]
    assert lines[1:] == ['find.example\t"a\nb"\t5.00', 'find.example\t"c\rd"\t5.00', "find.example\tplain\t5.00"]


def test_one_carriage_return_is_dropped(spark):
    lines = [("f", 1, "\t".join(HEADER)), ("f", 2, "1\t\t\t\t\t\tabc\r\r")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    assert feed.scan_hits_tsv(df).first()["referrer"] == "abc\r"


def test_header_names_are_compared_exactly(spark, tmp_path):
    (tmp_path / "h.tsv").write_text("\t".join(["IP", *HEADER]) + "\n" + "\t".join(["no", "1", "", "UA", "yes", "", "", ""]) + "\n")
    assert read_hits_tsv(spark, str(tmp_path / "h.tsv")).first()["ip"] == "yes"


def test_export_file_over_several_batches(spark, tmp_path):
    lines = tables.feed_lines(spark, data_dir("sf0.01"))
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").limit(4).collect()]
    lines = lines.filter(F.col("file_name").isin(names))
    # The last lines come first, so most lines wait for their header.
    order = F.when(F.col("line_no") > 60, 0).when(F.col("line_no") > 1, 1).otherwise(2)
    folder = _land(spark, [lines.filter(order == i) for i in range(3)], tmp_path)
    out = str(tmp_path / "out")
    si.feed_ingest_stream(_stream(spark, folder, lines.schema), out, str(tmp_path / "ck")).awaitTermination()
    rows = lambda df: sorted(map(str, df.select("file_name", "line_no", "ip", "referrer").collect()))
    assert rows(si.ingested_hits(spark, out)) == rows(feed.scan_hits_tsv(lines))


def test_stream_keeps_large_ids(spark, tmp_path):
    big = 2**53 + 1
    search = (big, "1", "", "UA", "1.1.1.1", "", "", "http://find.example/?q=kettle")
    buy = (big + 2, "2", "", "UA", "1.1.1.1", "1", "A;x;1;5;", "")
    frames = [spark.createDataFrame([r], HIT_SCHEMA) for r in (search, buy)]
    out = str(tmp_path / "out")
    sa.attribute_stream(_stream(spark, _land(spark, frames, tmp_path), frames[0].schema), out, str(tmp_path / "ck")).awaitTermination()
    assert [tuple(r)[:2] for r in sa.credited_purchases(spark, out).collect()] == [(big + 2, big)]


def test_interrupted_commit_resumes(spark, tmp_path):
    store = incremental.StateStore(spark, str(tmp_path))
    for version in (1, 2, 3):
        store.write(version, {"t": spark.range(version)})
        store.commit(version)
    assert store.version() == 3 and not (tmp_path / "v=1").exists() and (tmp_path / "v=2").exists()
    # A stop while the next pointer is written, and one between its two renames.
    (tmp_path / "CURRENT.new").write_text("")
    assert store.version() == 3
    os.rename(tmp_path / "CURRENT", tmp_path / "CURRENT.new")
    assert store.version() == 3
    store.commit(4)
    assert store.version() == 4


def _python_records(content):
    """Header and records of a delivered file; quotes count only at the start of a field."""
    records, fields, i = [], [], 0
    content += "" if content.endswith("\n") else "\n"
    while i < len(content):
        if content[i] == '"':
            j = i + 1
            while j < len(content) and (content[j] != '"' or content[j + 1 : j + 2] == '"'):
                j += 2 if content[j] == '"' else 1
            value, i = content[i + 1 : j].replace('""', '"'), j + 1
        else:
            value = ""
        end = min([k for k in (content.find("\t", i), content.find("\n", i)) if k >= 0] or [len(content)])
        fields.append(value + content[i:end])
        if content[end : end + 1] != "\t":
            fields[-1] = fields[-1].removesuffix("\r")
            if fields != [""]:
                records.append(fields)
            fields = []
        i = end + 1
    return records


@pytest.fixture(scope="module")
def delivered(spark):
    files = tables.hit_files(spark, data_dir("sf0.01"))
    hits = []
    for f in sorted(files.collect(), key=lambda f: f["file_no"]):
        header, *records = _python_records(f["content"]) or [[]]
        if set(HEADER) <= set(header):
            for n, r in enumerate(records, 1):
                place = {c: header.index(c) for c in HEADER}
                hits.append({"hit_seq": (f["file_no"] << 32) + n} | {c: (r[i] or None) if i < len(r) else None for c, i in place.items()})
    return files, bf.attribute_sequence(bf.enrich(hits))


def test_report_over_delivered_files(spark, delivered, tmp_path):
    files, credits = delivered
    got = jobs.report_files(spark, files, str(tmp_path)).collect()
    assert {(r["search_engine_domain"], r["search_keyword"]): r["revenue"] for r in got} == bf.report(credits)
    (name,) = [n for n in os.listdir(tmp_path) if n.endswith(".tab")]
    assert len(list(csv.reader(io.StringIO(open(tmp_path / name, newline="").read()), delimiter="\t"))) == len(got) + 1


def test_stream_over_delivered_files(spark, delivered, tmp_path):
    files, credits = delivered
    cut = files.approxQuantile("file_no", [0.3, 0.6], 0)
    frames = [files.filter(F.col("file_no") <= cut[0]), files.filter((F.col("file_no") > cut[0]) & (F.col("file_no") <= cut[1])), files.filter(F.col("file_no") > cut[1])]
    out = str(tmp_path / "out")
    sa.attribute_file_stream(_stream(spark, _land(spark, frames, tmp_path), files.schema), out, str(tmp_path / "ck")).awaitTermination()
    got = {(r["file_no"] << 32) + r["record_no"]: ((r["touch_file_no"] << 32) + r["touch_record_no"], *tuple(r)[4:]) for r in sa.credited_records(spark, out).collect()}
    assert got == credits


@pytest.fixture(scope="module")
def log(spark):
    hits = tables.hit_log(spark, data_dir("odd"))
    return hits, bf.attribute_sequence(bf.enrich([r.asDict() for r in hits.collect()]))


def test_rank_by_revenue_and_engines(log):
    hits, credits = log
    exact = {}
    for _, domain, keyword, revenue in credits.values():
        exact[domain, keyword] = exact.get((domain, keyword), Decimal(0)) + revenue
    totals = report.revenue_by_keyword(report.credits(hits))
    ranked = [tuple(r) for r in report.rank_by_revenue(totals).orderBy("rank").collect()]
    want = sorted(((d, k, v) for (d, k), v in exact.items()), key=lambda r: (-r[2], r[0], r[1]))
    assert ranked == [(*r, i) for i, r in enumerate(want, 1)]
    engines = {r["search_domain"]: r["revenue"] for r in report.revenue_by_engine(hits).collect()}
    cents = lambda v: v.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    assert engines == {d: cents(sum(v for (e, _), v in exact.items() if e == d)) for d in {d for d, _ in exact}}
    top = {(r["search_engine_domain"], r["engine_rank"]): r["search_keyword"] for r in report.top_keywords_per_engine(report.keyword_report(hits), 2).collect()}
    shown = sorted(bf.report(credits).items(), key=lambda r: (r[0][0], -r[1], r[0][1]))
    for domain in engines:
        own = [k for (d, k), _ in shown if d == domain][:2]
        assert [top[domain, i + 1] for i in range(len(own))] == own


def test_report_without_repeats(log):
    hits, _ = log
    first = {}
    for r in sorted((r.asDict() for r in hits.collect()), key=lambda r: r["hit_seq"]):
        first.setdefault(tuple(v for c, v in r.items() if c not in ("hit_seq", "file_name")), r)
    want = bf.report(bf.attribute_sequence(bf.enrich(list(first.values()))))
    got = report.keyword_report(quality.dedup_hits(hits)).collect()
    assert {(r["search_engine_domain"], r["search_keyword"]): r["revenue"] for r in got} == want


def test_touch_to_purchase_lag(log):
    hits, _ = log
    rows = {r["hit_seq"]: bf.hit_time(r["hit_time_gmt"]) for r in hits.select("hit_seq", "hit_time_gmt").collect()}
    lags = {}
    for seq, (touch, domain, _, _) in bf.attribute_event_time(bf.enrich([r.asDict() for r in hits.collect()])).items():
        lags.setdefault(domain, []).append((rows[seq] - rows[touch]) / 3600)
    got = {r["search_domain"]: (r["purchases"], r["mean_lag_hours"]) for r in attribution.touch_to_purchase_lag(hits).collect()}
    assert got == {d: (len(v), pytest.approx(sum(v) / len(v))) for d, v in lags.items()}
