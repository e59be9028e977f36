"""Reading hit files and writing the report file."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest

from lasttouch.operators import report
from lasttouch.plans import jobs
from lasttouch.sources import feed, sink, tables
from lasttouch.sources.feed import MissingColumnsError
from lasttouch.sources.tsv import read_hits_tsv
from tests.conftest import data_dir

HEADER = ["hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "product_list", "referrer"]
# Made-up hits: one search and two purchases by one visitor, and a purchase by another.
ROWS = [
    ["100", "2009-09-27 06:00:00", "UA", "1.1.1.1", "", "", "http://www.google.com/search?q=Ipod"],
    ["110", "2009-09-27 06:01:00", "UA", "1.1.1.1", "1", "A;x;1;190;", "http://www.shop.example/cart"],
    ["120", "2009-09-28 07:00:00", "UA", "1.1.1.1", "2,1", "A;x;1;10;,B;y;1;1.5;", ""],
    ["130", "bad", "UB", "2.2.2.2", "1", "A;x;1;99;", "http://www.bing.com/search?q=zune"],
]


def _write(path, header, rows, line_end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\t".join(header) + line_end)
        for r in rows:
            f.write("\t".join(r) + line_end)
    return str(path)


def _report_rows(spark, path):
    return [tuple(r) for r in report.keyword_report(read_hits_tsv(spark, path)).orderBy("rank").collect()]


EXPECTED = [("google.com", "ipod", report.MONEY and __import__("decimal").Decimal("201.50"), 1),
            ("bing.com", "zune", __import__("decimal").Decimal("99.00"), 2)]


def test_tsv_report(spark, tmp_path):
    assert _report_rows(spark, _write(tmp_path / "hits.tsv", HEADER, ROWS)) == EXPECTED


def test_reordered_and_extra_columns(spark, tmp_path):
    order = [6, 0, 5, 1, 4, 2, 3]
    header = [HEADER[i] for i in order] + ["extra"]
    rows = [[r[i] for i in order] + ["z"] for r in ROWS]
    assert _report_rows(spark, _write(tmp_path / "hits.tsv", header, rows)) == EXPECTED


def test_missing_column_names_it(spark, tmp_path):
    path = _write(tmp_path / "hits.tsv", HEADER[:-1], [r[:-1] for r in ROWS])
    with pytest.raises(MissingColumnsError, match="referrer"):
        read_hits_tsv(spark, path)


def test_wrong_case_is_missing(spark, tmp_path):
    header = ["Hit_Time_GMT"] + HEADER[1:]
    with pytest.raises(MissingColumnsError, match="hit_time_gmt"):
        read_hits_tsv(spark, _write(tmp_path / "hits.tsv", header, ROWS))


def test_short_row_and_quotes(spark, tmp_path):
    rows = [ROWS[0], ["140", "2009-09-27 06:00:00", '"U ""q"" A"', "3.3.3.3"]]
    hits = read_hits_tsv(spark, _write(tmp_path / "hits.tsv", HEADER, rows))
    got = {r["ip"]: r["user_agent"] for r in hits.collect()}
    assert got["3.3.3.3"] == 'U "q" A'
    assert hits.filter("ip = '3.3.3.3'").first()["referrer"] is None


def test_literal_bracket_path_and_run(spark, tmp_path):
    path = _write(tmp_path / "data[36][51].sql", HEADER, ROWS)
    out = tmp_path / "out"
    out.mkdir()
    result = jobs.run_keyword_report(spark, path, str(out))
    assert result.output_path.endswith("2009-09-28_SearchKeywordPerformance.tab")
    assert result.keywords_found == 2
    text = open(result.output_path, encoding="utf-8").read()
    assert text == "Search Engine Domain\tSearch Keyword\tRevenue\ngoogle.com\tipod\t201.50\nbing.com\tzune\t99.00\n"
    again = jobs.run_keyword_report(spark, path, str(out))
    assert again == result and sorted(os.listdir(out)) == [os.path.basename(result.output_path)]


def test_header_only_uses_run_date(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    result = jobs.run_keyword_report(spark, _write(tmp_path / "h.tsv", HEADER, []), str(out))
    assert os.path.basename(result.output_path) == f"{dt.date.today():%Y-%m-%d}_SearchKeywordPerformance.tab"
    assert open(result.output_path).read() == "Search Engine Domain\tSearch Keyword\tRevenue\n"
    assert result.keywords_found == 0


def test_latest_date_from_unidentified_row(spark, tmp_path):
    rows = ROWS + [["150", "2009-10-01 00:00:00", "", "", "", "", ""]]
    hits = read_hits_tsv(spark, _write(tmp_path / "hits.tsv", HEADER, rows))
    assert report.report_file_name(hits).first()[0] == "2009-10-01_SearchKeywordPerformance.tab"


def test_many_splits_same_report(spark, tmp_path):
    rows = [ROWS[i % 4][:] for i in range(4000)]
    path = _write(tmp_path / "big.tsv", HEADER, rows)
    whole = _report_rows(spark, path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        hits = read_hits_tsv(spark, path)
        assert hits.rdd.getNumPartitions() > 10
        assert _report_rows(spark, path) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_report_quotes_tabs_and_replaces(spark, tmp_path):
    rows = [["100", "2009-09-27 06:00:00", "UA", "1.1.1.1", "1", "A;x;1;5;", "http://g.com/?q=a%09b"],
            ["101", "2009-09-27 06:00:00", "UA", "1.1.1.1", "1", "A;x;1;5;", 'http://h.com/?q=say+%22hi%22']]
    hits = read_hits_tsv(spark, _write(tmp_path / "hits.tsv", HEADER, rows))
    out = str(tmp_path / "out")
    os.makedirs(out)
    (tmp_path / "out" / "r.tab").write_text("old")
    path = sink.write_report_tsv(report.keyword_report(hits), out, "r.tab")
    lines = [r["line"] for r in sink.read_report_lines(spark, path).orderBy("line_no").collect()]
    assert lines == ["Search Engine Domain\tSearch Keyword\tRevenue", 'g.com\t"a\tb"\t5.00', 'h.com\t"say ""hi"""\t5.00']
    parsed = list(csv.reader(io.StringIO(open(path).read()), delimiter="\t"))
    assert parsed[1] == ["g.com", "a\tb", "5.00"]


def _python_feed(lines):
    """Header check and field split of raw export lines, written directly in Python."""
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    rows, checks = {}, {}
    for name, ls in files.items():
        ls.sort()
        header = ls[0][1].removesuffix("\r").split("\t") if ls[0][0] == 1 else []
        missing = sorted(set(HEADER) - set(header))
        checks[name] = missing
        if missing:
            continue
        for no, line in ls[1:]:
            line = line.removesuffix("\r")
            if not line:
                continue
            fields, i = [], 0
            while True:
                if i < len(line) and line[i] == '"':
                    j, buf = i + 1, []
                    while j < len(line):
                        if line[j] == '"':
                            if j + 1 < len(line) and line[j + 1] == '"':
                                buf.append('"')
                                j += 2
                                continue
                            j += 1
                            break
                        buf.append(line[j])
                        j += 1
                    k = line.find("\t", j)
                    k = len(line) if k < 0 else k
                    fields.append("".join(buf) + line[j:k])
                else:
                    k = line.find("\t", i)
                    k = len(line) if k < 0 else k
                    fields.append(line[i:k])
                if k >= len(line):
                    break
                i = k + 1
            vals = {h: (fields[p] if p < len(fields) else None) for p, h in reversed(list(enumerate(header)))}
            rows[(name, no)] = tuple((vals.get(c) or None) for c in HEADER)
    return checks, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_lines_parse(spark, folder):
    lines = tables.feed_lines(spark, data_dir(folder))
    checks, want = _python_feed([r.asDict() for r in lines.collect()])
    got_checks = {r["file_name"]: list(r["missing_columns"]) for r in feed.validate_columns(lines).collect()}
    assert got_checks == checks
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in HEADER) for r in feed.scan_hits_tsv(lines).collect()}
    assert got == want


def test_feed_require_valid(spark):
    lines = spark.createDataFrame([("f1", 1, "ip\tuser_agent"), ("f1", 2, "a\tb")], "file_name string, line_no bigint, line string")
    with pytest.raises(MissingColumnsError, match="date_time, event_list, hit_time_gmt, product_list, referrer"):
        feed.require_valid(feed.validate_columns(lines))


def test_write_reports_per_file(spark, tmp_path):
    lines = tables.feed_lines(spark, data_dir("sf0.01"))
    out = tmp_path / "reports"
    out.mkdir()
    result = {r["file_name"]: r for r in jobs.write_reports_per_file(spark, lines, str(out)).collect()}
    checks = {r["file_name"]: list(r["missing_columns"]) for r in feed.validate_columns(lines).collect()}
    assert set(result) == set(checks)
    expected = {}
    for r in jobs.feed_report_per_file(lines).collect():
        expected.setdefault(r["file_name"], []).append(r)
    for name, missing in checks.items():
        row = result[name]
        if missing:
            assert row["report_path"] is None and all(c in row["error"] for c in missing)
            continue
        assert os.listdir(out / name) == [os.path.basename(row["report_path"])]
        text = open(row["report_path"], encoding="utf-8", newline="").read()
        assert text.startswith("Search Engine Domain\tSearch Keyword\tRevenue\n") and text.endswith("\n")
        parsed = list(csv.reader(io.StringIO(text), delimiter="\t"))
        want = sorted(expected.get(name, []), key=lambda r: r["rank"])
        assert parsed[1:] == [[r["search_engine_domain"], r["search_keyword"], str(r["revenue"])] for r in want]
        if want:
            assert os.path.basename(row["report_path"]) == want[0]["report_file"]


def test_handle_request_status(spark, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    settings = {"output_prefix": str(out)}
    assert jobs.handle_request(spark, {}, settings)["statusCode"] == 400
    missing = jobs.handle_request(spark, {"input_path": str(tmp_path / "nope.tsv")}, settings)
    assert missing["statusCode"] == 500
    bad = _write(tmp_path / "bad.tsv", HEADER[:-1], [r[:-1] for r in ROWS])
    answer = jobs.handle_request(spark, {"input_path": bad}, settings)
    assert answer["statusCode"] == 500 and "referrer" in answer["body"]["error"]
    path = _write(tmp_path / "hits.tsv", HEADER, ROWS)
    ok = jobs.handle_request(spark, {}, {**settings, "input_path": path})
    assert ok["statusCode"] == 200 and ok["body"]["keywords_found"] == 2
    assert ok["body"]["input_path"] == path and os.path.exists(ok["body"]["output_path"])
