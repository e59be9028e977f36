"""Records of text files against Python's csv reader, at several split sizes. All files are
made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest

from lasttouch.config import REQUIRED_COLUMNS
from lasttouch.plans.jobs import OPTIONAL_COLUMNS, import_hit_files
from lasttouch.sources.tsv import read_hits_tsv

FIELDS = ["", "a", 'say "hi"', '6" pipe', '"', "two\nlines", "tab\there", '""', "\n\n", "x\r\ny", "é 漢字", 'q"\n"q']


def _record(rng, width, last):
    fields = []
    for _ in range(width):
        value = rng.choice(FIELDS)
        quoted = value[:1] == '"' or any(c in value for c in "\t\n\r") or rng.random() < 0.2
        fields.append('"' + value.replace('"', '""') + '"' + rng.choice(["", "", "tail"]) if quoted else value)
    return "\t".join(fields) + last


def _files(folder):
    rng, texts = random.Random(7), {}
    for name in ("a", "b", "c"):
        header = rng.sample([*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS[:3], "more"], 11)
        end = "\r\n" if name == "b" else "\n"
        lines = ["\t".join(header) + end] + [_record(rng, rng.choice([11, 11, 11, 4, 12]), end) + rng.choice(["", "", end]) for _ in range(70)]
        texts[name] = "".join([*lines[:30], lines[0], *lines[30:]])
    texts["a"] = texts["a"].rstrip("\n")
    texts["c"] += 'x\t"never closed\t1\nend\n'
    for name, text in texts.items():
        (folder / name).write_text(text, encoding="utf-8", newline="")
    return texts


def _expected(text):
    rows = csv.reader(io.StringIO(text, newline=""), delimiter="\t")
    header = next(rows)
    return [tuple(dict(zip(header, row)).get(c) or None for c in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)) for row in rows if row]


@pytest.mark.parametrize("split", [900, 1 << 20])
def test_records_do_not_depend_on_splits(spark, tmp_path, split):
    (tmp_path / "in").mkdir()
    texts = _files(tmp_path / "in")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = import_hit_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    for name, text in texts.items():
        mine = sorted((r for r in got if r["file_name"].endswith("/" + name)), key=lambda r: r["record_no"])
        assert [r["record_no"] for r in mine] == list(range(1, len(mine) + 1))
        assert [tuple(r[c] for c in (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)) for r in mine] == _expected(text)


def test_records_equal_to_the_header_stay(spark, tmp_path):
    header = "\t".join(f'"{c}"' for c in REQUIRED_COLUMNS)
    (tmp_path / "joined.tsv").write_text(f"\n{header}\n1\t2\n\n{header}\n3\t4\n")
    hits = read_hits_tsv(spark, str(tmp_path / "joined.tsv")).orderBy("hit_seq").collect()
    assert [r["hit_time_gmt"] for r in hits] == ["1", "hit_time_gmt", "3"]


def test_repeated_and_missing_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text("\t".join([*REQUIRED_COLUMNS, "ip"]) + "\n" + "\t".join("12345678"))
    (tmp_path / "in" / "b").write_text("\t".join(REQUIRED_COLUMNS[1:]) + "\n1\n")
    (tmp_path / "in" / "c").write_text("")
    got = import_hit_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert [(r["ip"], r["record_no"], r["geo_city"]) for r in got] == [("8", 1, None)]
