"""Every stage of the corpus pipeline over a small corpus with null and empty texts,
repeated rows, columns named like those that stages compute, and over an empty table."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lasttouch.llm.line_dedup import dedup_lines
from lasttouch.sources.tables import read_table
from tests.conftest import data_dir

# Made-up text that no other document shares.
FRESH = " ".join(f"zeb{i} quor{i * 7} lum{i * 3}" for i in range(30))
EXTRA = {"score": "own score", "n_lines": "own lines", "n_removed": "own removed", "own": "own"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """The corpus tables without ``documents``."""
    folder = tmp_path_factory.mktemp("corpus")
    for table in ("labels", "benchmark"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{table}.parquet"), folder)
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark, folder):
    real = read_table(spark, data_dir("sf0.001"), "documents")
    item = read_table(spark, folder, "benchmark").filter("text is not null").orderBy(F.length("text").desc()).first()["text"]
    texts = {900001: None, 900002: "", 900003: FRESH, 900004: FRESH + " end", 900005: f"{FRESH[::-1]} {item}", 900006: "a line of its own here\n" + FRESH}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    odd = rows.select([
        F.col(c).cast(real.schema[c].dataType) if c in ("doc_id", "text") else
        F.length("text").cast(real.schema[c].dataType).alias(c) if c == "n_chars" else F.lit(None).cast(real.schema[c].dataType).alias(c)
        for c in real.columns
    ])
    every = real.unionByName(odd).unionByName(odd.filter("doc_id = 900003"))
    return every.select("*", *[F.lit(v).alias(k) for k, v in EXTRA.items()]).cache()


def _by_id(rows):
    return {r["doc_id"]: r["text"] for r in rows}


def test_filters(spark, docs, folder):
    before = _by_id(docs.collect())
    for stage in (corpus_pipeline.reject_toxic, corpus_pipeline.keep_one_of_each_group, corpus_pipeline.reject_contaminated):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert left.exceptAll(docs).count() == 0, stage.__name__
        ids = set(_by_id(left.select("doc_id", "text").collect()))
        gone = set(before) - ids
        assert {900001, 900002, 900003} <= ids and len(gone) < len(before) / 2, stage.__name__
        assert (900004 in gone) == (stage is corpus_pipeline.keep_one_of_each_group)
        assert (900005 in gone) == (stage is corpus_pipeline.reject_contaminated)


def test_repeated_lines(spark, docs, folder):
    left = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    rows = left.collect()
    want = {r["doc_id"]: r["text"] for r in dedup_lines(docs.select("doc_id", "text")).collect() if not r["n_removed"] or r["text"].strip()}
    assert left.schema.names == docs.columns and _by_id(rows) == want
    assert want[900006] == "a line of its own here" and 900004 not in want and want[900001] is None
    for r in rows:
        assert {k: r[k] for k in EXTRA} == EXTRA
        assert r["doc_id"] != 900006 or r["n_chars"] == len(r["text"])


def test_token_ids(spark, docs, folder):
    rows = corpus_pipeline.to_token_ids(spark, docs, folder).collect()
    assert len(rows) == docs.count() and all(r["intact"] and len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (900001, 900002)} == {0}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, docs, folder, name, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
