"""Plan shape of the batch jobs: native expressions only, one parse of the feed."""

from __future__ import annotations

import re

import pytest

from lasttouch.operators import attribution, hits, quality, report
from lasttouch.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feed(spark):
    return tables.hit_log(spark, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "build",
    [
        lambda h: report.keyword_report(h),
        lambda h: report.keyword_report(h, mode=report.EVENT_TIME),
        lambda h: hits.enrich_hits(h),
        lambda h: attribution.out_of_order_hits(h),
    ],
)
def test_no_python_in_batch_plans(feed, build):
    plan = _plan(build(feed))
    assert not any(node in plan for node in PYTHON_NODES)


def test_attribution_reads_parsed_lines_once_per_half(feed):
    plan = _plan(attribution.attribute_sequence(feed))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    # Both halves of the sliced scan read the written lines; the raw feed is not read here.
    assert len(scans) == 2 and all("referrer" not in s for s in scans)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "build",
    [hits.search_domain, hits.external_referrers, hits.search_keyword, hits.search_touch, hits.search_hits, hits.search_param_usage],
)
def test_filters_do_not_repeat_referrer_parsing(feed, build):
    plan = build(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("regexp_extract(") <= 2


@pytest.mark.parametrize("build", [quality.repeated_hits])
def test_repeats_are_found_without_sorting_whole_lines(feed, build):
    plan = build(feed)._jdf.queryExecution().optimizedPlan().toString()
    keys = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert any("_content_a" in k for k in keys) and not any("pagename" in k or "user_agent" in k for k in keys)
