"""Named queries over a folder of parquet tables (``hit_log``, ``feed_lines``,
``event_codes``). Each function takes a session and the folder and returns a DataFrame;
jobs that write files keep them in a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lasttouch.config import DEFAULT_CONFIG
from lasttouch.operators import attribution, credit_models, hits, keyword_planning, people, phrases, quality, removal_effect, report
from lasttouch.operators import visits as visit_operators
from lasttouch.plans import incremental, jobs
from lasttouch.session import materialize, work_dir
from lasttouch.sources import feed, sink, tables

cfg = DEFAULT_CONFIG


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return tables.hit_log(spark, folder)


# Per-line operators.
def normalize_hits(spark: SparkSession, folder: str) -> DataFrame:
    return hits.normalize_hits(_hits(spark, folder))


def identified_hits(spark: SparkSession, folder: str) -> DataFrame:
    return hits.identified_hits(_hits(spark, folder))


def search_domain(spark: SparkSession, folder: str) -> DataFrame:
    return hits.search_domain(_hits(spark, folder), cfg)


def external_referrers(spark: SparkSession, folder: str) -> DataFrame:
    return hits.external_referrers(_hits(spark, folder), cfg)


def search_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return hits.search_keyword(_hits(spark, folder), cfg)


def search_touch(spark: SparkSession, folder: str) -> DataFrame:
    return hits.search_touch(_hits(spark, folder), cfg)


def purchase_flag(spark: SparkSession, folder: str) -> DataFrame:
    return hits.purchase_flag(_hits(spark, folder), cfg)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return hits.product_revenue(_hits(spark, folder))


def parse_hit_times(spark: SparkSession, folder: str) -> DataFrame:
    return hits.parse_hit_times(_hits(spark, folder))


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return hits.search_hits(_hits(spark, folder), cfg)


def purchase_hits(spark: SparkSession, folder: str) -> DataFrame:
    return hits.purchase_hits(_hits(spark, folder), cfg)


def enrich_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the typed hit table below the work folder and returns it read back."""
    out = work_dir(spark, "enriched-hits")
    hits.enrich_hits(_hits(spark, folder), cfg).write.parquet(out)
    return spark.read.parquet(out)


def product_items(spark: SparkSession, folder: str) -> DataFrame:
    return hits.product_items(_hits(spark, folder), cfg)


def search_param_usage(spark: SparkSession, folder: str) -> DataFrame:
    return hits.search_param_usage(_hits(spark, folder), cfg)


# Attribution.
def attribute_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribute_sequence(_hits(spark, folder), cfg)


def attribute_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribute_event_time(_hits(spark, folder), cfg)


def purchase_search_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.purchase_search_pairs(_hits(spark, folder), cfg)


def latest_search_per_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.latest_earlier_search(_hits(spark, folder), cfg)


def visitor_latest_touch(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.visitor_latest_touch(_hits(spark, folder), cfg)


def attribution_mode_diff(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribution_mode_diff(_hits(spark, folder), cfg)


def touch_to_purchase_lag(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.touch_to_purchase_lag(_hits(spark, folder), cfg)


def out_of_order_hits(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.out_of_order_hits(_hits(spark, folder), cfg)


def keyword_credit_models(spark: SparkSession, folder: str) -> DataFrame:
    return credit_models.keyword_credit_models(_hits(spark, folder), cfg)


def engine_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    return removal_effect.engine_removal_effect(_hits(spark, folder), cfg)


def stitch_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the table of identifiers and people and returns it read back."""
    out = work_dir(spark, "people")
    people.stitch_visitors(_hits(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


# Reports.
def revenue_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return report.revenue_by_keyword(report.credits(_hits(spark, folder), cfg))


def keyword_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return phrases.keyword_spellings(revenue_by_keyword(spark, folder))


def rank_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return report.rank_by_revenue(report.revenue_by_keyword(report.credits(_hits(spark, folder), cfg)))


def keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.keyword_report(_hits(spark, folder), cfg, report.SEQUENCE)


def keyword_report_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return report.keyword_report(_hits(spark, folder), cfg, report.EVENT_TIME)


def keyword_report_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return report.keyword_report(quality.dedup_hits(_hits(spark, folder)), cfg, report.SEQUENCE)


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    return report.format_report(report.keyword_report(_hits(spark, folder), cfg))


def keywords_found(spark: SparkSession, folder: str) -> DataFrame:
    return report.keywords_found(report.keyword_report(_hits(spark, folder), cfg))


def latest_hit_date(spark: SparkSession, folder: str) -> DataFrame:
    return report.latest_hit_date(_hits(spark, folder))


def report_file_name(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_file_name(_hits(spark, folder), cfg)


def write_report_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the report file into a fresh folder and returns its lines read back."""
    h = _hits(spark, folder)
    name = report.report_file_name(h, cfg).first()["report_file"]
    path = sink.write_report_tsv(report.keyword_report(h, cfg), work_dir(spark, "report"), name)
    return sink.read_report_lines(spark, path)


def keyword_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole job on the hit table and answers with paths and keywords_found."""
    return jobs.keyword_report_run(
        spark, f"{folder.rstrip('/')}/hit_log.parquet", work_dir(spark, "reports"), fmt="parquet"
    )


def keyword_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one dated report per delivery file and returns the rows of all."""
    return jobs.write_hit_reports_per_file(spark, _hits(spark, folder), work_dir(spark, "reports"), cfg)


def revenue_by_engine(spark: SparkSession, folder: str) -> DataFrame:
    return report.revenue_by_engine(_hits(spark, folder), cfg)


def daily_keyword_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return report.daily_keyword_revenue(_hits(spark, folder), cfg)


def revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the table of versions and returns it read back."""
    out = work_dir(spark, "revenue-history")
    report.revenue_history(_hits(spark, folder), cfg).write.parquet(out)
    return spark.read.parquet(out)


def keyword_products(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_planning.keyword_products(_hits(spark, folder), cfg)


def related_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_planning.related_keywords(_hits(spark, folder), cfg)


def keyword_bid_values(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_planning.keyword_bid_values(_hits(spark, folder), cfg)


def keyword_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return report.keyword_conversion(_hits(spark, folder), cfg)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return report.revenue_reconciliation(_hits(spark, folder), cfg)


def top_keywords_per_engine(spark: SparkSession, folder: str) -> DataFrame:
    return report.top_keywords_per_engine(report.keyword_report(_hits(spark, folder), cfg))


def report_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_mode_comparison(_hits(spark, folder), cfg)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return report.quality_summary(_hits(spark, folder), cfg)


def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    return report.quality_issues(_hits(spark, folder), cfg)


# Feed audits.
def repeated_hits(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_hits(_hits(spark, folder))


def late_hits(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_hits(_hits(spark, folder))


def field_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.field_parse_failures(_hits(spark, folder))


def referrer_mix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referrer_mix(_hits(spark, folder), cfg)


def busiest_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.busiest_visitors(_hits(spark, folder))


def event_mix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.event_mix(_hits(spark, folder), tables.event_codes(spark, folder))


# Visits.
def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the visit table and returns it."""
    return materialize(visit_operators.visits(_hits(spark, folder), cfg).drop("steps"), "visits")


def search_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return visit_operators.search_funnel(visit_operators.visits(_hits(spark, folder), cfg))


# Export files.
def validate_columns(spark: SparkSession, folder: str) -> DataFrame:
    return feed.validate_columns(tables.feed_lines(spark, folder))


def scan_hits_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return feed.scan_hits_tsv(tables.feed_lines(spark, folder))


def feed_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one report per valid export file, rejects the others by name, and returns the
    rows of all reports."""
    return jobs.write_feed_reports(spark, tables.feed_lines(spark, folder), work_dir(spark, "reports"), cfg)


def feed_keyword_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes and returns one report over delivered text files, each read by its own
    header."""
    return jobs.report_files(spark, tables.hit_files(spark, folder), work_dir(spark, "reports"), cfg)


# Incremental merges: every file merged, one run per file group of the feed.
def visitor_touch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "touch-state")
    incremental.merge_files(spark, _hits(spark, folder), root, cfg)
    return incremental.visitor_touch_table(spark, root)


def keyword_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "totals-state")
    incremental.merge_files(spark, _hits(spark, folder), root, cfg)
    return incremental.keyword_totals_table(spark, root)
