"""Readers for the parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HIT_LOG_COLUMNS = (
    "hit_seq", "file_name", "hitid_high", "hitid_low", "hit_time_gmt", "date_time",
    "visid_high", "visid_low", "visit_num", "visit_page_num", "user_agent", "ip",
    "accept_language", "event_list", "product_list", "referrer", "pagename", "page_url",
    "geo_city", "geo_region", "geo_country",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The hit feed: one row per delivered line, ``hit_seq`` giving line order."""
    return read_table(spark, folder, "hit_log")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered export files: (file_name, line_no, line)."""
    return read_table(spark, folder, "feed_lines")


def hit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files, one per row: (file_no, file_name, content)."""
    return read_table(spark, folder, "hit_files")


def event_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Event code lookup: (event_code, event_name, event_kind)."""
    return read_table(spark, folder, "event_codes")
