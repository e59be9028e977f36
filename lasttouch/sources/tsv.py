"""Reading hit files: tab-separated text with a header, or a parquet hit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lasttouch.config import REQUIRED_COLUMNS
from lasttouch.session import materialize
from lasttouch.sources.feed import MissingColumnsError, require_valid, scan_hits_tsv, validate_columns
from lasttouch.sources.records import join_lines, read_lines


def read_records(spark: SparkSession, path: str, *, literal: bool = True) -> tuple[DataFrame, DataFrame]:
    """The header and the other records of tab-separated files, as (file_name, line_no, line,
    place). A file's header is its first record that is not empty, and gets line_no 1."""
    records = materialize(join_lines(read_lines(spark, path, literal=literal)), "records")
    filled = records.filter(~F.col("line").isin("", "\r"))
    headers = filled.groupBy("file_name").agg(F.min(F.struct("line_no", "line", "place")).alias("h")).select("file_name", "h.*")
    headers = materialize(headers, "headers")
    return headers.withColumn("line_no", F.lit(1).cast("bigint")), filled.join(headers, ["file_name", "line_no"], "left_anti").select(*headers.columns)


def read_hits_tsv(spark: SparkSession, path: str, *, literal: bool = True) -> DataFrame:
    """Read tab-separated hit files, every column as text and each file by its own header.

    Fails with MissingColumnsError, naming the missing columns, before any data row is
    read. Adds ``file_name`` and ``hit_seq``, which orders all records by file name and
    place. Quoted fields may hold tabs and line breaks.
    """
    headers, records = read_records(spark, path, literal=literal)
    require_valid(validate_columns(headers))
    rows = scan_hits_tsv(headers.unionByName(records), keep=("place",))
    return materialize(rows.select("file_name", F.col("place").alias("hit_seq"), *REQUIRED_COLUMNS), "text-hits")


def read_hits(spark: SparkSession, path: str, fmt: str = "tsv") -> DataFrame:
    """A hit table from ``path``: ``tsv`` files or a ``parquet`` table with hit_seq."""
    if fmt == "tsv":
        return read_hits_tsv(spark, path)
    if fmt == "parquet":
        df = spark.read.parquet(path)
        missing = [c for c in (*REQUIRED_COLUMNS, "hit_seq") if c not in df.columns]
        if missing:
            raise MissingColumnsError(missing, where=path)
        return df
    raise ValueError(f"unknown hit file format {fmt!r}")
