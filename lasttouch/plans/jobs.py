"""Whole jobs: hit files in, ranked and dated report file out.

``run_keyword_report`` is the job itself; ``handle_request`` wraps it as a request
handler that answers with a status code. Per-file variants report every delivered file
on its own, with visitor memory restarting at each file.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, REPORT_HEADER, AttributionConfig
from lasttouch.functions import times
from lasttouch.operators import attribution as attr
from lasttouch.operators import report as rep
from lasttouch.operators.hits import attribution_lines
from lasttouch.operators.scan import global_rank, rank_within
from lasttouch.session import delete_path, materialize
from lasttouch.sources import feed
from lasttouch.sources.records import literal_path
from lasttouch.sources.sink import REPORT_OPTIONS, ReportFolder, write_report_tsv
from lasttouch.sources.tsv import read_hits, read_records

log = logging.getLogger(__name__)

RENAMES_AT_ONCE = 16


class MissingInputError(ValueError):
    """No input path in the request or the settings (a client error)."""


class ProcessingError(RuntimeError):
    """The job failed while processing its input (a server error)."""


@dataclass(frozen=True)
class RunResult:
    input_path: str
    output_path: str
    keywords_found: int


def run_keyword_report(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    cfg: AttributionConfig = DEFAULT_CONFIG,
    *,
    mode: str = rep.SEQUENCE,
    fmt: str = "tsv",
) -> RunResult:
    """Read hits, check the header, attribute, write ``<prefix>/<date><suffix>``, log the
    quality counters and return the paths and the number of report rows."""
    path, found = report_hits(spark, read_hits(spark, input_path, fmt), output_prefix, cfg, mode)
    return RunResult(input_path=input_path, output_path=path, keywords_found=found.count())


def report_hits(
    spark: SparkSession, hits: DataFrame, output_prefix: str, cfg: AttributionConfig = DEFAULT_CONFIG, mode: str = rep.SEQUENCE
) -> tuple[str, DataFrame]:
    """Write the report of ``hits`` and log the quality counters. Returns the file's path
    and the report. Attribution runs once, for both."""
    credited = materialize(rep.credits(hits, cfg, mode), "credits")
    report = rep.keyword_report_from_credits(credited)
    path = write_report_tsv(report, output_prefix, rep.report_file_name(hits, cfg).first()["report_file"])
    log.info("data quality summary: %s", rep.quality_summary(hits, cfg, credited).first().asDict())
    return path, report


def report_files(spark: SparkSession, files: DataFrame, output_prefix: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole job over delivered text files given as (file_no, file_name, content), each
    read by its own header: one report over all of them, which is written and returned.
    Files that lack a required column are logged with its name and left out."""
    records = materialize(feed.file_records(files), "file-records")
    _log_rejected(feed.validate_columns(records))
    hits = materialize(feed.hits_of_records(records), "file-hits")
    return report_hits(spark, hits, output_prefix, cfg)[1]


# What a hit table keeps of delivered files besides the required columns.
OPTIONAL_COLUMNS = ("pagename", "page_url", "geo_city", "geo_region", "geo_country")


def import_hit_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load the delivered files below ``path`` into one hit table at ``out``, and return it:
    file_name, record_no (from 1 after the header), the required and the optional columns.
    Files that lack a required column are logged with its name and left out."""
    headers, records = read_records(spark, path)
    _log_rejected(feed.validate_columns(headers))
    rows = feed.scan_hits_tsv(headers.unionByName(records), optional=OPTIONAL_COLUMNS)
    rank_within(rows, ["file_name"], ["line_no"], "record_no").drop("line_no").write.parquet(out)
    return spark.read.parquet(out)


def _log_rejected(checks: DataFrame) -> None:
    for row in checks.filter(~F.col("valid")).toLocalIterator():
        log.error("rejected file: %s", feed.MissingColumnsError(list(row["missing_columns"]), where=row["file_name"]))


def handle_request(spark: SparkSession, request: dict, settings: dict, cfg: AttributionConfig = DEFAULT_CONFIG) -> dict:
    """Run the job for ``request['input_path']`` (else ``settings['input_path']``) into
    ``settings['output_prefix']``. Answers 200 with input path, output path and
    keywords_found; 400 when no input path is given; 500 when processing fails."""
    path = (request or {}).get("input_path") or (settings or {}).get("input_path")
    if not path:
        return {"statusCode": 400, "body": {"error": str(MissingInputError("no input path given"))}}
    try:
        result = run_keyword_report(
            spark, path, settings["output_prefix"], cfg, fmt=settings.get("input_format", "tsv")
        )
    except Exception as exc:  # every failure is reported back as a server error
        log.exception("report run failed")
        return {"statusCode": 500, "body": {"error": str(ProcessingError(str(exc)))}}
    return {"statusCode": 200, "body": result.__dict__}


def keyword_report_run(spark: SparkSession, input_path: str, output_prefix: str, fmt: str = "tsv") -> DataFrame:
    """One-row answer of a run: (input_path, output_path, keywords_found). Raises
    MissingInputError without an input path and ProcessingError when the run fails."""
    if not input_path:
        raise MissingInputError("no input path given")
    try:
        r = run_keyword_report(spark, input_path, output_prefix, fmt=fmt)
    except Exception as exc:
        raise ProcessingError(str(exc)) from exc
    return spark.createDataFrame(
        [(r.input_path, r.output_path, r.keywords_found)],
        "input_path string, output_path string, keywords_found bigint",
    )


def _per_file_report(lines: DataFrame, cfg: AttributionConfig) -> DataFrame:
    credited = attr.credit_sequence(lines, cfg, partition=("file_name",))
    totals = rep.revenue_by_keyword(credited, by=("file_name",))
    rows = totals.select(
        "file_name",
        F.col("search_domain").alias("search_engine_domain"),
        "search_keyword",
        F.col("revenue").cast(rep.MONEY).alias("revenue"),
    )
    # Rank within each file from one sliced rank over (file, report order): a file's
    # position minus the position of its first row. No task holds a whole file's report.
    ranked = global_rank(rows, [("file_name", False), *rep.REPORT_ORDER], out="_pos")
    starts = ranked.groupBy("file_name").agg(F.min("_pos").alias("_start"))
    return ranked.join(starts, "file_name").withColumn(
        "rank", (F.col("_pos") - F.col("_start") + 1).cast("int")
    ).drop("_pos", "_start")


def keyword_report_per_file(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sequence-mode report of every delivered file on its own, with the file's date."""
    lines = attribution_lines(hits, cfg, keep=("file_name",))
    ranked = _per_file_report(lines, cfg)
    return ranked.join(_file_dates(hits), "file_name", "left").select(
        "file_name", "search_engine_domain", "search_keyword", "revenue", "rank", "report_date"
    )


def _file_dates(rows: DataFrame) -> DataFrame:
    """file_name and report_date: the latest valid date of each file, else NULL."""
    return rows.groupBy("file_name").agg(F.to_date(F.max(times.parse_local_datetime("date_time"))).alias("report_date"))


def _report_file(cfg: AttributionConfig) -> Column:
    day = F.date_format(F.coalesce("report_date", F.current_date()), "yyyy-MM-dd")
    return F.concat(day, F.lit(cfg.report_suffix))


def feed_report_per_file(lines: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The job on raw export files: valid files only, each reported on its own in line
    order, with the report file name of that file."""
    return _feed_reports(_feed_rows(lines), cfg)


def _feed_rows(lines: DataFrame) -> DataFrame:
    return materialize(feed.scan_hits_tsv(lines).withColumnRenamed("line_no", "hit_seq"), "feed-rows")


def _feed_reports(rows: DataFrame, cfg: AttributionConfig) -> DataFrame:
    ranked = _per_file_report(attribution_lines(rows, cfg, keep=("file_name",)), cfg)
    return ranked.join(_file_dates(rows), "file_name", "left").select(
        "file_name", "search_engine_domain", "search_keyword", "revenue", "rank", _report_file(cfg).alias("report_file")
    )


def write_reports_per_file(
    spark: SparkSession, lines: DataFrame, output_prefix: str, cfg: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write one dated report per valid export file as ``<prefix>/<file_name>/<name>``,
    header only for files without credit. Each file lacking a required column is
    rejected with the error naming its missing columns (logged, and returned in
    ``error``); the other files are still reported. Returns (file_name, report_path,
    error), one row per file."""
    return _write_feed_reports(spark, lines, output_prefix, cfg)[1]


def write_feed_reports(spark: SparkSession, lines: DataFrame, output_prefix: str, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``write_reports_per_file``, returning the rows of all reports instead."""
    return _write_feed_reports(spark, lines, output_prefix, cfg)[0]


def _write_feed_reports(spark: SparkSession, lines: DataFrame, output_prefix: str, cfg: AttributionConfig) -> tuple[DataFrame, DataFrame]:
    checks = feed.validate_columns(lines)
    _log_rejected(checks)
    rows = _feed_rows(lines)
    ranked = materialize(_feed_reports(rows, cfg), "file-reports")
    names = checks.filter("valid").select("file_name").join(_file_dates(rows), "file_name", "left")
    written = publish_per_file(spark, ranked, names.select("file_name", _report_file(cfg).alias("report_file")), output_prefix)
    errors = checks.filter(~F.col("valid")).select(
        "file_name", F.lit(None).cast("string").alias("report_path"),
        F.concat("file_name", F.lit(" is missing required columns: "), F.array_join("missing_columns", ", ")).alias("error"),
    )
    return ranked, written.withColumn("error", F.lit(None).cast("string")).unionByName(errors)


def write_hit_reports_per_file(
    spark: SparkSession, hits: DataFrame, output_prefix: str, cfg: AttributionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write one dated report for every delivery file of a hit table, as
    ``write_reports_per_file`` does, and return all their rows."""
    ranked = materialize(keyword_report_per_file(hits, cfg), "file-reports")
    publish_per_file(spark, ranked, _file_dates(hits).select("file_name", _report_file(cfg).alias("report_file")), output_prefix)
    return ranked


def publish_per_file(spark: SparkSession, ranked: DataFrame, names: DataFrame, output_prefix: str) -> DataFrame:
    """Write each file's rows of ``ranked`` to ``<prefix>/<file_name>/<report_file>``.

    One distributed job writes all reports, partitioned by file; then every part is renamed,
    many at a time. ``names`` has one row per file, and only those pass the driver. Returns
    (file_name, report_path).
    """
    scratch = f"{output_prefix.rstrip('/')}/_tmp-{uuid.uuid4().hex}"
    rows = ranked.select(
        "file_name", "rank", F.col("search_engine_domain").alias(REPORT_HEADER[0]), F.col("search_keyword").alias(REPORT_HEADER[1]),
        F.col("revenue").cast("string").alias(REPORT_HEADER[2]),
    )
    ordered = rows.repartition("file_name").sortWithinPartitions("file_name", "rank").drop("rank")
    ordered.write.partitionBy("file_name").options(**REPORT_OPTIONS).csv(scratch)
    path = F.concat(F.lit(output_prefix.rstrip("/") + "/"), "file_name", F.lit("/"), "report_file")
    paths = materialize(names.select("file_name", path.alias("report_path")), "report-paths")

    reports = ReportFolder(spark, output_prefix)

    def put(row: Row) -> None:
        reports.publish(literal_path(f"{scratch}/file_name={_partition_escape(row['file_name'])}"), row["report_path"])

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        rows = paths.toLocalIterator()
        while some := list(islice(rows, 100 * RENAMES_AT_ONCE)):
            list(pool.map(put, some))
    delete_path(spark, scratch)
    return paths


def _partition_escape(value: str) -> str:
    """Folder name Spark gives a partition value (percent-escaping special characters)."""
    special = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(c):02X}" if c in special or ord(c) < 0x20 else c for c in value)
