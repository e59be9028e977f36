"""Streaming attribution over hit lines arriving as files.

Lines must reach the jobs in ``hit_seq`` order across batches (files delivered in order);
within a batch their order does not matter. Every batch is credited like a batch job, with
each visitor's latest touch carried over in a versioned table, so no task holds a visitor.
A batch adds the touches of its own visitors to that table and leaves the others alone.
Batch n commits version n + 1 after its output is written: a batch repeated after a stop
replaces its own output or, once committed, adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions import events
from lasttouch.operators.attribution import CREDIT_COLUMNS
from lasttouch.operators.hits import _visitor, identified_filter
from lasttouch.operators.report import revenue_by_keyword
from lasttouch.plans.incremental import TOTALS_SCHEMA, TOUCH_SCHEMA, credit_batch, state_store
from lasttouch.session import materialize
from lasttouch.sources import feed

CREDIT_SCHEMA = "hit_seq bigint, touch_seq bigint, search_domain string, search_keyword string, revenue decimal(28,6)"


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def attribute_stream(
    hits: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    cfg: AttributionConfig = DEFAULT_CONFIG,
    available_now: bool = True,
    prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
    seq_type: str = "bigint",
) -> StreamingQuery:
    """Append every credited purchase to a table below ``output_dir``, which
    ``credited_purchases`` reads. ``prepare`` turns the stream's batches into hit lines,
    whose hit_seq has the type ``seq_type``."""
    spark, root = hits.sparkSession, output_dir.rstrip("/")

    def credit(batch: DataFrame, batch_id: int) -> None:
        store = state_store(spark, f"{root}/touches")
        if store.version() > batch_id:
            return
        credited, touches = credit_batch(prepare(batch, batch_id), store.read("touches", TOUCH_SCHEMA.replace("seq bigint", f"seq {seq_type}")), cfg)
        credited.select(*CREDIT_COLUMNS).write.mode("overwrite").parquet(f"{root}/credits/batch_id={batch_id}")
        store.write(batch_id + 1, {"touches": touches})
        store.commit(batch_id + 1)

    return _start(hits.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(credit), available_now)


def credited_purchases(spark: SparkSession, output_dir: str, seq_type: str = "bigint") -> DataFrame:
    """The purchases that ``attribute_stream`` credited."""
    return spark.read.schema(CREDIT_SCHEMA.replace("seq bigint", f"seq {seq_type}")).parquet(f"{output_dir.rstrip('/')}/credits").select(*CREDIT_COLUMNS)


def attribute_file_stream(
    files: DataFrame, output_dir: str, checkpoint_dir: str, cfg: AttributionConfig = DEFAULT_CONFIG, available_now: bool = True
) -> StreamingQuery:
    """``attribute_stream`` over whole delivered files (file_no, file_name, content), each
    read by its own header. Files that lack a required column go to
    ``<output>/quarantine`` with the missing names."""
    root = output_dir.rstrip("/")

    def read(batch: DataFrame, batch_id: int) -> DataFrame:
        records = materialize(feed.file_records(batch), "file-records")
        bad = feed.validate_columns(records).filter("not valid").select("file_name", "missing_columns")
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        return materialize(feed.hits_of_records(records), "file-hits")  # read once, ahead of attribution

    return attribute_stream(files, output_dir, checkpoint_dir, cfg, available_now, read, feed.PLACE_TYPE)


def credited_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """The purchases that ``attribute_file_stream`` credited, with the files and record
    numbers of purchase and touch."""
    n = feed.RECORDS_PER_FILE
    place = lambda c, prefix: [F.expr(f"{c} div {n}").alias(f"{prefix}file_no"), F.expr(f"bigint({c} % {n})").alias(f"{prefix}record_no")]
    return credited_purchases(spark, output_dir, feed.PLACE_TYPE).select(
        *place("hit_seq", ""), *place("touch_seq", "touch_"), "search_domain", "search_keyword", "revenue"
    )


def keyword_report_stream(
    hits: DataFrame,
    totals_dir: str,
    checkpoint_dir: str,
    cfg: AttributionConfig = DEFAULT_CONFIG,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep running keyword totals (exact revenue and purchases) in the versioned table
    ``totals_dir``."""
    spark = hits.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        store = state_store(spark, totals_dir)
        if store.version() > batch_id:
            return
        credited, touches = credit_batch(batch, store.read("touches", TOUCH_SCHEMA), cfg)
        store.write(batch_id + 1, {"touches": touches, "totals": revenue_by_keyword(credited)})
        store.commit(batch_id + 1)

    return _start(hits.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge), available_now)


def running_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Committed totals of keyword_report_stream, revenue shown to the cent."""
    t = state_store(spark, totals_dir).read("totals", TOTALS_SCHEMA)
    return t.select(
        F.col("search_domain").alias("search_engine_domain"),
        "search_keyword",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        "purchases",
    )


def line_counters_stream(
    hits: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    cfg: AttributionConfig = DEFAULT_CONFIG,
    available_now: bool = True,
) -> StreamingQuery:
    """Running total, skipped and purchase line counts: a keyless streaming aggregate
    whose one-row result replaces ``output_dir`` after every batch."""
    v = _visitor(hits)
    counts = v.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~identified_filter()).alias("skipped_rows"),
        F.count_if(identified_filter() & events.has_event("event_list", cfg.purchase_event)).alias("purchase_rows"),
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(replace)
    return _start(writer, available_now)


def quality_summary_of(spark: SparkSession, counters_dir: str, credits_dir: str) -> DataFrame:
    """One row: the streamed line counters with the number of streamed credits."""
    attributed = credited_purchases(spark, credits_dir).agg(F.count(F.lit(1)).alias("attributed_rows"))
    return spark.read.parquet(counters_dir).crossJoin(attributed)


__all__ = [
    "attribute_stream",
    "credited_purchases",
    "keyword_report_stream",
    "running_totals",
    "line_counters_stream",
    "quality_summary_of",
]
