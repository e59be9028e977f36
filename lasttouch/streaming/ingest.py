"""Streaming ingest of export files and removal of repeated hit deliveries.

Both jobs give every batch an output folder of its own, so a batch repeated after a stop
replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lasttouch.operators.quality import CONTENT_HASH, content_hashes, dedup_hits
from lasttouch.plans.incremental import StateStore
from lasttouch.session import materialize
from lasttouch.sources import feed

LINE_SCHEMA = "file_name string, line_no bigint, line string"
QUARANTINE_SCHEMA = "file_name string, missing_columns array<string>"


def feed_ingest_stream(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest arriving export files given as a stream of (file_name, line_no, line): rows of
    files with a complete header go to ``<output>/hits``, files missing a required column
    to ``<output>/quarantine`` with the missing names.

    A file may arrive over several batches and in any order: header lines are kept in a
    versioned table, and lines whose header has not arrived yet wait in another.
    """
    spark, root = lines.sparkSession, output_dir.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        store = StateStore(spark, f"{root}/state")
        if store.version() > batch_id:
            return
        new = materialize(batch.select("file_name", "line_no", "line"), "arrived-lines")
        headers = store.read("headers", LINE_SCHEMA).unionByName(new.filter("line_no = 1"))
        rows = new.filter("line_no > 1").unionByName(store.read("waiting", LINE_SCHEMA))
        checks = feed.validate_columns(new).filter("not valid").select("file_name", "missing_columns")
        checks.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        feed.scan_hits_tsv(headers.unionByName(rows)).write.mode("overwrite").parquet(f"{root}/hits/batch_id={batch_id}")
        waiting = rows.join(headers.select("file_name"), "file_name", "left_anti")
        store.write(batch_id + 1, {"headers": headers, "waiting": waiting})
        store.commit(batch_id + 1)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingested_hits(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir.rstrip('/')}/hits").drop("batch_id")


def quarantined_files(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output_dir.rstrip('/')}/quarantine")


def dedup_hits_stream(
    hits: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Add each distinct hit's first delivery (smallest hit_seq) to the table below
    ``output_dir``, which ``distinct_hits`` reads.

    Every batch is reduced to its distinct hits, and those that an earlier batch already
    gave are left out, however late they come. Hits are known by a 128-bit hash of all their
    content, which is stored in two columns beside them. Of earlier batches only these two
    columns are read.
    """
    spark, root = hits.sparkSession, output_dir.rstrip("/")
    hashes = content_hashes(hits)

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = dedup_hits(batch).withColumns(hashes)
        if batch_id > 0:
            seen = spark.read.schema(", ".join(f"{c} bigint" for c in CONTENT_HASH)).parquet(*[f"{root}/batch_id={i}" for i in range(batch_id)])
            fresh = fresh.join(seen, list(CONTENT_HASH), "left_anti")
        fresh.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    writer = hits.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def distinct_hits(spark: SparkSession, output_dir: str) -> DataFrame:
    """The hits that ``dedup_hits_stream`` kept."""
    return spark.read.parquet(output_dir).drop("batch_id", *CONTENT_HASH)


__all__ = ["feed_ingest_stream", "ingested_hits", "quarantined_files", "dedup_hits_stream", "distinct_hits"]
