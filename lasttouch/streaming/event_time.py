"""Streaming event-time attribution with revisions for late lines.

A search delivered late can become the latest earlier touch of purchases already
credited, so credits are a table that is revised, not an append-only log. Each
micro-batch (``foreachBatch``, idempotent by batch id):

1. appends the batch's attribution lines to the history table (folder per batch id);
2. recomputes event-time credits for the visitors seen in the batch from their whole
   history, with the same bucketed running maximum as the batch job;
3. writes a new committed version of the credits table: earlier credits of the other
   visitors plus the recomputed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.operators.attribution import credit_event_time
from lasttouch.operators.hits import attribution_lines
from lasttouch.plans.incremental import StateStore

LINE_SCHEMA = (
    "hit_seq bigint, ip string, user_agent string, hit_time bigint, "
    "touch struct<search_domain: string, search_keyword: string>, revenue decimal(28,6)"
)
CREDIT_TABLE_SCHEMA = (
    "ip string, user_agent string, hit_seq bigint, touch_seq bigint, "
    "search_domain string, search_keyword string, revenue decimal(28,6)"
)


def attribute_stream_event_time(
    hits: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    cfg: AttributionConfig = DEFAULT_CONFIG,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep event-time credits up to date in ``state_dir`` as lines stream in."""
    spark = hits.sparkSession
    history_dir = f"{state_dir.rstrip('/')}/history"
    lines = attribution_lines(hits, cfg).filter(
        F.col("hit_time").isNotNull() & (F.col("touch").isNotNull() | F.col("revenue").isNotNull())
    )

    def revise(batch: DataFrame, batch_id: int) -> None:
        store = StateStore(spark, f"{state_dir.rstrip('/')}/credits")
        if store.version() > batch_id:
            return
        batch.write.mode("overwrite").parquet(f"{history_dir}/batch_id={batch_id}")
        history = spark.read.schema(LINE_SCHEMA).parquet(*_committed_batches(batch_id, history_dir))
        written = spark.read.schema(LINE_SCHEMA).parquet(f"{history_dir}/batch_id={batch_id}")
        visitors = written.select("ip", "user_agent").distinct()
        affected = history.join(visitors, ["ip", "user_agent"], "left_semi")
        fresh = credit_event_time(affected, cfg, partition=()).join(
            affected.select("hit_seq", "ip", "user_agent"), "hit_seq"
        )
        kept = store.read("credits", CREDIT_TABLE_SCHEMA).join(visitors, ["ip", "user_agent"], "left_anti")
        store.write(batch_id + 1, {"credits": kept.unionByName(fresh.select(*kept.columns))})
        store.commit(batch_id + 1)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(revise)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _committed_batches(upto: int, history_dir: str) -> list[str]:
    return [f"{history_dir}/batch_id={i}" for i in range(upto + 1)]


def event_time_credits(spark: SparkSession, state_dir: str) -> DataFrame:
    """The committed credits: one row per credited purchase."""
    t = StateStore(spark, f"{state_dir.rstrip('/')}/credits").read("credits", CREDIT_TABLE_SCHEMA)
    return t.select("hit_seq", "touch_seq", "search_domain", "search_keyword", "revenue")
