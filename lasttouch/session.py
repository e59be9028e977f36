"""Session helpers: recommended settings, the shared work folder and size-checked broadcast."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for: adaptive execution re-plans joins from measured
# sizes and splits skewed shuffle partitions; times are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``setCheckpointDir``); jobs keep their tables and streaming progress below it. When
    the session names none, a folder below the session's warehouse folder is used, the
    other location a session names for shared tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_lasttouch_work"
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged so
    the planner shuffles it. Counting stops after max_rows + 1 rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


_Tables = list[tuple[SparkSession, str]]
_written: _Tables = []
_step: ContextVar[_Tables] = ContextVar("step", default=_written)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote, on whatever file system holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def delete_written_tables() -> None:
    """Delete the tables that ``materialize`` wrote in this run. Frames that read them are
    of no use afterwards. Long-lived sessions call it between jobs; it also runs when
    Python ends."""
    _delete(_written)


def _delete(written: _Tables) -> None:
    while written:
        spark, path = written.pop()
        if spark.sparkContext._jsc is not None:
            delete_path(spark, path)


atexit.register(delete_written_tables)


@contextmanager
def only_last_table_kept() -> Iterator[None]:
    """Of the tables that ``materialize`` writes inside the block, only the last one, its
    result, outlives it. Frames that read the others are of no use afterwards."""
    own: _Tables = []
    outer = _step.set(own)
    try:
        yield
    finally:
        _step.reset(outer)
        _step.get().extend(own[-1:])
        _delete(own[:-1])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder below the shared checkpoint
    folder and return it read back. Used where a plan would otherwise compute the same
    expensive input twice; it also cuts the lineage, so a lost executor costs a re-read
    instead of a recomputation. Streaming frames are returned unchanged."""
    if df.isStreaming:
        return df
    path = work_dir(df.sparkSession, name)
    _step.get().append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
