"""Incremental batch jobs over delivered hit files.

State lives in a folder of versioned parquet tables: ``touches`` (visitors' latest
touches), ``totals`` (running keyword totals) and ``files`` (files already merged). A run
writes what it changed as version n+1 and then commits it by writing the pointer file
``CURRENT``; a run that stops before the commit leaves version n in force and is simply
repeated. Files are taken in order of their smallest hit_seq, so a file merged twice is
skipped and one run over many files equals one run per file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.operators import attribution as attr
from lasttouch.operators.hits import attribution_lines
from lasttouch.operators.report import EXACT, revenue_by_keyword

TOUCH_SCHEMA = "ip string, user_agent string, touch_seq bigint, search_domain string, search_keyword string, touch_count bigint"
TOTALS_SCHEMA = "search_domain string, search_keyword string, revenue decimal(28,6), purchases bigint"
FILES_SCHEMA = "file_name string, first_seq bigint"


class StateStore:
    """Versioned tables under one folder, committed through a pointer file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self._conf)

    def _path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def version(self) -> int:
        """The version in force, 0 for none. An unfinished pointer has no line end and does
        not count."""
        for name in ("CURRENT", "CURRENT.new"):
            p = self._path(name)
            if self._fs.exists(p):
                stream = self._fs.open(p)
                text = bytes(stream.readAllBytes()).decode()
                stream.close()
                if text.endswith("\n"):
                    return int(text)
        return 0

    def read(self, name: str, schema: str, version: int | None = None) -> DataFrame:
        v = self.version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/v={v}/{name}")

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/v={version}/{name}")

    def commit(self, version: int) -> None:
        """Put ``version`` in force. The pointer is written under another name and then
        renamed, so a stop at any moment leaves a whole pointer; a reader that finds none
        between the two steps takes the new one. The version before stays for readers,
        older ones are deleted."""
        fresh, current = self._path("CURRENT.new"), self._path("CURRENT")
        out = self._fs.create(fresh, True)
        out.write(bytearray(f"{version}\n".encode()))
        out.close()
        self._fs.delete(current, False)
        self._fs.rename(fresh, current)
        for old in self._obsolete(version):
            self._fs.delete(self._path(f"v={old}"), True)

    def _obsolete(self, version: int) -> list[int]:
        return [version - 2]


def _parts(version: int) -> list[int]:
    """The versions whose changes make up ``version``, newest first: its own and what is
    left when its lowest binary digits are taken away one by one (7: 7, 6, 4)."""
    parts = []
    while version > 0:
        parts.append(version)
        version &= version - 1
    return parts


class ChangeStore(StateStore):
    """A StateStore whose versions hold changes only, one table for each of ``merges``, which
    reduce rows of several versions to one for each key.

    Every second version just writes what changed. The others also take in the changes right
    before them, as many as their number has trailing zeros: version 8 replaces 4, 6 and 7.
    So n versions are read as at most log2(n) tables, and a row is rewritten log2(n) times
    instead of n times.
    """

    def __init__(self, spark: SparkSession, root: str, merges: dict[str, Callable[[DataFrame], DataFrame]]):
        super().__init__(spark, root)
        self.merges = merges

    def read(self, name: str, schema: str, version: int | None = None) -> DataFrame:
        parts = _parts(self.version() if version is None else version)
        return self.merges[name](self._changes(name, schema, parts)) if parts else self.spark.createDataFrame([], schema)

    def _changes(self, name: str, schema: str, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/v={v}/{name}" for v in versions])

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        taken_in = [v for v in _parts(version - 1) if v not in _parts(version)]
        for name, df in tables.items():
            if taken_in:
                df = self.merges[name](df.unionByName(self._changes(name, df.schema, taken_in)))
            df.write.mode("overwrite").parquet(f"{self.root}/v={version}/{name}")

    def _obsolete(self, version: int) -> list[int]:
        return [v for v in _parts(version - 2) if v not in _parts(version - 1)]


def pending_files(hits: DataFrame, merged: DataFrame, max_files: int | None = None) -> list[str]:
    """Delivered files not yet merged, in order of their smallest hit_seq. One row per
    file reaches the driver."""
    firsts = hits.groupBy("file_name").agg(F.min("hit_seq").alias("first_seq"))
    todo = firsts.join(merged.select("file_name"), "file_name", "left_anti").orderBy("first_seq")
    if max_files is not None:
        todo = todo.limit(max_files)
    return [r["file_name"] for r in todo.collect()]


def latest_touches(touches: DataFrame) -> DataFrame:
    """Each visitor's latest touch, and its touches counted over all rows."""
    latest = F.max(F.struct("touch_seq", "search_domain", "search_keyword")).alias("t")
    merged = touches.groupBy("ip", "user_agent").agg(latest, F.sum("touch_count").alias("touch_count"))
    return merged.select("ip", "user_agent", "t.*", "touch_count")


def summed_totals(totals: DataFrame) -> DataFrame:
    """One row for each keyword, its revenue and purchases added up."""
    return totals.groupBy("search_domain", "search_keyword").agg(
        F.sum("revenue").cast(EXACT).alias("revenue"), F.sum("purchases").alias("purchases")
    )


MERGES = {"touches": latest_touches, "totals": summed_totals, "files": lambda files: files}


def state_store(spark: SparkSession, root: str) -> ChangeStore:
    """The touches, totals and files kept below ``root``."""
    return ChangeStore(spark, root, MERGES)


def credit_batch(batch: DataFrame, touches: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Credits of the purchases in ``batch``, given all visitors' touches before it, and the
    latest touches in it. The touch of a visitor who buys in the batch enters as a line of its
    own, so the result is that of line-order attribution over all lines so far."""
    lines = attribution_lines(batch, cfg)
    buyers = lines.filter("revenue is not null").select("ip", "user_agent").distinct()
    carried = touches.join(buyers, ["ip", "user_agent"], "left_semi").select(
        F.col("touch_seq").alias("hit_seq"),
        "ip",
        "user_agent",
        F.lit(None).cast("bigint").alias("hit_time"),
        F.struct("search_domain", "search_keyword").alias("touch"),
        F.lit(None).cast(EXACT).alias("revenue"),
    )
    seen = lines.filter(F.col("touch").isNotNull()).select("hit_seq", "ip", "user_agent", "touch.*")
    return attr.credit_sequence(lines.unionByName(carried, allowMissingColumns=True), cfg), attr.latest_touch_of(seen)


def merge_files(
    spark: SparkSession,
    hits: DataFrame,
    state_root: str,
    cfg: AttributionConfig = DEFAULT_CONFIG,
    max_files: int | None = None,
) -> int:
    """Merge the next pending files (all of them, or at most ``max_files``) into the
    touch and totals tables. Purchases in the new files are credited as line-order
    attribution over all lines up to them would: each visitor's carried touch enters as a
    line just before the new files. Returns the number of files merged."""
    store = state_store(spark, state_root)
    version = store.version()
    merged = store.read("files", FILES_SCHEMA, version)
    files = pending_files(hits, merged, max_files)
    if not files:
        return 0
    batch = hits.filter(F.col("file_name").isin(files))
    touches = store.read("touches", TOUCH_SCHEMA, version)

    credited, new_touches = credit_batch(batch, touches, cfg)
    firsts = batch.groupBy("file_name").agg(F.min("hit_seq").alias("first_seq"))
    store.write(version + 1, {"touches": new_touches, "totals": revenue_by_keyword(credited), "files": firsts})
    store.commit(version + 1)
    return len(files)


def visitor_touch_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The committed table of every visitor's latest touch."""
    return state_store(spark, state_root).read("touches", TOUCH_SCHEMA)


def keyword_totals_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The committed running keyword totals."""
    return state_store(spark, state_root).read("totals", TOTALS_SCHEMA)


def merged_files_table(spark: SparkSession, state_root: str) -> DataFrame:
    """Files merged so far, with their smallest hit_seq."""
    return state_store(spark, state_root).read("files", FILES_SCHEMA)
