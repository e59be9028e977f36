"""Text files as records whose quoted fields may run over several lines.

Whether a line break ends a record depends on all quotes before it in the file, yet a large
file is read in pieces. So every line with a quote says where it leaves the reader, inside
or outside a quoted field, for either way of starting it. Running totals combine these
answers along the file, which shows the records that span lines; only their lines are moved.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lasttouch.operators.scan import in_slices, running
from lasttouch.session import materialize

# A line that leaves a quoted field open: complete fields, each with its tab, then a quote
# without its closing one.
_QUOTED = '"(?:[^"]++|"")*+'
OPEN_PATTERN = f'(?s)\\A(?:(?:{_QUOTED}"[^\t]*+|(?!")[^\t]*+)\t)*+{_QUOTED}\\z'
_GLOB_CHARS = re.compile(r"([\[\]{}*?\\])")


def literal_path(path: str) -> str:
    """Escape glob characters so a path such as ``data[36][51].sql`` names one file."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def read_lines(spark: SparkSession, path: str, *, literal: bool = True) -> DataFrame:
    """file_name, line_no (from 1), line and place, which numbers all lines in the order of
    file name and line. A final line break is followed by an empty line.

    Files are read in splits of any size; the lines of each are counted once, and one row
    for each split gives the numbers of its lines.
    """
    source = spark.read.option("lineSep", "\n").text(literal_path(path) if literal else path)
    lines = materialize(
        source.select(
            F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_size").alias("size"),
            F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"),
        ),
        "text-lines",
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("size").alias("size")
    )
    file = Window.partitionBy("file_name")
    last = (F.sum("bytes").over(file) == F.col("size")) & (F.col("split") == F.max("split").over(file))
    splits = splits.withColumn("extra", last.cast("int")).withColumn("rows", F.col("n") + F.col("extra"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name", "split", "first", "n", "extra",
        F.coalesce(F.sum("rows").over(before.partitionBy("file_name").orderBy("split")), F.lit(0)).alias("in_file"),
        F.coalesce(F.sum("rows").over(before.orderBy("file_name", "split")), F.lit(0)).alias("in_all"),
    )
    splits = materialize(splits, "splits")
    row = F.col("id") - F.col("first") + 1
    numbered = lines.join(F.broadcast(splits), ["file_name", "split"]).select(
        "file_name", (F.col("in_file") + row).alias("line_no"), "line", (F.col("in_all") + row).alias("place")
    )
    end = F.col("n") + 1
    return numbered.unionByName(
        splits.filter("extra = 1").select("file_name", (F.col("in_file") + end).alias("line_no"), F.lit("").alias("line"), (F.col("in_all") + end).alias("place"))
    )


def join_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (file_name, line_no, line and others) with the lines of one record joined by
    line breaks; a record keeps the number and other columns of its first line. A quote that
    is never closed runs to the end of its file."""
    others = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    parts = materialize(_broken_lines(lines), "broken-lines")
    key = ["file_name", "line_no"]
    texts = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"])
    joined = lines.join(parts, key).groupBy("file_name", "record").agg(
        F.array_join(texts, "\n").alias("line"), *[F.min_by(c, "line_no").alias(c) for c in others]
    )
    return lines.join(parts, key, "left_anti").unionByName(joined.withColumnRenamed("record", "line_no"))


def _broken_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no and record (its first line) of all lines of records that span
    several."""

    def left_open(line: Column) -> Column:
        return line.rlike(OPEN_PATTERN)

    quotes = lines.filter(F.col("line").contains('"')).select(
        "file_name", "line_no", left_open(F.col("line")).alias("outside"), left_open(F.concat(F.lit('"'), "line")).alias("inside")
    )
    file = ["file_name"]
    # A line either sets the state, whatever it was, or keeps it, or turns it round.
    turns = (F.col("outside") & ~F.col("inside")).cast("int")
    counted = running(in_slices(quotes, file, ["line_no"], "quotes"), file, sums={"turns": turns})
    state = F.when(F.col("outside") == F.col("inside"), (F.col("outside").cast("int") + F.col("turns")) % 2)
    found = running(counted, file, last={"state": state}, inclusive=False)
    before = (F.coalesce("state", F.lit(0)) + F.col("turns") - turns) % 2 == 1
    after = F.when(before, F.col("inside")).otherwise(F.col("outside"))
    edges = found.select("file_name", "line_no", "_slice", "_row", before.alias("before"), after.alias("after")).filter("before != after")
    records = running(edges, file, last={"end": F.when(~F.col("after"), F.col("line_no"))}, backward=True, inclusive=False).filter("after")
    ends = lines.groupBy("file_name").agg(F.max("line_no").alias("last"))
    whole = records.join(ends, "file_name").select("file_name", F.col("line_no").alias("record"), F.coalesce("end", "last").alias("end"))
    return whole.select("file_name", F.explode(F.sequence("record", "end")).alias("line_no"), "record")
