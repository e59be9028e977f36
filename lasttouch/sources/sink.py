"""Writing the report as one named tab-separated file."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lasttouch.config import REPORT_HEADER
from lasttouch.operators.report import format_report
from lasttouch.session import delete_path
from lasttouch.sources.records import literal_path


class ReportFolder:
    """The file system of a folder of reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        fs = self._path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs):
            fs = fs.getRawFileSystem()  # no checksum files beside the reports
        self._fs = fs

    def publish(self, written: str, target: str) -> None:
        """Make the one report that Spark wrote into the folder ``written`` the file
        ``target``, replacing an earlier one. The part is renamed, so its content stays where
        a task wrote it. Without a part, the report is its header."""
        parts = self._fs.globStatus(self._path(f"{written}/part-*")) or []
        if len(parts) > 1:
            raise RuntimeError(f"the report in {written} has {len(parts)} parts")
        path = self._path(target)
        if len(parts) == 1:
            part = parts[0].getPath()
            self._fs.mkdirs(path.getParent())
            self._fs.delete(path, False)
            if not self._fs.rename(part, path):
                raise RuntimeError(f"could not rename {part} to {target}")
        else:
            out = self._fs.create(path, True)
            out.write(bytearray(("\t".join(REPORT_HEADER) + "\n").encode("utf-8")))
            out.close()


# How reports are written: UTF-8, tab-separated, fields quoted only where they need it. A
# report is one file however many rows it has.
REPORT_OPTIONS = {
    "sep": "\t", "header": True, "quote": '"', "escape": '"', "quoteAll": False, "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "maxRecordsPerFile": 0,
}


def write_report_tsv(report: DataFrame, out_dir: str, file_name: str) -> str:
    """Write the ranked report to ``<out_dir>/<file_name>``: UTF-8, tab-separated, header
    ``Search Engine Domain, Search Keyword, Revenue``, rows in rank order, fields quoted
    only when they hold a tab, quote or line break, every line ending in LF. An earlier
    file of that name is replaced. Returns the file's path.

    Spark writes a folder of part files, so the sorted report goes to a scratch folder
    beside the target as a single part, which then takes the target's name.
    """
    spark = report.sparkSession
    rows = format_report(report).orderBy("rank").drop("rank")
    rows = rows.toDF(*REPORT_HEADER)
    scratch = f"{out_dir.rstrip('/')}/_tmp-{uuid.uuid4().hex}"
    rows.coalesce(1).write.options(**REPORT_OPTIONS).csv(scratch)
    target = f"{out_dir.rstrip('/')}/{file_name}"
    ReportFolder(spark, out_dir).publish(literal_path(scratch), target)
    delete_path(spark, scratch)
    return target


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of a written report as they stand in it: (line_no from 1, line). A
    quoted field may hold line breaks, so one file is read as one stream of records."""
    names = ["a", "b", "c"]
    fields = (
        spark.read.schema(", ".join(f"{n} string" for n in names))
        .options(sep="\t", quote='"', escape='"', multiLine=True, lineSep="\n", encoding="UTF-8", emptyValue="", nullValue="\0")
        .csv(literal_path(path))
    )
    line = F.concat_ws("\t", *[_as_written(F.coalesce(n, F.lit(""))) for n in names])
    return fields.select((F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), line.alias("line"))


def _as_written(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike("[\t\"\r\n]"), quoted).otherwise(field)
