"""Places in one long sequence that many tasks wrote piece by piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def starts(pieces: DataFrame, piece: str, size: str) -> DataFrame:
    """part, ``piece`` and start: the summed ``size`` of all earlier pieces, in the order of
    part and piece. Whole parts are summed first, so that no task sees more than one row
    for each part, or the pieces of one part."""
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("part").agg(F.sum(size).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("base")
    )
    within = F.coalesce(F.sum(size).over(before.partitionBy("part").orderBy(piece)), F.lit(0))
    return pieces.select("part", piece, within.alias("within")).join(parts, "part").select(
        "part", piece, (F.col("base") + F.col("within")).alias("start")
    )
