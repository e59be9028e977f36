"""Places in a linked list that is held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.session import delete_path, work_dir


def distance_to_end(links: DataFrame) -> DataFrame:
    """id and after: the summed ``size`` from the start of element ``id`` to the end of its
    list, for elements (id, next, size) whose ``next`` is null at the end.

    Pointer jumping: each round, every element skips to where its successor points and adds
    what it skipped, so a list of n elements takes log2(n) rounds of one join. No element
    has more than one predecessor, so no join key is hot until pointers reach the end, and
    those elements leave the join. Each round is written to the shared checkpoint folder
    and the one before it deleted.
    """
    spark = links.sparkSession
    state, old = links.select("id", "next", F.col("size").cast("bigint").alias("after")), None
    while True:
        path = work_dir(spark, "list")
        state.write.parquet(path)
        if old:
            delete_path(spark, old)
        state, old = spark.read.schema(state.schema).parquet(path), path
        going = state.filter("next is not null")
        if going.isEmpty():
            return state.select("id", "after")
        step = state.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("after").alias("_after"))
        jumped = going.join(step, "next").select("id", F.col("_next").alias("next"), (F.col("after") + F.col("_after")).alias("after"))
        state = jumped.unionByName(state.filter("next is null"))
