"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.session import materialize


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """node, component: for every node of an edge, the smallest node it is linked with,
    directly or through others.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest node next to it, which turns every component into a star in a number of
    rounds that grows with the logarithm of its width. Neighbours are reduced to their
    minimum before the shuffle, and each round's edges are written out, so a lost executor
    costs one round at most.
    """
    star = edges.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).filter("u < v").distinct()
    state, before = materialize(star, "edges"), None
    while before != (before := _summary(state)):
        both = state.unionByName(state.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.join(least, "v").filter("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        large = large.filter("u < v").distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array(F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
        state = materialize(small.select("e.v", "e.u").filter("u < v").distinct(), "edges")
    return state.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        state.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )


def _summary(edges: DataFrame) -> tuple:
    """Equal for equal tables of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u") % (1 << 40))).first())
