"""Skew-safe building blocks: running maxima, running totals and a distributed global rank.

Running maximum ("what is the latest touch before this line?") is the heart of last-touch
attribution. Written as one window partitioned by visitor, a shared gateway that carries a
third of all lines would be sorted by a single task. Instead each visitor's history is cut
into buckets along the order column:

1. an aggregate gives each slice's maximum, reduced in every task before it is shuffled;
2. a window over those maxima, one row per (visitor, bucket), gives the carry-in from all
   earlier buckets;
3. a window gives the running maximum inside each slice;
4. an equi-join on (visitor, bucket) adds the carry-in to the slice rows.

No step holds more than one bucket of a visitor in one task, and the result is exact for
any bucket width.

``in_slices`` and ``running`` do the same for any order, also one that puts most of a
key's rows at one value: the rows themselves are cut into ranges of about equal size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lasttouch.session import materialize


def prior_max(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: str,
    value: Column,
    *,
    inclusive: bool,
    targets: Column | None = None,
    out: str = "prior",
) -> DataFrame:
    """Adds ``out``: the maximum of ``value`` over rows with the same ``keys`` whose
    ``order`` is below the row's own (or at most it, when ``inclusive``). NULL values are
    ignored; rows with nothing before them get NULL.

    ``order`` must be a numeric column and ``bucket`` an orderable expression that never
    decreases as ``order`` grows within one key. Only rows matching ``targets`` (all rows
    when None) are returned.

    Plan: ``rows`` are shuffled once, by (keys, bucket). The carry-in reads them a second
    time, but only one row per task and slice leaves its aggregate.
    """
    keys = list(keys)
    b, v = "_bucket", "_value"
    r = rows.withColumn(b, bucket).withColumn(v, value)

    frame_end = Window.currentRow if inclusive else -1
    slice_spec = Window.partitionBy(*keys, b).orderBy(order)
    scanned = r.withColumn("_within", F.max(v).over(slice_spec.rangeBetween(Window.unboundedPreceding, frame_end)))
    hits = scanned if targets is None else scanned.filter(targets)

    carry_spec = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    tops = r.groupBy(*keys, b).agg(F.max(v).alias("_top"))
    carry = tops.select(*keys, b, F.max("_top").over(carry_spec).alias("_carry")).filter(F.col("_carry").isNotNull())
    joined = hits.join(carry, [*keys, b], "left")
    return joined.withColumn(out, F.greatest(F.col("_within"), F.col("_carry"))).drop(
        "_within", "_carry", b, v
    )


def in_slices(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "slices") -> DataFrame:
    """``rows`` written in the order of ``keys`` and ``order``, with their slice (``_slice``)
    and place in it (``_row``), for ``running``. Slices are ranges of about equal size, cut
    from a sample of the rows, so a key with many rows spans several. Rows that ``order``
    does not tell apart may come in any order, but keep it once written."""
    by = [*keys, *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id())
    at = F.col("_id")
    return materialize(placed, name).select(
        *rows.columns, F.shiftright(at, 33).alias("_slice"), at.bitwiseAND((1 << 33) - 1).alias("_row")
    )


def running(
    sliced: DataFrame,
    keys: Sequence[str],
    *,
    sums: dict[str, Column] | None = None,
    last: dict[str, Column] | None = None,
    backward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Adds to the rows of ``in_slices`` the totals ``sums`` (0 when there is nothing to add)
    and the latest non-null values ``last`` over the rows of the same ``keys`` up to each
    row, itself counted only when ``inclusive``; with ``backward``, from the last row back
    to it.

    A window scans each slice of a key. What earlier slices add is one row for each slice
    that continues a key, so it is broadcast.
    """
    keys, sums, last = list(keys), sums or {}, last or {}
    work = {name: f"_v{i}" for i, name in enumerate([*sums, *last])}
    rows = sliced.select("*", *[c.alias(work[n]) for n, c in (sums | last).items()])

    place = F.col("_slice").desc() if backward else F.col("_slice")
    step = F.col("_row").desc() if backward else F.col("_row")
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy("_slice", *keys).orderBy(step).rowsBetween(Window.unboundedPreceding, end)
    before = Window.partitionBy(*keys).orderBy(place)
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)

    nearest = F.min_by if backward else F.max_by
    totals = [F.sum(work[n]).alias(work[n]) for n in sums]
    totals += [nearest(work[n], F.when(F.col(work[n]).isNotNull(), F.col("_row"))).alias(work[n]) for n in last]
    carried = [F.sum(work[n]).over(earlier).alias(f"_c{work[n]}") for n in sums]
    carried += [F.last(work[n], ignorenulls=True).over(earlier).alias(f"_c{work[n]}") for n in last]
    carry = (
        rows.groupBy("_slice", *keys).agg(*totals)
        .select(F.col("_slice").alias("_cs"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *carried, F.row_number().over(before).alias("_n"))
        .filter("_n > 1").drop("_n")
    )
    same = F.col("_slice") == F.col("_cs")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))

    zero = F.lit(0)
    found = [
        (F.coalesce(F.sum(work[n]).over(inside), zero) + F.coalesce(F.col(f"_c{work[n]}"), zero)).alias(n) for n in sums
    ] + [F.coalesce(F.last(work[n], ignorenulls=True).over(inside), F.col(f"_c{work[n]}")).alias(n) for n in last]
    return rows.join(F.broadcast(carry), same, "left").select(*sliced.columns, *found)


def rank_within(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], out: str = "rank") -> DataFrame:
    """Adds ``out``: the place (from 1) of each row among those with its ``keys``, in a total
    order. Rows are moved and written once; no task holds more than one slice of a key."""
    sliced = in_slices(rows, keys, order)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    groups = sliced.groupBy(*keys, "_slice").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        *keys, "_slice", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    )
    ranked = sliced.join(materialize(groups, "slice-starts"), [*keys, "_slice"])
    return ranked.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(out))


def global_rank(df: DataFrame, order: Sequence[tuple[str, bool]], out: str = "rank") -> DataFrame:
    """Adds ``out``: 1..n in the total order ``order``, given as (non-null column,
    descending) pairs that together break every tie.

    The rows are range-partitioned and sorted, and written once with their partition and
    their place in it (``materialize``), so both stay as they are. One count per partition
    gives the number of rows before it. No task holds more than one range.
    """
    by = [F.col(c).desc() if desc else F.col(c).asc() for c, desc in order]
    ordered = df.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), "ranked")
    part, row = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    placed = placed.select(*df.columns, part.alias("_part"), row.alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    ranked = placed.join(F.broadcast(offsets), "_part")  # one row per partition
    return ranked.select(*df.columns, (F.col("_before") + F.col("_row") + 1).cast("int").alias(out))
