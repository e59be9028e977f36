"""Last-touch attribution: which search touch earns each purchase.

Two rules are supported:

* sequence: the visitor's latest touch in line order, the purchase line itself included;
* event time: the visitor's touch with the greatest hit time strictly before the
  purchase's, equal times going to the later line.

Both scan a visitor's history in slices (see ``scan``), so neither builds the purchase x
search pairs and neither lets one busy visitor land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions.times import parse_epoch
from lasttouch.operators.hits import (
    _visitor,
    attribution_lines,
    identified_filter,
    line_order,
    purchase_hits,
    search_hits,
)
from lasttouch.operators.scan import in_slices, prior_max, running
from lasttouch.session import materialize

VISITOR = ("ip", "user_agent")
CREDIT_COLUMNS = ("hit_seq", "touch_seq", "search_domain", "search_keyword", "revenue")
# Events of one second, in the order in which they count.
PURCHASE, SEARCH = 0, 1
_LINE_COLUMNS = ("hit_seq", "ip", "user_agent", "hit_time", "touch", "revenue", "seq_bucket")


def _extras(lines: DataFrame, partition: tuple[str, ...]) -> list[str]:
    """Columns the caller asked attribution_lines to keep, carried to the credits."""
    return [c for c in lines.columns if c not in _LINE_COLUMNS and c not in partition]


def seq_bucket(df: DataFrame, cfg: AttributionConfig):
    """Slice id along line order: a ``seq_bucket`` column when the table carries one (for
    example file splits of a text scan), else hit_seq cut into fixed-width slices."""
    if "seq_bucket" in df.columns:
        return F.col("seq_bucket")
    return F.floor(F.col("hit_seq") / F.lit(cfg.seq_bucket_lines))


def credit_sequence(lines: DataFrame, cfg: AttributionConfig, partition: tuple[str, ...] = ()) -> DataFrame:
    """Sequence-mode credits over ``attribution_lines`` output. ``partition`` adds keys
    (such as file_name) that restart visitor memory."""
    keys = [*partition, *VISITOR]
    credited = prior_max(
        lines,
        keys,
        seq_bucket(lines, cfg),
        "hit_seq",
        F.when(
            F.col("touch").isNotNull(),
            F.struct(
                line_order(lines).alias("order"), F.col("hit_seq").alias("seq"), F.col("touch").alias("touch")
            ),
        ),
        inclusive=True,
        targets=F.col("revenue").isNotNull(),
    )
    return credited.filter(F.col("prior").isNotNull()).select(
        *partition,
        *_extras(lines, partition),
        "hit_seq",
        F.col("prior.seq").alias("touch_seq"),
        F.col("prior.touch.search_domain").alias("search_domain"),
        F.col("prior.touch.search_keyword").alias("search_keyword"),
        "revenue",
    )


def attribute_sequence(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each creditable purchase with the visitor's latest touch in line order."""
    return credit_sequence(attribution_lines(hits, cfg), cfg).select(*CREDIT_COLUMNS)


def credit_event_time(lines: DataFrame, cfg: AttributionConfig, partition: tuple[str, ...] = ()) -> DataFrame:
    """Event-time credits over ``attribution_lines`` output: lines without a hit time
    neither give nor get credit.

    A line that is both a search and a purchase counts as two events, and purchases come
    before the searches of the same second. The touch to credit is then the last one before
    the purchase, whatever the seconds, so a busy visitor's events can be cut into slices of
    equal size even where they all fall into one second."""
    keys, is_touch = [*partition, *VISITOR], F.col("touch").isNotNull()
    kinds = F.array(F.when(F.col("revenue").isNotNull(), PURCHASE), F.when(is_touch, SEARCH))
    events = lines.filter(F.col("hit_time").isNotNull()).withColumn("kind", F.explode(F.array_compact(kinds)))
    touch = F.struct(F.col("hit_time").alias("time"), F.col("hit_seq").alias("seq"), "touch")
    sliced = in_slices(events, keys, ["hit_time", "kind", "hit_seq"], "timed-events")
    credited = running(sliced, keys, last={"prior": F.when(F.col("kind") == SEARCH, touch)}).filter(F.col("kind") == PURCHASE)
    return credited.filter(F.col("prior").isNotNull()).select(
        *partition,
        *_extras(lines, partition),
        "hit_seq",
        F.col("prior.seq").alias("touch_seq"),
        F.col("prior.touch.search_domain").alias("search_domain"),
        F.col("prior.touch.search_keyword").alias("search_keyword"),
        "revenue",
        "hit_time",
        F.col("prior.time").alias("touch_time"),
    )


def attribute_event_time(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each creditable purchase with the visitor's latest touch strictly earlier in time."""
    return credit_event_time(attribution_lines(hits, cfg), cfg).select(*CREDIT_COLUMNS)


def _pair_blocks(purchases: DataFrame, searches: DataFrame, visitor: list[str], pairs_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with the blocks (_row, _column) of each line; a purchase and a search of
    one visitor meet in exactly one."""
    count = F.count(F.lit(1))
    side = pairs_per_task**0.5
    blocks = lambda own, other: F.ceil(F.col(own) * F.least(F.lit(side), F.col(other)) / pairs_per_task).cast("bigint")
    grid = purchases.groupBy(*visitor).agg(count.alias("p")).join(searches.groupBy(*visitor).agg(count.alias("s")), visitor).select(
        *visitor, blocks("p", "s").alias("_rows"), blocks("s", "p").alias("_columns")
    )
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    dealt = lambda seq, n: F.pmod(F.xxhash64(seq), F.col(n))
    across = purchases.join(grid, visitor).withColumn("_row", dealt("purchase_seq", "_rows")).withColumn("_column", every("_columns"))
    down = searches.join(grid, visitor).withColumn("_column", dealt("search_seq", "_columns")).withColumn("_row", every("_rows"))
    return across.drop("_rows", "_columns"), down.drop("_rows", "_columns")


def purchase_search_pairs(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG, pairs_per_task: int = 5_000_000) -> DataFrame:
    """Every (purchase, strictly earlier search) pair of the same visitor.

    The output is quadratic per visitor by definition. A visitor's pairs are laid out as a
    grid of about square blocks of ``pairs_per_task``. Its purchases are dealt over the rows
    and copied to every column, its searches the other way round, so that few copies make
    many pairs. Both counts are reduced before they are shuffled.
    """
    visitor = ["ip", "user_agent"]
    purchases = materialize(
        purchase_hits(hits, cfg).filter(F.col("hit_time").isNotNull()).select(
            *visitor, F.col("hit_seq").alias("purchase_seq"), F.col("hit_time").alias("purchase_time"), "revenue"
        ),
        "pair-purchases",
    )
    searches = materialize(
        search_hits(hits, cfg).filter(F.col("hit_time").isNotNull()).select(
            *visitor, F.col("hit_seq").alias("search_seq"), F.col("hit_time").alias("search_time"), "search_domain", "search_keyword"
        ),
        "pair-searches",
    )
    across, down = _pair_blocks(purchases, searches, visitor, pairs_per_task)
    return across.join(down, [*visitor, "_row", "_column"]).filter(F.col("search_time") < F.col("purchase_time")).select(
        "purchase_seq", "search_seq", "purchase_time", "search_time", "search_domain", "search_keyword", "revenue"
    )


def latest_earlier_search(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each purchase with the newest of its strictly earlier searches. Equals
    ``latest_search_per_purchase`` over all pairs, without building them."""
    return attribute_event_time(hits, cfg).select(
        F.col("hit_seq").alias("purchase_seq"), F.col("touch_seq").alias("search_seq"), "search_domain", "search_keyword", "revenue"
    )


def latest_search_per_purchase(pairs: DataFrame) -> DataFrame:
    """Newest candidate of each purchase: greatest search_time, then greatest search_seq.
    An aggregate rather than a window, so candidates are reduced before the shuffle."""
    best = pairs.groupBy("purchase_seq").agg(
        F.max(
            F.struct("search_time", "search_seq", "search_domain", "search_keyword", "revenue")
        ).alias("b")
    )
    return best.select(
        "purchase_seq",
        F.col("b.search_seq").alias("search_seq"),
        F.col("b.search_domain").alias("search_domain"),
        F.col("b.search_keyword").alias("search_keyword"),
        F.col("b.revenue").alias("revenue"),
    )


def visitor_latest_touch(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each visitor's current touch after the whole feed, with its number of touches."""
    return latest_touch_of(search_hits(hits, cfg))


def latest_touch_of(searches: DataFrame) -> DataFrame:
    """Per visitor: the touch of its latest search line and the count of touch lines (an
    aggregate with map-side combine, so a busy visitor is no hot spot)."""
    agg = searches.groupBy("ip", "user_agent").agg(
        F.max(
            F.struct(line_order(searches).alias("o"), "hit_seq", "search_domain", "search_keyword")
        ).alias("t"),
        F.count(F.lit(1)).alias("touch_count"),
    )
    return agg.select(
        "ip",
        "user_agent",
        F.col("t.hit_seq").alias("touch_seq"),
        F.col("t.search_domain").alias("search_domain"),
        F.col("t.search_keyword").alias("search_keyword"),
        "touch_count",
    )


def attribution_mode_diff(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchases whose touch line differs between the two rules, either side may be absent."""
    lines = attribution_lines(hits, cfg)
    seq = credit_sequence(lines, cfg).select(
        "hit_seq",
        F.col("revenue").alias("_rs"),
        F.col("touch_seq").alias("seq_touch_seq"),
        F.col("search_domain").alias("seq_domain"),
        F.col("search_keyword").alias("seq_keyword"),
    )
    tim = credit_event_time(lines, cfg).select(
        "hit_seq",
        F.col("revenue").alias("_rt"),
        F.col("touch_seq").alias("time_touch_seq"),
        F.col("search_domain").alias("time_domain"),
        F.col("search_keyword").alias("time_keyword"),
    )
    both = seq.join(tim, "hit_seq", "full_outer")
    return both.filter(~F.col("seq_touch_seq").eqNullSafe(F.col("time_touch_seq"))).select(
        "hit_seq",
        F.coalesce("_rs", "_rt").alias("revenue"),
        "seq_touch_seq",
        "seq_domain",
        "seq_keyword",
        "time_touch_seq",
        "time_domain",
        "time_keyword",
    )


def touch_to_purchase_lag(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per search engine domain, hours from the credited touch to the purchase under
    event-time attribution: credited purchases, mean, and approximate median and 90th
    percentile (fixed-size sketches, merged map-side, so a dominant domain is no hot spot)."""
    lag = (F.col("hit_time") - F.col("touch_time")) / 3600.0
    return (
        credit_event_time(attribution_lines(hits, cfg), cfg)
        .withColumn("lag_hours", lag)
        .groupBy("search_domain")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.avg("lag_hours").alias("mean_lag_hours"),
            F.percentile_approx("lag_hours", 0.5, 10_000).alias("median_lag_hours"),
            F.percentile_approx("lag_hours", 0.9, 10_000).alias("p90_lag_hours"),
        )
    )


def out_of_order_hits(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Identified lines whose hit time is below that of an earlier line of the visitor."""
    lines = (
        _visitor(hits)
        .filter(identified_filter())
        .select("hit_seq", "ip", "user_agent", parse_epoch("hit_time_gmt").alias("hit_time"),
                *(["seq_bucket"] if "seq_bucket" in hits.columns else []))
        .filter(F.col("hit_time").isNotNull())
    )
    prior = prior_max(
        lines,
        list(VISITOR),
        seq_bucket(lines, cfg),
        "hit_seq",
        F.col("hit_time"),
        inclusive=False,
    )
    return prior.filter(F.col("prior") > F.col("hit_time")).select(
        "hit_seq", "ip", "user_agent", "hit_time", F.col("prior").alias("prior_max_time")
    )


__all__ = [
    "attribute_sequence",
    "attribute_event_time",
    "purchase_search_pairs",
    "latest_search_per_purchase",
    "latest_earlier_search",
    "visitor_latest_touch",
    "attribution_mode_diff",
    "out_of_order_hits",
    "credit_sequence",
    "credit_event_time",
    "touch_to_purchase_lag",
]
