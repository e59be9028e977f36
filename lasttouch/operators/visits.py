"""Visits built from raw hits, and where visits that began with a search drop out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions import events, products, times
from lasttouch.functions.text import clean_field
from lasttouch.operators.hits import touch_columns
from lasttouch.operators.quality import dedup_hits

VISIT = ("visid_high", "visid_low", "visit_num")
# Event codes of the steps to a purchase, in order: product view, cart add, checkout, purchase.
FUNNEL = (("product_views", "2"), ("cart_adds", "12"), ("checkouts", "11"), ("purchases", "1"))


def visits(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cookie visit: its first line and landing page, the search on that line,
    its number of lines, its time span, its purchases with their revenue, and ``steps``,
    how far it came along FUNNEL.

    Repeated deliveries count once. Lines without a cookie or visit number belong to no
    visit. The first line is the earliest by hit time; lines without a time come last, and
    ties go to the earlier line. One aggregate makes the table, reduced in every task
    before it is shuffled.
    """
    known = F.lit(True)
    for c in VISIT:
        known = known & clean_field(c).isNotNull()
    lines = dedup_hits(hits).filter(known & ~((F.col("visid_high") == "0") & (F.col("visid_low") == "0")))
    reached = F.greatest(*[F.when(events.has_event("event_list", code), step).otherwise(0) for step, (_, code) in enumerate(FUNNEL, 1)])
    typed = touch_columns(lines, cfg).select(
        *VISIT, "hit_seq", "page_url", "search_domain", "search_keyword", times.parse_epoch("hit_time_gmt").alias("hit_time"),
        reached.alias("steps"),
        F.when(events.has_event("event_list", cfg.purchase_event), products.revenue("product_list")).alias("paid"),
    )
    order = F.struct(F.col("hit_time").isNull(), "hit_time", "hit_seq", "page_url", "search_domain", "search_keyword")
    bought = F.when(F.col("paid") > 0, F.col("paid"))
    table = typed.groupBy(*VISIT).agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("hits"), F.min("hit_time").alias("start_time"), F.max("hit_time").alias("end_time"),
        F.count(bought).alias("purchases"), F.coalesce(F.sum(bought), F.lit(0)).cast(products.REVENUE_TYPE).alias("revenue"),
        F.max("steps").alias("steps"),
    )
    return table.select(
        *VISIT, F.col("first.hit_seq").alias("first_seq"), F.col("first.page_url").alias("landing_page"), "first.search_domain",
        "first.search_keyword", "hits", "start_time", "end_time", "purchases", "revenue", "steps",
    )


def search_funnel(visit_table: DataFrame) -> DataFrame:
    """Per search that began a visit: the visits, and how many of them reached each step. A
    visit that skipped a step on its way to a later one counts as having reached it."""
    counts = [F.count_if(F.col("steps") >= step).alias(name) for step, (name, _) in enumerate(FUNNEL, 1)]
    return visit_table.filter(F.col("search_domain").isNotNull()).groupBy("search_domain", "search_keyword").agg(
        F.count(F.lit(1)).alias("visits"), *counts
    )
