"""What search keywords earn when a purchase is credited to the first, the last or all of
the searches that led to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions.products import REVENUE_TYPE
from lasttouch.operators.attribution import VISITOR
from lasttouch.operators.hits import attribution_lines, line_order
from lasttouch.operators.scan import in_slices, running
from lasttouch.session import materialize


def keyword_credit_models(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per search domain and keyword: first_revenue, last_revenue, linear_revenue and
    assisted_purchases.

    A purchase's touches are the visitor's searches up to its line, that line included.
    Under equal shares each of n touches gets 1/n of the revenue; repeated lines and
    keywords count as often as they stand. A purchase assists the keywords among its touches
    other than that of the last one. Purchases without a touch are left out.

    Purchases are never paired with their touches. One running total along a visitor's
    lines counts the touches so far, which gives each purchase's share; a second one, from
    the last line back, adds up the shares and purchases still to come at each touch.
    """
    lines = attribution_lines(hits, cfg).filter("touch is not null or revenue is not null")
    order = line_order(lines)
    sliced = in_slices(lines.select(*VISITOR, order.alias("order"), "touch", "revenue"), VISITOR, ["order"], "credit-lines")
    forward = running(sliced, VISITOR, sums={"touches": F.col("touch").isNotNull().cast("int")}, last={"latest": F.col("touch")})
    credited = materialize(forward.withColumn("revenue", F.when(F.col("touches") > 0, F.col("revenue"))), "credited-lines")
    share = F.col("revenue").cast("double") / F.col("touches")
    both = materialize(
        running(credited, VISITOR, sums={"shares": share, "purchases": F.col("revenue").isNotNull().cast("int")}, backward=True).drop("_slice", "_row"),
        "credit-sums",
    )

    money, none = F.lit(0).cast(REVENUE_TYPE), F.lit(0).cast("bigint")
    paid = both.filter("revenue is not null")
    last = paid.groupBy(F.col("latest").alias("touch")).agg(F.sum("revenue").alias("last"), F.count(F.lit(1)).alias("n")).select(
        "touch", money.alias("first"), "last", F.lit(0.0).alias("linear"), (-F.col("n")).alias("assisted")
    )
    # Every credited purchase of a visitor has the visitor's first search as its first touch.
    first = both.groupBy(*VISITOR).agg(F.min_by("touch", F.when(F.col("touch").isNotNull(), F.col("order"))).alias("touch"), F.sum("revenue").alias("first"))
    first = first.filter("first is not null").select("touch", "first", money.alias("last"), F.lit(0.0).alias("linear"), none.alias("assisted"))
    # The purchases after a keyword's first touch are those that have it among their touches.
    shared = both.filter("touch is not null and purchases > 0").groupBy(*VISITOR, "touch").agg(F.sum("shares").alias("linear"), F.max("purchases").alias("assisted"))
    shared = shared.select("touch", money.alias("first"), money.alias("last"), "linear", "assisted")
    return last.unionByName(first).unionByName(shared).groupBy("touch.search_domain", "touch.search_keyword").agg(
        F.sum("first").cast(REVENUE_TYPE).alias("first_revenue"), F.sum("last").cast(REVENUE_TYPE).alias("last_revenue"),
        F.sum("linear").alias("linear_revenue"), F.sum("assisted").cast("bigint").alias("assisted_purchases"),
    )
