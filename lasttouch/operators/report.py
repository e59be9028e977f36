"""Revenue reports built from attributed purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions import events, products, times
from lasttouch.operators import attribution as attr
from lasttouch.operators.hits import _visitor, attribution_lines, identified_filter
from lasttouch.operators.scan import global_rank
from lasttouch.session import materialize

MONEY = DecimalType(28, 2)
EXACT = DecimalType(28, 6)
SEQUENCE, EVENT_TIME = "sequence", "event_time"


def credits(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG, mode: str = SEQUENCE,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Credited purchases under ``mode`` (``sequence`` or ``event_time``)."""
    lines = attribution_lines(hits, cfg, keep)
    if mode == SEQUENCE:
        return attr.credit_sequence(lines, cfg)
    if mode == EVENT_TIME:
        return attr.credit_event_time(lines, cfg)
    raise ValueError(f"unknown attribution mode {mode!r}")


def revenue_by_keyword(credited: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact credited revenue and purchase count per (domain, keyword), plus ``by`` keys."""
    return credited.groupBy(*by, "search_domain", "search_keyword").agg(
        F.sum("revenue").cast(EXACT).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )


def rank_by_revenue(totals: DataFrame) -> DataFrame:
    """Every keyword total with its rank: exact revenue descending, then domain and keyword
    ascending in binary order. Ranked by a range-partitioned sort, not one task."""
    ranked = global_rank(
        totals.select("search_domain", "search_keyword", "revenue"),
        [("revenue", True), ("search_domain", False), ("search_keyword", False)],
    )
    return ranked.select("search_domain", "search_keyword", "revenue", "rank")


def _report_rows(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("search_domain").alias("search_engine_domain"),
        "search_keyword",
        F.col("revenue").cast(MONEY).alias("revenue"),
    )


# Report order: revenue descending, then domain and keyword ascending (binary order).
REPORT_ORDER = (("revenue", True), ("search_engine_domain", False), ("search_keyword", False))


def report_order() -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in REPORT_ORDER]


def keyword_report_from_credits(credited: DataFrame) -> DataFrame:
    """Ranked report: revenue summed exactly, rounded half-up to cents once, then ranked."""
    rows = _report_rows(revenue_by_keyword(credited))
    ranked = global_rank(rows, REPORT_ORDER)
    return ranked.select("search_engine_domain", "search_keyword", "revenue", "rank")


def keyword_report(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG, mode: str = SEQUENCE) -> DataFrame:
    """The whole job's report: (search_engine_domain, search_keyword, revenue, rank)."""
    return keyword_report_from_credits(credits(hits, cfg, mode))


def keywords_found(report: DataFrame) -> DataFrame:
    """Number of report rows: distinct credited (domain, keyword) pairs."""
    return report.agg(F.count(F.lit(1)).alias("keywords_found"))


def latest_hit_date(hits: DataFrame) -> DataFrame:
    """Calendar date of the greatest valid date_time over all lines; the run date when none."""
    latest = F.max(times.parse_local_datetime("date_time"))
    return hits.agg(F.coalesce(F.to_date(latest), F.current_date()).alias("latest_date"))


def report_file_name(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """``YYYY-MM-DD`` of the latest hit date followed by the report suffix."""
    return latest_hit_date(hits).select(
        F.concat(F.date_format("latest_date", "yyyy-MM-dd"), F.lit(cfg.report_suffix)).alias("report_file")
    )


def format_report(report: DataFrame) -> DataFrame:
    """The report's three output columns as text, revenue with two decimals, plus rank."""
    return report.select(
        F.col("search_engine_domain").alias("Search Engine Domain"),
        F.col("search_keyword").alias("Search Keyword"),
        F.col("revenue").cast(MONEY).cast("string").alias("Revenue"),
        "rank",
    )


def revenue_by_engine(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credited revenue per search engine domain with its share of all credited revenue."""
    credited = credits(hits, cfg)
    per = credited.groupBy("search_domain").agg(
        F.sum("revenue").alias("_exact"),
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("search_keyword").alias("keywords"),
    )
    # One row per domain, written once; the grand total is read from it, so the
    # attribution runs once.
    per = materialize(per, "engine-totals")
    with_total = per.crossJoin(F.broadcast(per.agg(F.sum("_exact").alias("_total"))))
    return with_total.select(
        "search_domain",
        F.col("_exact").cast(MONEY).alias("revenue"),
        "purchases",
        "keywords",
        (F.col("_exact").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def daily_keyword_revenue(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Credited revenue per purchase date (local clock), domain and keyword."""
    dated = hits.withColumn("purchase_date", F.to_date(times.parse_local_datetime("date_time")))
    credited = credits(dated, cfg, keep=("purchase_date",))
    return revenue_by_keyword(credited, by=("purchase_date",)).select(
        "purchase_date",
        "search_domain",
        "search_keyword",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "purchases",
    )


def revenue_history(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every version of the daily keyword revenue: purchase_date, search_domain,
    search_keyword, valid_from, valid_to, revenue and purchases.

    A version holds what was known once the files of the delivery date valid_from were in.
    It ends with the next delivery that brings its group a purchase; the newest has no
    valid_to. The delivery date stands in the file name; purchases in files named otherwise
    are left out.
    """
    delivered = F.regexp_extract("file_name", r"\Ahits_([0-9]{8})-[0-9]{2}_[0-9]{3}\.tsv\z", 1)
    dated = hits.withColumn("purchase_date", F.to_date(times.parse_local_datetime("date_time"))).withColumn(
        "valid_from", F.try_to_timestamp(F.nullif(delivered, F.lit("")), F.lit("yyyyMMdd")).cast("date")
    )
    credited = credits(dated, cfg, keep=("purchase_date", "valid_from")).filter("valid_from is not null")
    arrived = revenue_by_keyword(credited, by=("purchase_date", "valid_from"))
    versions = Window.partitionBy("purchase_date", "search_domain", "search_keyword").orderBy("valid_from")
    return arrived.select(
        "purchase_date", "search_domain", "search_keyword", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"),
        F.sum("revenue").over(versions).cast(MONEY).alias("revenue"), F.sum("purchases").over(versions).alias("purchases"),
    )


def keyword_conversion(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (domain, keyword) seen in search lines: touches, distinct visitors, credited
    purchases and their revenue."""
    # Search lines are the attribution lines with a touch: one parse serves both sides.
    lines = attribution_lines(hits, cfg)
    arrivals = (
        lines.filter(F.col("touch").isNotNull())
        .groupBy(F.col("touch.search_domain").alias("search_domain"), F.col("touch.search_keyword").alias("search_keyword"))
        .agg(F.count(F.lit(1)).alias("touches"), F.count_distinct("ip", "user_agent").alias("visitors"))
    )
    earned = revenue_by_keyword(attr.credit_sequence(lines, cfg))
    joined = arrivals.join(earned, ["search_domain", "search_keyword"], "left")
    return joined.select(
        "search_domain",
        "search_keyword",
        "touches",
        "visitors",
        F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )


def revenue_reconciliation(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchase revenue split into attributed, unattributed and unidentified totals."""
    is_purchase = events.has_event("event_list", cfg.purchase_event)
    paid = (
        _visitor(hits)
        .filter(is_purchase)
        .select("hit_seq", identified_filter().alias("identified"), products.revenue("product_list").alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    credited = credits(hits, cfg).select("hit_seq", F.lit(True).alias("credited"))
    marked = paid.join(credited, "hit_seq", "left")
    ident = F.col("identified")
    done = F.coalesce(F.col("credited"), F.lit(False))
    zero = F.lit(0).cast(EXACT)
    return marked.agg(
        F.coalesce(F.sum(F.when(ident, F.col("revenue"))), zero).cast(EXACT).alias("purchase_revenue"),
        F.coalesce(F.sum(F.when(ident & done, F.col("revenue"))), zero).cast(EXACT).alias("attributed_revenue"),
        F.coalesce(F.sum(F.when(ident & ~done, F.col("revenue"))), zero).cast(EXACT).alias("unattributed_revenue"),
        F.count_if(ident & ~done).alias("unattributed_purchases"),
        F.coalesce(F.sum(F.when(~ident, F.col("revenue"))), zero).cast(EXACT).alias("unidentified_purchase_revenue"),
    )


def top_keywords_per_engine(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-earning keywords of each domain. The per-domain limit is applied
    before the shuffle, so a dominant domain ships at most k rows per task."""
    w = Window.partitionBy("search_engine_domain").orderBy(F.col("revenue").desc(), F.col("search_keyword").asc())
    return (
        report.withColumn("engine_rank", F.row_number().over(w))
        .filter(F.col("engine_rank") <= k)
        .select("search_engine_domain", "search_keyword", "revenue", "engine_rank")
    )


def report_mode_comparison(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both reports side by side per (domain, keyword) with event-time minus sequence."""
    lines = attribution_lines(hits, cfg)
    key = ["search_engine_domain", "search_keyword"]
    seq = _report_rows(revenue_by_keyword(attr.credit_sequence(lines, cfg))).withColumnRenamed(
        "revenue", "sequence_revenue"
    )
    tim = _report_rows(revenue_by_keyword(attr.credit_event_time(lines, cfg))).withColumnRenamed(
        "revenue", "event_time_revenue"
    )
    both = seq.join(tim, key, "full_outer")
    zero = F.lit(0).cast(MONEY)
    diff = F.coalesce("event_time_revenue", zero) - F.coalesce("sequence_revenue", zero)
    return both.select(*key, "sequence_revenue", "event_time_revenue", diff.cast(MONEY).alias("difference"))


def quality_summary(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG, credited: DataFrame | None = None) -> DataFrame:
    """Counters the job logs: total, skipped (no identity), purchase and attributed lines.
    ``credited`` are the run's credits, where it has them already."""
    v = _visitor(hits)
    counts = v.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~identified_filter()).alias("skipped_rows"),
        F.count_if(identified_filter() & events.has_event("event_list", cfg.purchase_event)).alias("purchase_rows"),
    )
    credited = credits(hits, cfg) if credited is None else credited
    attributed = credited.agg(F.count(F.lit(1)).alias("attributed_rows"))
    return counts.crossJoin(attributed)


def quality_issues(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines without identity and creditable purchases that found no touch."""
    v = _visitor(hits)
    missing = v.filter(~identified_filter()).select("hit_seq", F.lit("missing_identity").alias("reason"))
    lines = attribution_lines(hits, cfg)
    purchases = lines.filter(F.col("revenue").isNotNull()).select("hit_seq")
    credited = attr.credit_sequence(lines, cfg).select("hit_seq")
    uncredited = purchases.join(credited, "hit_seq", "left_anti").select(
        "hit_seq", F.lit("no_search_touch").alias("reason")
    )
    return missing.unionByName(uncredited)
