"""Per-line operators over a hit table.

Every function takes a hit table with ``hit_seq`` (unique, orders lines) and the seven
feed columns as text, and returns a DataFrame. They are pure projections and filters:
no shuffle, and Catalyst prunes the columns and expressions a caller does not use, so
the parquet scan reads only what the final query needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions import events, products, referrer, times
from lasttouch.functions.text import clean_field
from lasttouch.session import materialize

# Output order of the normalized working fields.
NORMALIZED_ORDER = ("hit_time_gmt", "date_time", "ip", "user_agent", "event_list", "product_list", "referrer")


def normalize_hits(hits: DataFrame) -> DataFrame:
    """The seven working fields of every line, stripped, with blank as NULL."""
    return hits.select("hit_seq", *[clean_field(c).alias(c) for c in NORMALIZED_ORDER])


def _visitor(hits: DataFrame) -> DataFrame:
    return hits.withColumn("ip", clean_field("ip")).withColumn("user_agent", clean_field("user_agent"))


def line_order(df: DataFrame) -> Column:
    """Key that orders lines as the feed does: hit_seq, preceded by the file split
    (``seq_bucket``) when the table was read from text files, whose ids only increase
    within a split."""
    if "seq_bucket" in df.columns:
        return F.struct(F.col("seq_bucket").alias("split"), F.col("hit_seq").alias("seq"))
    return F.col("hit_seq")


def identified_filter() -> Column:
    return F.col("ip").isNotNull() & F.col("user_agent").isNotNull()


def identified_hits(hits: DataFrame) -> DataFrame:
    """Lines with both ip and user_agent non-blank; the pair is the visitor."""
    return _visitor(hits).filter(identified_filter()).select("hit_seq", "ip", "user_agent")


def _with_referrer(hits: DataFrame, cfg: AttributionConfig) -> DataFrame:
    return referrer.with_referrer_parts(hits, "referrer", cfg.owned_domain, cfg.search_params)


def _where(lines: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """``columns`` of the lines that meet ``condition``, a test of parsed values. A filter
    would be pushed below the parsing and repeat it for every use of each value it is made
    of; a generator, which gives one row or none for each line, stays above it."""
    return lines.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def search_domain(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose referrer has a usable authority, with its search engine domain."""
    domain = F.col("_ref.domain")
    return _where(_with_referrer(hits, cfg), domain.isNotNull(), "hit_seq", domain.alias("domain"))


def external_referrers(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose referrer authority does not contain the owned domain."""
    domain = F.col("_ref.domain")
    return _where(_with_referrer(hits, cfg), domain.isNotNull() & F.col("_ref.external"), "hit_seq", domain.alias("domain"))


def search_keyword(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose referrer query yields a keyword under the parameter priority."""
    keyword = F.col("_ref.choice.keyword")
    return _where(_with_referrer(hits, cfg), keyword.isNotNull(), "hit_seq", keyword.alias("search_keyword"))


def touch_columns(hits: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Adds search_domain, search_keyword and search_param: the external search touch of
    the line, all NULL when the line has none."""
    parts = F.col("_ref")
    is_touch = parts["domain"].isNotNull() & parts["external"] & parts["choice"]["keyword"].isNotNull()
    return (
        _with_referrer(hits, cfg)
        .withColumn("_touch", F.when(is_touch, F.struct(parts["domain"].alias("d"), parts["choice"].alias("c"))))
        .withColumn("search_domain", F.col("_touch.d"))
        .withColumn("search_keyword", F.col("_touch.c.keyword"))
        .withColumn("search_param", F.col("_touch.c.param"))
        .drop("_ref", "_touch")
    )


def search_touch(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines that arrived from an external search, with its domain and keyword."""
    return _where(touch_columns(hits, cfg), F.col("search_domain").isNotNull(), "hit_seq", "search_domain", "search_keyword")


def purchase_flag(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every line with is_purchase: its event list holds the purchase code."""
    return hits.select("hit_seq", events.has_event("event_list", cfg.purchase_event).alias("is_purchase"))


def product_revenue(hits: DataFrame) -> DataFrame:
    """Every line with the exact sum of its product prices."""
    return hits.select("hit_seq", products.revenue("product_list").alias("revenue"))


def parse_hit_times(hits: DataFrame) -> DataFrame:
    """Every line with hit_time (epoch seconds) and event_date_time (local clock)."""
    return hits.select(
        "hit_seq",
        times.parse_epoch("hit_time_gmt").alias("hit_time"),
        times.parse_local_datetime("date_time").alias("event_date_time"),
    )


def search_hits(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Identified lines carrying a search touch."""
    return _where(
        touch_columns(_visitor(hits).filter(identified_filter()), cfg),
        F.col("search_domain").isNotNull(),
        "hit_seq",
        "ip",
        "user_agent",
        times.parse_epoch("hit_time_gmt").alias("hit_time"),
        "search_domain",
        "search_keyword",
        *(["seq_bucket"] if "seq_bucket" in hits.columns else []),
    )


def purchase_hits(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Identified purchase lines whose summed revenue is above zero. The revenue is only
    computed for lines that passed the cheaper identity and purchase tests."""
    return (
        _visitor(hits)
        .filter(identified_filter() & events.has_event("event_list", cfg.purchase_event))
        .withColumn("revenue", products.revenue("product_list"))
        .filter(F.col("revenue") > 0)
        .select(
            "hit_seq",
            "ip",
            "user_agent",
            times.parse_epoch("hit_time_gmt").alias("hit_time"),
            "revenue",
        )
    )


def enrich_hits(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed hit table: every line with visitor, times, purchase flag, revenue and touch."""
    return touch_columns(_visitor(hits), cfg).select(
        "hit_seq",
        "ip",
        "user_agent",
        identified_filter().alias("identified"),
        times.parse_epoch("hit_time_gmt").alias("hit_time"),
        times.parse_local_datetime("date_time").alias("event_date_time"),
        events.has_event("event_list", cfg.purchase_event).alias("is_purchase"),
        products.revenue("product_list").alias("revenue"),
        "search_domain",
        "search_keyword",
    )


def attribution_lines(
    hits: DataFrame, cfg: AttributionConfig, keep: tuple[str, ...] = (), materialized: bool = True
) -> DataFrame:
    """The lines attribution needs: identified lines that may be a search touch or are a
    purchase. Only cheap tests (trim and regular expressions) filter the lines, so the
    filter the optimizer pushes to the scan never repeats the URL and price parsing.

    Columns: hit_seq, ip, user_agent, hit_time, touch (struct of search_domain and
    search_keyword, NULL when none), revenue (NULL unless a purchase above zero), plus
    ``keep``. Lines with neither touch nor revenue may remain; they give and get nothing.

    With ``materialized`` (batch input only) the parsed lines are written once to the
    shared checkpoint folder: attribution reads them twice (slice scan and carry-in), and
    parsing referrers and prices is the most expensive step of the whole job.
    """
    is_purchase = events.has_event("event_list", cfg.purchase_event)
    candidates = _visitor(hits).filter(
        identified_filter() & (is_purchase | referrer.may_be_search("referrer", cfg.owned_domain))
    )
    lines = (
        touch_columns(candidates, cfg)
        .withColumn("_rev", F.when(is_purchase, products.revenue("product_list")))
        .select(
            "hit_seq",
            "ip",
            "user_agent",
            times.parse_epoch("hit_time_gmt").alias("hit_time"),
            F.when(
                F.col("search_domain").isNotNull(),
                F.struct("search_domain", "search_keyword"),
            ).alias("touch"),
            F.when(F.col("_rev") > 0, F.col("_rev")).alias("revenue"),
            *(["seq_bucket"] if "seq_bucket" in hits.columns else []),
            *keep,
        )
    )
    return materialize(lines, "attribution-lines") if materialized else lines


def product_items(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per product item of every non-empty product list, with its parsed price."""
    lines = hits.select(
        "hit_seq",
        clean_field("product_list").alias("product_list"),
        events.has_event("event_list", cfg.purchase_event).alias("is_purchase"),
    ).filter(F.col("product_list").isNotNull())
    exploded = lines.select(
        "hit_seq", "is_purchase", F.posexplode(products.items("product_list")).alias("pos", "item")
    )
    return exploded.select(
        "hit_seq",
        (F.col("pos") + 1).cast("int").alias("item_no"),
        products.item_field(F.col("item"), 0).alias("category"),
        products.item_field(F.col("item"), 1).alias("product"),
        products.item_field(F.col("item"), 2).alias("quantity"),
        products.item_price(F.col("item")).cast(products.REVENUE_TYPE).alias("price"),
        "is_purchase",
    )


def search_param_usage(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per search engine domain, how many touches took their keyword from each parameter."""
    return (
        _where(touch_columns(hits, cfg), F.col("search_domain").isNotNull(), "search_domain", F.col("search_param").alias("param"))
        .groupBy("search_domain", "param")
        .agg(F.count(F.lit(1)).alias("touches"))
    )


__all__ = [
    "normalize_hits",
    "identified_hits",
    "search_domain",
    "external_referrers",
    "search_keyword",
    "search_touch",
    "purchase_flag",
    "product_revenue",
    "parse_hit_times",
    "search_hits",
    "purchase_hits",
    "enrich_hits",
    "attribution_lines",
    "product_items",
    "search_param_usage",
]
