"""Data-quality audits of the hit feed: repeats, late and out-of-order lines, unreadable
fields, traffic sources, busy visitors and the event mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions import events, products, referrer, times
from lasttouch.functions.text import clean_field, strip_ws
from lasttouch.operators.hits import _visitor, identified_filter, line_order
from lasttouch.session import broadcast_if_small

# Columns that are not part of a hit's content: its position and delivery file.
DELIVERY_COLUMNS = ("hit_seq", "file_name")
CONTENT_HASH = ("_content_a", "_content_b")
# Delivery file names: hits_YYYYMMDD-HH_NNN.tsv, the hour in UTC.
DELIVERY_FILE_PATTERN = r"^hits_([0-9]{8})-([0-9]{2})_[0-9]+\.tsv$"


def content_columns(hits: DataFrame) -> list[str]:
    return [c for c in hits.columns if c not in DELIVERY_COLUMNS and c != "seq_bucket"]


def content_hashes(hits: DataFrame) -> dict[str, Column]:
    """A 128-bit hash of a hit's whole content, in the two columns CONTENT_HASH."""
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    content = [x for c in content_columns(hits) for x in (F.col(c), F.col(c).isNull())]
    return {name: F.xxhash64(F.lit(i), *content) for i, name in enumerate(CONTENT_HASH)}


def repeated_hits(hits: DataFrame) -> DataFrame:
    """Groups of lines equal in every content column (NULL equal to NULL): first line,
    number of copies and number of delivery files. Lines that occur once are absent. Content
    is grouped by its hash, so that tasks hold and exchange a few bytes for each line."""
    lines = hits.select(*DELIVERY_COLUMNS, *[h.alias(name) for name, h in content_hashes(hits).items()])
    groups = lines.groupBy(*CONTENT_HASH).agg(
        F.min("hit_seq").alias("first_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_name").alias("files"),
    )
    return groups.filter(F.col("copies") >= 2).select("first_seq", "copies", "files")


def dedup_hits(hits: DataFrame) -> DataFrame:
    """One line per distinct hit: the copy with the smallest hit_seq, all columns kept.
    A single aggregate; the content columns are the grouping key."""
    cols = content_columns(hits)
    extra = ["seq_bucket"] if "seq_bucket" in hits.columns else []
    kept = hits.groupBy(*cols).agg(
        F.min(F.struct(line_order(hits).alias("o"), "hit_seq", "file_name", *extra)).alias("_first")
    )
    return kept.select(
        F.col("_first.hit_seq").alias("hit_seq"),
        F.col("_first.file_name").alias("file_name"),
        *[F.col(f"_first.{c}").alias(c) for c in extra],
        *cols,
    ).select(*hits.columns)


def late_hits(hits: DataFrame, min_delay_hours: int = 1) -> DataFrame:
    """Lines delivered in a file of a later hour than the hour they happened in."""
    day = F.regexp_extract("file_name", DELIVERY_FILE_PATTERN, 1)
    hour = F.regexp_extract("file_name", DELIVERY_FILE_PATTERN, 2).cast("int")
    delivered_day = F.try_to_date(day, "yyyyMMdd")
    delivery_epoch = (
        F.datediff(delivered_day, F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + hour * 3600
    )
    hit_time = times.parse_epoch("hit_time_gmt")
    hit_hour = hit_time - F.pmod(hit_time, F.lit(3600))
    lines = hits.select(
        "hit_seq",
        "file_name",
        hit_time.alias("hit_time"),
        F.when(F.col("file_name").rlike(DELIVERY_FILE_PATTERN) & (hour < 24), F.try_subtract(delivery_epoch, hit_hour)).alias("_late"),
    ).select("hit_seq", "file_name", "hit_time", F.expr("_late div 3600").alias("delay_hours"))
    return lines.filter(F.col("hit_time").isNotNull() & (F.col("delay_hours") >= min_delay_hours))


def field_parse_failures(hits: DataFrame) -> DataFrame:
    """Present and unreadable counts for hit_time_gmt, date_time and product prices."""
    hit_time_present = clean_field("hit_time_gmt").isNotNull()
    date_present = clean_field("date_time").isNotNull()
    fields = F.transform(
        F.filter(F.coalesce(products.items("product_list"), F.array()), lambda it: F.size(F.split(it, ";")) >= 4),
        lambda it: strip_ws(products.item_field(it, 3)),
    )
    price_present = F.filter(fields, lambda f: f != "")
    counts = hits.select(
        hit_time_present.alias("tp"),
        (hit_time_present & times.parse_epoch("hit_time_gmt").isNull()).alias("ti"),
        date_present.alias("dp"),
        (date_present & times.parse_local_datetime("date_time").isNull()).alias("di"),
        price_present.alias("_prices"),
    ).select(
        "tp", "ti", "dp", "di",
        F.size("_prices").alias("pp"),
        F.size(F.filter("_prices", lambda f: products.parse_price(f).isNull())).alias("pi"),
    ).agg(
        F.count_if("tp").alias("tp"), F.count_if("ti").alias("ti"),
        F.count_if("dp").alias("dp"), F.count_if("di").alias("di"),
        F.sum("pp").cast("bigint").alias("pp"), F.sum("pi").cast("bigint").alias("pi"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("hit_time_gmt").alias("field"), F.col("tp").alias("present"), F.col("ti").alias("invalid")),
                F.struct(F.lit("date_time").alias("field"), F.col("dp").alias("present"), F.col("di").alias("invalid")),
                F.struct(
                    F.lit("price").alias("field"),
                    F.coalesce("pp", F.lit(0).cast("bigint")).alias("present"),
                    F.coalesce("pi", F.lit(0).cast("bigint")).alias("invalid"),
                ),
            )
        )
    )


def referrer_mix(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines per referrer class (direct, unparsable, internal, search, other_external) and
    how many of them identify a visitor."""
    parts = F.col("_ref")
    cls = (
        F.when(~parts["present"], "direct")
        .when(parts["domain"].isNull(), "unparsable")
        .when(~parts["external"], "internal")
        .when(parts["choice"]["keyword"].isNotNull(), "search")
        .otherwise("other_external")
    )
    classified = referrer.with_referrer_parts(_visitor(hits), "referrer", cfg.owned_domain, cfg.search_params).select(
        "_ref", identified_filter().alias("_identified")
    )
    return (
        classified.select(cls.alias("referrer_class"), "_identified")
        .groupBy("referrer_class")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if("_identified").alias("identified"))
    )


def busiest_visitors(hits: DataFrame, k: int = 20) -> DataFrame:
    """The k visitors with the most lines and their share of identified lines. The top k
    is taken per task before the final merge; only k rows are ranked in one place."""
    identified = _visitor(hits).filter(identified_filter())
    per = identified.groupBy("ip", "user_agent").agg(F.count(F.lit(1)).alias("hits"))
    top = per.orderBy(F.col("hits").desc(), F.col("ip").asc(), F.col("user_agent").asc()).limit(k)
    total = identified.agg(F.count(F.lit(1)).alias("_all"))
    w = Window.orderBy(F.col("hits").desc(), F.col("ip").asc(), F.col("user_agent").asc())
    return (
        top.crossJoin(F.broadcast(total))
        .withColumn("rank", F.row_number().over(w))
        .select("ip", "user_agent", "hits", (F.col("hits") / F.col("_all")).alias("share"), "rank")
    )


def event_mix(hits: DataFrame, codes: DataFrame, max_lookup_rows: int = 100_000) -> DataFrame:
    """Lines per distinct stripped event code, named from the lookup table."""
    per_code = (
        hits.select(F.explode(events.event_codes("event_list")).alias("event_code"))
        .groupBy("event_code")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    lookup = broadcast_if_small(codes.select("event_code", "event_name"), max_lookup_rows)
    return per_code.join(lookup, "event_code", "left").select("event_code", "event_name", "hits")
