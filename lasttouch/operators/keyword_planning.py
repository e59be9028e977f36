"""What search keywords tell a campaign: which products they sell, which other keywords
reach the same people, and what one more search is worth."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.functions import products
from lasttouch.functions.text import clean_field
from lasttouch.operators.attribution import VISITOR, attribute_sequence
from lasttouch.operators.hits import search_hits
from lasttouch.operators.phrases import words_of
from lasttouch.operators.report import EXACT, credits
from lasttouch.session import materialize


def keyword_products(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Products bought after searching a keyword: search_keyword, product, purchases,
    revenue and lift (how much more often the keyword's buyers take the product than all
    credited buyers do).

    Items without a price do not count. A purchase that lists a product twice counts once;
    both prices do.
    """
    def priced(item):
        name = F.coalesce(clean_field(products.item_field(item, 1)), F.lit(""))
        return F.struct(name.alias("product"), products.item_price(item).cast(products.REVENUE_TYPE).alias("price"))

    items = F.filter(F.transform(products.items("product_list"), priced), lambda i: i["price"].isNotNull())
    bought = materialize(credits(hits, cfg, keep=("product_list",)).select("search_keyword", items.alias("items")), "credited-items")
    each = bought.select("search_keyword", F.col("items.product").alias("names"), F.posexplode("items").alias("at", "item"))
    named = F.array_position("names", F.col("item.product")) == F.col("at") + 1
    found = each.groupBy("search_keyword", F.col("item.product").alias("product")).agg(
        F.count_if(named).alias("purchases"), F.sum("item.price").cast(EXACT).alias("revenue")
    )
    found = materialize(found, "keyword-products")
    of_keyword = bought.groupBy("search_keyword").agg(F.count(F.lit(1)).alias("_keyword"))
    of_product = found.groupBy("product").agg(F.sum("purchases").alias("_product"))
    every = bought.agg(F.count(F.lit(1))).scalar()
    lift = (F.col("purchases") / F.col("_keyword")) / (F.col("_product") / every)
    return found.join(of_keyword, "search_keyword").join(of_product, "product").select(
        "search_keyword", "product", "purchases", "revenue", lift.alias("lift")
    )


def related_keywords(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Each keyword's ``k`` most similar others by the visitors they share: search_keyword,
    related_keyword, shared_visitors, similarity (shared visitors over those of either) and
    rank. Pairs with fewer than ``min_shared`` (at least 2) shared visitors do not count.

    Visitors are ordered by their number of keywords. Two keywords that share two visitors
    meet at one that is the busiest of neither, so a keyword's busiest visitor forms no
    pairs and is looked up afterwards for the pairs found. A gateway behind which everyone
    searches is the busiest visitor of all its keywords and never pairs them.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    searched = materialize(search_hits(hits, cfg).select(*VISITOR, "search_keyword").distinct(), "keyword-visitors")
    sizes = searched.groupBy(*VISITOR).agg(F.count(F.lit(1)).alias("n"))
    sized = materialize(searched.join(sizes, list(VISITOR)), "sized-visitors")
    busiest = sized.groupBy("search_keyword").agg(F.max(F.struct("n", *VISITOR)).alias("busiest"), F.count(F.lit(1)).alias("visitors"))
    busiest = materialize(busiest.select("search_keyword", "visitors", *[F.col(f"busiest.{c}").alias(f"top_{c}") for c in VISITOR]), "busiest-visitors")
    is_top = [F.col(c) == F.col(f"top_{c}") for c in VISITOR]
    others = materialize(sized.join(busiest, "search_keyword").filter(~(is_top[0] & is_top[1])).select(*VISITOR, "search_keyword"), "other-visitors")
    pairs = others.withColumnRenamed("search_keyword", "a").join(others.withColumnRenamed("search_keyword", "b"), list(VISITOR)).filter("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("met"))

    for side in ("a", "b"):
        pairs = pairs.join(busiest.toDF(side, f"n_{side}", *[f"{side}_{c}" for c in VISITOR]), side)
    for side, other in (("a", "b"), ("b", "a")):
        at_other = searched.select(*[F.col(c).alias(f"{side}_{c}") for c in VISITOR], F.col("search_keyword").alias(other), F.lit(1).alias(f"top_{side}"))
        pairs = pairs.join(at_other, [*[f"{side}_{c}" for c in VISITOR], other], "left")
    same_top = (F.col(f"a_{VISITOR[0]}") == F.col(f"b_{VISITOR[0]}")) & (F.col(f"a_{VISITOR[1]}") == F.col(f"b_{VISITOR[1]}"))
    shared = F.col("met") + F.coalesce("top_a", F.lit(0)) + F.coalesce("top_b", F.lit(0)) - same_top.cast("int")
    scored = pairs.withColumn("shared_visitors", shared).filter(F.col("shared_visitors") >= min_shared)
    scored = scored.withColumn("similarity", F.col("shared_visitors") / (F.col("n_a") + F.col("n_b") - F.col("shared_visitors")))
    both = scored.select("shared_visitors", "similarity", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    order = Window.partitionBy("search_keyword").orderBy(F.desc("similarity"), F.desc("shared_visitors"), "related_keyword")
    listed = both.select(F.col("p.a").alias("search_keyword"), F.col("p.b").alias("related_keyword"), "shared_visitors", "similarity")
    return listed.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def keyword_bid_values(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """What one more search is expected to earn: search_domain, search_keyword, searches,
    win_chance and expected_revenue.

    A search is won when a purchase is credited to it. A logistic regression on the search
    domain and the words of the keyword estimates the chance, so rare keywords learn from
    others with the same words. Half the sum of squared weights is its penalty. It is fitted
    on one row per keyword; the driver holds one weight per distinct word and domain.
    """
    credited = materialize(attribute_sequence(hits, cfg), "credited-purchases")
    won = credited.select(F.col("touch_seq").alias("hit_seq"), "search_domain", "search_keyword", F.lit(1).alias("won")).distinct()
    keys = ["search_domain", "search_keyword"]
    searches = search_hits(hits, cfg).join(won, ["hit_seq", *keys], "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("searches"), F.count("won").alias("won")
    )
    searches = materialize(searches, "keyword-searches")
    n, n_won = searches.agg(F.sum("searches"), F.sum("won")).first()
    if not n_won or n_won == n:
        chances = searches.withColumn("win_chance", F.lit(1.0 if n_won else 0.0))
    else:
        words = F.transform(F.array_distinct(words_of(F.col("search_keyword"))), lambda w: F.concat(F.lit("word "), w))
        terms = searches.withColumn("terms", F.concat(F.array(F.concat(F.lit("domain "), "search_domain")), words))
        coded = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=(1 << 31) - 1).fit(terms).transform(terms)
        outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("won").cast("double").alias("weight")),
                           F.struct(F.lit(0.0).alias("label"), (F.col("searches") - F.col("won")).cast("double").alias("weight")))
        rows = coded.select("features", F.explode(outcomes).alias("outcome")).select("features", "outcome.*").filter("weight > 0")
        # The library divides the likelihood by the number of searches, so the penalty is too.
        model = LogisticRegression(weightCol="weight", regParam=1 / n, standardization=False, tol=1e-13, maxIter=1000).fit(rows)
        chances = model.transform(coded).withColumn("win_chance", vector_to_array("probability")[1])
    revenue = F.coalesce(credited.agg(F.sum("revenue").cast("double")).scalar(), F.lit(0.0))
    return chances.select(*keys, "searches", "win_chance", (F.col("win_chance") * revenue / max(n_won or 0, 1)).alias("expected_revenue"))
