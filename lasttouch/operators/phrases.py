"""What a search phrase earns in all its spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lasttouch.operators.report import MONEY


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode form NFC, in which an accented letter is one character where it can be."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def words_of(keyword: Column) -> Column:
    """The words of a keyword: runs of letters, marks and numbers. Only keywords beyond ASCII
    need their accents composed, and only those pass through Python."""
    composed = F.coalesce(_composed(F.when(keyword.rlike(r"[^\x00-\x7F]"), keyword)), keyword)
    return F.regexp_extract_all(composed, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def phrase_of(keyword: Column) -> Column:
    """The words of a keyword in binary order, joined by spaces; a keyword without words is
    its own phrase."""
    words = F.array_sort(words_of(keyword))
    return F.when(F.size(words) > 0, F.array_join(words, " ")).otherwise(keyword)


def keyword_spellings(totals: DataFrame) -> DataFrame:
    """``revenue_by_keyword`` totals over all domains, merged where keywords differ only in
    spacing, punctuation or word order: phrase, spellings, main_spelling (the one that earned
    most, then the first in binary order) and revenue."""
    keywords = totals.groupBy("search_keyword").agg(F.sum("revenue").alias("revenue"))
    best = F.min(F.struct((-F.col("revenue")).alias("less"), "search_keyword"))
    return keywords.groupBy(phrase_of(F.col("search_keyword")).alias("phrase")).agg(
        F.count(F.lit(1)).alias("spellings"), best["search_keyword"].alias("main_spelling"), F.sum("revenue").cast(MONEY).alias("revenue")
    )
