"""Product-list expressions: item splitting and exact price parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lasttouch.functions.text import strip_ws

# A plain number: optional sign, digits with an optional point (at least one digit),
# optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Prices at or above this absolute value are not read.
PRICE_LIMIT = 10**12
# Exact working type for prices and their sums; results are rounded to REVENUE_TYPE.
EXACT_TYPE = DecimalType(37, 17)
REVENUE_TYPE = DecimalType(28, 6)


def items(product_list: Column | str) -> Column:
    """Items of a product list: every comma ends an item. NULL list gives NULL."""
    c = F.col(product_list) if isinstance(product_list, str) else product_list
    return F.split(c, ",")


def item_field(item: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a ``;``-separated item, NULL when missing."""
    return F.get(F.split(item, ";"), index)


def parse_price(text: Column) -> Column:
    """Exact value of a price field when, stripped, it is a plain number below the limit."""
    t = strip_ws(text)
    value = F.when(t.rlike(PLAIN_NUMBER), t.try_cast(EXACT_TYPE))
    return F.when(F.abs(value) < F.lit(PRICE_LIMIT), value)


def item_price(item: Column) -> Column:
    """Exact price of one product item, NULL when it has none readable."""
    return parse_price(item_field(item, 3))


def revenue(product_list: Column | str) -> Column:
    """Sum of item prices, exact, rounded half-up to six decimals; 0 for NULL lists.
    Each price field is extracted, stripped and parsed once."""
    fields = F.transform(F.coalesce(items(product_list), F.array()), lambda it: strip_ws(item_field(it, 3)))
    parsed = F.transform(fields, lambda f: F.when(f.rlike(PLAIN_NUMBER), f.try_cast(EXACT_TYPE)))
    total = F.aggregate(
        parsed,
        F.lit(0).cast(EXACT_TYPE),
        lambda acc, x: F.when(F.abs(x) < F.lit(PRICE_LIMIT), acc + x).otherwise(acc).cast(EXACT_TYPE),
    )
    return total.cast(REVENUE_TYPE)
