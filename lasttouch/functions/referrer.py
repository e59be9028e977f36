"""Referrer URL parsing as native column expressions.

A referrer is read as: optional scheme, then ``//`` and the authority up to the first
``/``, ``?`` or ``#``, then the path; the query is the text after the first ``?`` up to
``#``. The search engine domain is the lower-cased authority without its first ``www.``;
the keyword is the decoded, stripped, lower-cased value of the highest-priority search
parameter. Everything runs inside the JVM; no Python function sees a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lasttouch.functions.text import clean_field, strip_ws

# Scheme (optional), then // and the authority; group 1 is the authority.
AUTHORITY_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
# Text before the first ? (no # before it); group 1 is the query up to #.
QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
# A percent sign that does not start a two-digit hex escape; it stays literal.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"


def prepared_referrer(referrer: Column | str) -> Column:
    """Stripped referrer with every tab, CR and LF removed; NULL when blank."""
    return F.nullif(F.translate(clean_field(referrer), "\t\r\n", ""), F.lit(""))


def url_component_decode(text: Column) -> Column:
    """Form-decode text: ``+`` is a space, ``%XX`` are UTF-8 bytes (bad bytes become
    U+FFFD) and a ``%`` that starts no escape is kept as it is."""
    escaped = F.regexp_replace(text, STRAY_PERCENT, "%25")
    return F.try_url_decode(escaped)


def authority(ref: Column) -> Column:
    """The raw authority of a prepared referrer; empty when there is no ``//`` part or
    the authority is empty (neither gives a domain)."""
    return F.regexp_extract(ref, AUTHORITY_PATTERN, 1)


def brackets_ok(auth: Column) -> Column:
    """False when the authority has a ``[`` with no ``]`` after it, or a ``]`` with no
    ``[`` before it; true otherwise (also for NULL). Plain string search, no regex."""
    first_open, first_close = F.instr(auth, "["), F.instr(auth, "]")
    # Positions counted from the end: a smaller one lies later in the authority.
    last_open_back, last_close_back = F.instr(F.reverse(auth), "["), F.instr(F.reverse(auth), "]")
    open_unclosed = (last_open_back > 0) & ((last_close_back == 0) | (last_close_back > last_open_back))
    close_unopened = (first_close > 0) & ((first_open == 0) | (first_open > first_close))
    bad = F.when(auth.contains("[") | auth.contains("]"), open_unclosed | close_unopened).otherwise(F.lit(False))
    return F.coalesce(~bad, F.lit(True))


def domain_of(low: Column) -> Column:
    """A lower-cased authority with its first ``www.`` removed wherever it occurs."""
    at = F.instr(low, "www.")
    return F.when(at > 0, F.concat(F.substring(low, 1, at - 1), F.substr(low, at + 4))).otherwise(low)


def query_pairs(ref: Column, search_params: Sequence[str]) -> Column:
    """Array of (priority, raw value), in URL order, for each ``&`` piece of the query that
    has ``=`` and a non-empty raw value and whose decoded name is a listed search
    parameter. priority is the 1-based position of the name in ``search_params``."""
    return _pairs_of_query(F.regexp_extract(ref, QUERY_PATTERN, 1), search_params)


def _pairs_of_query(query: Column, search_params: Sequence[str]) -> Column:
    names = F.array(*[F.lit(n) for n in search_params])
    kept = F.filter(F.split(query, "&"), lambda p: (F.instr(p, "=") > 0) & (F.length(p) > F.instr(p, "=")))
    pairs = F.transform(
        kept,
        lambda p: F.struct(
            F.array_position(names, url_component_decode(F.substring_index(p, "=", 1))).cast("int").alias("pri"),
            p.substr(F.instr(p, "=") + 1, F.length(p)).alias("v"),
        ),
    )
    return F.filter(pairs, lambda x: x["pri"] > 0)


def keyword_choice(pairs: Column, search_params: Sequence[str]) -> Column:
    """Struct (param, keyword): among the listed names, the highest-priority one whose
    first value in URL order, decoded, stripped and lower-cased, is non-empty. Later values
    of a name are never read. Both fields NULL when no name qualifies.

    One pass over the pairs; each candidate value is decoded once."""
    names = F.array(*[F.lit(n) for n in search_params])
    cands = F.transform(
        pairs,
        lambda x: F.struct(
            x["pri"].alias("pri"),
            F.nullif(F.lower(strip_ws(url_component_decode(x["v"]))), F.lit("")).alias("kw"),
        ),
    )
    none = len(search_params) + 1
    init = F.struct(
        F.lit(none).alias("pri"),
        F.lit(None).cast("string").alias("kw"),
        F.array().cast("array<int>").alias("seen"),
    )

    def step(acc: Column, x: Column) -> Column:
        first = ~F.array_contains(acc["seen"], x["pri"])
        better = first & x["kw"].isNotNull() & (x["pri"] < acc["pri"])
        return F.struct(
            F.when(better, x["pri"]).otherwise(acc["pri"]).alias("pri"),
            F.when(better, x["kw"]).otherwise(acc["kw"]).alias("kw"),
            F.when(first, F.array_append(acc["seen"], x["pri"])).otherwise(acc["seen"]).alias("seen"),
        )

    def finish(acc: Column) -> Column:
        return F.struct(
            F.when(acc["kw"].isNotNull(), F.get(names, acc["pri"] - 1)).alias("param"),
            acc["kw"].alias("keyword"),
        )

    return F.aggregate(cands, init, step, finish)


def may_be_search(referrer: Column | str, owned_domain: str) -> Column:
    """Cheap necessary condition for a search touch: an external authority and a ``?``.
    Lets jobs drop most lines before the full keyword parse."""
    ref = prepared_referrer(referrer)
    auth = authority(ref)
    return F.coalesce(
        ref.contains("?") & (F.length(auth) > 0) & ~F.lower(auth).contains(owned_domain.lower()),
        F.lit(False),
    )


def with_referrer_parts(df: DataFrame, referrer: str, owned_domain: str, search_params: Sequence[str],
                        out: str = "_ref") -> DataFrame:
    """Adds ``out``, a struct with every derived part of the referrer:

    present: the stripped referrer is non-empty.
    domain: search engine domain, NULL without a usable authority.
    external: the authority does not contain the owned domain (NULL without a domain).
    choice: struct of the chosen search parameter and its keyword, fields NULL without one.

    Each intermediate value is its own projected column, so every regular expression
    runs once per line instead of once per use.
    """
    ref = prepared_referrer(referrer)
    staged = (
        df.withColumn("_r", ref)
        .withColumn("_auth", authority(F.col("_r")))
        .withColumn("_query", F.regexp_extract(F.col("_r"), QUERY_PATTERN, 1))
        .withColumn("_ok", brackets_ok(F.col("_auth")))
        .withColumn("_low", F.when(F.col("_ok") & (F.length("_auth") > 0), F.lower("_auth")))
    )
    choice = F.when(F.col("_ok"), keyword_choice(_pairs_of_query(F.col("_query"), search_params), search_params))
    return staged.withColumn(
        out,
        F.struct(
            F.col("_r").isNotNull().alias("present"),
            domain_of(F.col("_low")).alias("domain"),
            (~F.col("_low").contains(owned_domain.lower())).alias("external"),
            choice.alias("choice"),
        ),
    ).drop("_r", "_auth", "_query", "_ok", "_low")
