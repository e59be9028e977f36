"""Judging URLs by rules and by a tree of path templates learned from labelled URLs.

Explicit rules come first: the longest rule for the host and path decides. Every other URL
is judged by its template. Per host, path segments that vary are replaced by wildcards,
branches below a segment whose labels look alike are merged into one wildcard branch, and
a template is blocked when the smoothed share of blocked URLs among its labels is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (host and path start, verdict)
Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, A-Z lower-cased; empty
    without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), else null. A rule such as
    ``example.net/en/`` fits its host and all subdomains where the path starts alike."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """The path's segments with numbers, long tokens and file names generalised."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    variable = lambda s: s.rlike(r"[0-9]") | (F.length(s) > 24)
    return F.transform(parts, lambda s: F.when(variable(s), F.lit("*")).otherwise(F.lower(s)))


def _sections(template: Column) -> Column:
    """A template and the sections it lies in, from the top: ``a/``, ``a/b/``, ``a/b/c``."""
    parts = F.split(template, "/")
    above = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda s, i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/")))
    return F.array_append(above, template)


def label_pages(
    pages: DataFrame, host_words: Sequence[str], text_words: Sequence[str], *, url: str = "url", html: str = "html", least_words: int = 20
) -> DataFrame:
    """url and blocked: what a page's host name and text say about it.

    A page is bad when a part of its host name is one of ``host_words`` or a word of its
    text is one of ``text_words``. It is good when neither holds and its text has at least
    ``least_words`` words. Any other page stays unjudged (null).
    """
    listed = lambda words: F.array(*map(F.lit, words)).cast("array<string>")
    text = F.regexp_replace(F.coalesce(F.col(html), F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    bad = F.arrays_overlap(F.split(host_of(F.col(url)), "[.-]"), listed(host_words)) | F.arrays_overlap(words, listed(text_words))
    return pages.select(F.col(url).alias("url"), F.when(bad, True).when(F.size(words) >= least_words, False).alias("blocked"))


def learn_templates(
    labelled: DataFrame, *, host: str = "host", path: str = "path", blocked: str = "blocked", z: float = 1.96, prior: float = 4.0
) -> DataFrame:
    """host, template and purity: the blocked share of the labels of each template and of
    each section of templates, which ends in ``/``.

    ``blocked`` is a boolean column; rows where it is null are left out. ``purity`` is
    smoothed by ``prior`` labels, half of them blocked. Branches (first segments) of a host
    whose blocked share lies within ``z`` standard errors of the host's are merged into the
    wildcard branch ``*``. Templates and sections below the first level whose share lies as
    near to that of the section above are left to it. Everything is counted before it is shuffled, so a host with a
    third of all URLs is no heavier than another.
    """
    rows = labelled.filter(F.col(blocked).isNotNull()).withColumn("segments", _segments(F.col(path)))
    counts = rows.groupBy(
        F.col(host).alias("host"), F.coalesce(F.get("segments", F.lit(0)), F.lit("")).alias("branch"), F.array_join("segments", "/").alias("template")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(blocked).cast("int")).alias("bad"))
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    branches = counts.groupBy("host", "branch").agg(F.sum("n").alias("branch_n"), F.sum("bad").alias("branch_bad")).join(hosts, "host")
    share = F.col("host_bad") / F.col("host_n")
    error = F.sqrt(share * (1 - share) / F.col("branch_n"))
    alike = F.abs(F.col("branch_bad") / F.col("branch_n") - share) <= z * error
    merged = branches.select("host", "branch", alike.alias("alike"))
    below = F.regexp_replace("template", "^[^/]*", "*")
    tree = counts.join(merged, ["host", "branch"]).select(
        "host", F.explode(_sections(F.when(F.col("alike"), below).otherwise(F.col("template")))).alias("template"), "n", "bad"
    ).groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = tree.select("host", F.col("template").alias("above"), (F.col("bad") / F.col("n")).alias("share"))
    placed = tree.withColumn("above", F.regexp_extract("template", "(?s)^(.*/)[^/]+/?$", 1)).join(above, ["host", "above"], "left")
    differs = F.abs(F.col("bad") / F.col("n") - F.col("share")) > z * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("n"))
    return placed.filter(F.col("share").isNull() | differs).select("host", "template", ((F.col("bad") + prior / 2) / (F.col("n") + prior)).alias("purity"))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, *, url: str = "url", block_from: float = 0.7
) -> DataFrame:
    """``pages`` with host, path, rule, template, purity and verdict (``allow`` or
    ``block``); columns of these names are replaced.

    ``labelled`` has url and a boolean ``blocked``, null where nothing is known; without it
    only the rules decide. Its labels should not come from the rules, which say nothing
    about the URLs left to the templates. A URL without a rule is blocked when its own
    template, or else the deepest section it lies in, reaches ``block_from``; those of the
    host's merged branch come last. One without any labels is allowed, and so is a null or
    unreadable URL.
    """
    new = {"host", "path", "rule", "template", "purity", "verdict"}
    found = pages.select(
        *[c for c in pages.columns if c.lower() not in new], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    )
    found = found.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame([], "url string, blocked boolean")
    labels = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")
    found = found.withColumn("template", F.array_join(_segments(F.col("path")), "/"))
    merged = F.regexp_replace("template", "^[^/]*", "*")
    places = F.concat(F.reverse(_sections(F.col("template"))), F.reverse(_sections(merged)))
    wanted = found.select("host", "template").distinct().select("host", F.col("template").alias("own"), F.posexplode(places).alias("at", "template"))
    purities = wanted.join(learn_templates(labels), ["host", "template"]).groupBy("host", F.col("own").alias("template")).agg(
        F.min_by("purity", "at").alias("purity")
    )
    judged = found.join(purities, ["host", "template"], "left")
    learned = F.when(F.col("purity") >= block_from, "block").otherwise("allow")
    return judged.select(
        *found.columns[:-2], F.col("_rule.rule").alias("rule"), "template", "purity", F.coalesce("_rule.verdict", learned).alias("verdict")
    )
