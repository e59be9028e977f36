"""Joining the identifiers that one person leaves behind: addresses, browsers and cookies
change, but some lines carry an old and a new one together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lasttouch.functions.text import clean_field
from lasttouch.session import materialize

AGENT, COOKIE = "agent", "cookie"


def line_identifiers(hits: DataFrame) -> DataFrame:
    """hit_seq, agent and cookie of every line, each a struct (id_1, id_2) or NULL: the
    stripped (ip, user_agent) pair, and the (visid_high, visid_low) pair as it stands. A pair
    with a blank half is no identifier, nor is the cookie ``0``, ``0`` of browsers without
    one."""

    def pair(a: Column, b: Column, known: Column) -> Column:
        return F.when(known, F.struct(a.alias("id_1"), b.alias("id_2")))

    ip, agent = clean_field("ip"), clean_field("user_agent")
    high, low = F.col("visid_high"), F.col("visid_low")
    has_cookie = clean_field("visid_high").isNotNull() & clean_field("visid_low").isNotNull() & ~((high == "0") & (low == "0"))
    return hits.select(
        "hit_seq", pair(ip, agent, ip.isNotNull() & agent.isNotNull()).alias(AGENT), pair(high, low, has_cookie).alias(COOKIE)
    )


def stitch_visitors(hits: DataFrame) -> DataFrame:
    """One row per identifier: kind, id_1, id_2, lines (how many carry it) and person, the
    smallest hit_seq of all identifiers that lines connect with it, directly or through
    others.

    Lines are reduced to distinct identifiers and distinct links before anything is joined,
    so a gateway costs one row for each of its cookies, not one for each of its lines.
    """
    lines = materialize(line_identifiers(hits), "line-identifiers")
    both = [F.struct(F.lit(kind).alias("kind"), f"{kind}.id_1", f"{kind}.id_2") for kind in (AGENT, COOKIE)]
    ids = lines.select("hit_seq", F.explode(F.array(*both)).alias("i")).filter("i.id_1 is not null")
    ids = ids.groupBy("i.kind", "i.id_1", "i.id_2").agg(F.count(F.lit(1)).alias("lines"), F.min("hit_seq").alias("first"))
    # A line has one identifier of each kind, so the first line and the kind name it.
    ids = materialize(ids.withColumn("node", F.col("first") * 2 + (F.col("kind") == COOKIE).cast("bigint")), "identifiers")

    links = lines.filter("agent is not null and cookie is not null").select(AGENT, COOKIE).distinct()
    for kind, node in ((AGENT, "a"), (COOKIE, "b")):
        named = ids.filter(F.col("kind") == kind).select(F.struct("id_1", "id_2").alias(kind), F.col("node").alias(node))
        links = links.join(named, kind).drop(kind)
    groups = connected_components(links)
    person = F.shiftright(F.coalesce("component", "node"), 1)
    return ids.join(groups, "node", "left").select("kind", "id_1", "id_2", "lines", person.alias("person"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected with, for every node of the
    links (a, b), given as numbers.

    Each round hangs every node on the smallest one next to it, follows these pointers to
    their ends and shrinks each tree to its end, so what is left at least halves in two
    rounds. Neighbours are reduced to their minimum in every task before the shuffle. Only
    joins that look up one value for each row meet a gateway's node, and adaptive execution
    splits those. Every round is written to the shared checkpoint folder.
    """

    def distinct(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links")

    links = distinct(links)
    found = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    while not links.isEmpty():
        ends = _ends(links)
        for side in ("a", "b"):
            links = links.join(ends.toDF(side, "end"), side).drop(side).withColumnRenamed("end", side)
        links = distinct(links)
        moved = found.join(ends.toDF("component", "end"), "component", "left").select("node", F.coalesce("end", "component").alias("component"))
        new = ends.toDF("node", "component").join(found.select("node"), "node", "left_anti")
        found = materialize(moved.unionByName(new), "components")
    return found


def _ends(links: DataFrame) -> DataFrame:
    """node and the end of the chain that leads from it to ever smaller neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("end")), "chains")
    while True:
        ahead = state.toDF("end", "next")
        state = materialize(state.join(ahead, "end").select("node", F.col("next").alias("end"), (F.col("next") < F.col("end")).alias("moved")), "chains")
        if state.filter("moved").isEmpty():
            return state.select("node", "end")
        state = state.drop("moved")
