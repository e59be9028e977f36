"""How many purchases would be lost without each search engine, from the order in which
visitors use them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.config import DEFAULT_CONFIG, AttributionConfig
from lasttouch.operators.attribution import VISITOR
from lasttouch.operators.hits import attribution_lines, line_order
from lasttouch.operators.scan import in_slices, running
from lasttouch.session import materialize

START = BOUGHT = ""  # no domain is empty
SMALLEST_EFFECT = 1e-9


def engine_removal_effect(hits: DataFrame, cfg: AttributionConfig = DEFAULT_CONFIG, max_steps: int = 5_000_000) -> DataFrame:
    """Per search domain: touches, removal_effect, share and revenue.

    A path is the visitor's searches since the purchase before, in line order; it ends bought
    or, after the last purchase, lost. The steps of all paths make a Markov chain. A domain's
    effect is the part of the chance to buy that goes when every arrival there is lost, and
    all credited revenue is shared in proportion. Without purchases after a search there are
    no rows.

    Steps are counted from one running value along each visitor's lines, so paths are never
    collected. The counts have one row for each pair of domains that follow each other; they
    go to every task, which solves the chain without some of the domains. More than
    ``max_steps`` such pairs raise an error.
    """
    lines = attribution_lines(hits, cfg).withColumn("domain", F.col("touch.search_domain")).filter("domain is not null or revenue is not null")
    sliced = in_slices(lines.select(*VISITOR, line_order(lines).alias("order"), "domain", "revenue"), VISITOR, ["order"], "path-lines")
    bought, found = F.col("revenue").isNotNull(), F.col("domain").isNotNull()
    before = running(
        sliced, VISITOR, sums={"touches": found.cast("int")}, last={"state": F.when(bought, START).otherwise(F.col("domain"))}, inclusive=False
    )
    before = materialize(before.select("domain", "revenue", "touches", F.coalesce("state", F.lit(START)).alias("state")), "path-steps")
    origin = F.coalesce("domain", "state")
    step = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    both = F.array(F.when(found, step(F.col("state"), F.col("domain"))), F.when(bought & (origin != START), step(origin, F.lit(BOUGHT))))
    steps = before.select(F.explode(F.array_compact(both)).alias("s")).groupBy("s.a", "s.b").agg(F.count(F.lit(1)).alias("n"))

    known = steps.limit(max_steps + 1).toPandas()
    if len(known) > max_steps:
        raise ValueError(f"more than {max_steps} pairs of search domains follow each other")
    chain = Chain(known)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(chance=chain.chance_to_buy(batch["search_domain"]))

    domains = before.filter(found).groupBy(F.col("domain").alias("search_domain")).agg(F.count(F.lit(1)).alias("touches"))
    solved = domains.mapInPandas(solve, "search_domain string, touches bigint, chance double")
    whole = float(chain.chance_to_buy(pd.Series([START]))[0])
    if not whole:
        solved, whole = solved.limit(0), 1.0
    effect = 1 - F.col("chance") / whole
    solved = materialize(solved.withColumn("removal_effect", F.when(effect >= SMALLEST_EFFECT, effect).otherwise(0.0)), "effects")
    credited = before.filter(F.col("touches") + found.cast("int") > 0).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("credited"))
    totals = solved.agg(F.sum("removal_effect").alias("total")).crossJoin(credited)  # one row
    share = F.col("removal_effect") / F.col("total")
    return solved.crossJoin(F.broadcast(totals)).select(
        "search_domain", "touches", "removal_effect", share.alias("share"), (share * F.col("credited")).alias("revenue")
    )


class Chain:
    """An absorbing Markov chain of search domains, from counted steps (a, b, n)."""

    def __init__(self, steps: pd.DataFrame) -> None:
        self.names = pd.Index(sorted(set(steps["a"]) | set(steps["b"]) | {START}))
        self.start = self.names.get_loc(START)
        a, b, n = self.names.get_indexer(steps["a"]), self.names.get_indexer(steps["b"]), steps["n"].to_numpy(float)
        size = len(self.names)
        begun = a == self.start
        # Every arrival leaves again, by a counted step or lost; paths leave the start.
        leaving = np.bincount(b[b != self.start], n[b != self.start], size)
        leaving[self.start] = n[begun].sum()
        p = n / leaving[a] if len(n) else n
        buys, stays = b == self.start, a == b
        self.buys = np.bincount(a[buys & ~begun], p[buys & ~begun], size).astype(float)
        self.stays = 1 - np.bincount(a[stays & ~begun], p[stays & ~begun], size)
        moves = ~buys & ~stays
        order = np.argsort(a[moves], kind="stable")
        self.a, self.b, self.p = (v[moves][order] for v in (a, b, p))

    def chance_to_buy(self, removed: pd.Series, at_once: int = 64) -> np.ndarray:
        """The chance that a path ends bought when arrivals at one domain are lost, for each
        of ``removed``. START removes none."""
        found = np.zeros(len(removed))
        gone = self.names.get_indexer(removed)
        rows = np.flatnonzero(np.r_[True, self.a[1:] != self.a[:-1]]) if len(self.a) else np.zeros(0, int)
        for i in range(0, len(gone), at_once):
            some = gone[i : i + at_once]
            columns = np.arange(len(some))[some != self.start]
            chance, change = np.zeros((len(self.names), len(some))), 1.0
            while change > 1e-15:
                new = np.repeat(self.buys[:, None], len(some), axis=1)
                if len(rows):
                    new[self.a[rows]] += np.add.reduceat(self.p[:, None] * chance[self.b], rows)
                new /= self.stays[:, None]
                new[some[columns], columns] = 0
                change = np.abs(new - chance).max()
                chance = new
            found[i : i + at_once] = chance[self.start]
        return found
