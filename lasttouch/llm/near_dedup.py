"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its runs of five words. Its signature holds the smallest values of
many hash functions over that set. Every tree of the forest sorts the documents by the
signature, starting at another value. Documents that share the first few values of a tree
lie in one region of it.

Documents with equal sets are one node. Each node is first compared with the neighbours it
has the longest common prefixes with, however deep these lie. Regions that still hold several
components are searched at a lesser depth: first their members are compared with one leader,
then, in blocks, with all members of other components. So dense regions are settled deep in
the trees, and only the others are searched down to the least depth. Signatures only rule
pairs out; links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.columns import BatchFunction, add_columns
from lasttouch.llm.components import components
from lasttouch.llm.words import FOLDED_WORDS, hash_words, mix
from lasttouch.session import materialize

SHINGLE_WORDS = 5
# Two documents of similarity 0.75 share no region, the first LEAST_DEPTH values of a tree,
# with probability 5e-6.
TREES, LEAST_DEPTH = 32, 4
_HASHES = TREES * LEAST_DEPTH
_BLOCK = 128  # members of a region compared with as many others at once
_MULTIPLIERS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_MASKS = mix(np.arange(1001, _HASHES + 1001, dtype=np.uint64)).astype(np.uint32)
_SIGNATURE = "n_shingles bigint, set_a bigint, set_b bigint, regions array<bigint>, sketch binary"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's index and the sorted distinct hashes of its runs of five words; of all
    its words where it has fewer; none without words."""
    for words in hash_words(texts, FOLDED_WORDS):
        at, runs = words.windows(SHINGLE_WORDS)
        cuts = np.searchsorted(at, words.bounds)
        for i, row in enumerate(words.rows.tolist()):
            own = runs[cuts[i] : cuts[i + 1]]
            a, b = words.bounds[i : i + 2]
            if not len(own) and b > a:
                own = mix(words.hashes[a:b] * np.arange(1, 2 * (b - a), 2, dtype=np.uint64)).sum(keepdims=True)
            yield row, np.unique(own)


def _signatures(position: int) -> BatchFunction:
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        n = len(batch)
        sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
        least = np.zeros((n, _HASHES), np.uint32)
        for row, own in shingle_sets(batch.column(position)):
            if len(own):
                sizes[row] = len(own)
                spread = mix(own)
                sums[:, row] = spread.sum(), np.bitwise_xor.reduce(spread)
                values = (own >> np.uint64(32)).astype(np.uint32)
                for i in range(0, len(values), 4096):
                    block = ((values[i : i + 4096, None] ^ _MASKS) * _MULTIPLIERS).min(axis=0)
                    least[row] = block if i == 0 else np.minimum(least[row], block)
        leading = least.reshape(n, TREES, LEAST_DEPTH).astype(np.uint64)
        regions = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), (n, TREES))
        for level in range(LEAST_DEPTH):
            regions = mix(regions + leading[:, :, level])
        lists = pa.ListArray.from_arrays(np.arange(0, n * TREES + 1, TREES, dtype=np.int32), regions.astype(np.int64).ravel())
        sketches = pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary())
        return [pa.array(sizes), *map(pa.array, sums.astype(np.int64)), lists, sketches]

    return run


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """For every row: ``key``, n_shingles (size of its set), component_id (smallest key
    linked with it, directly or through others, itself included) and kept (it is that one).

    Documents are linked when their sets share at least ``percent`` % of their union. A
    null or empty text has no set and is linked with nothing. Rows that share a key are
    separate documents with one name. A row with a null key takes part in no link.
    """
    table = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = materialize(add_columns(table, _SIGNATURE, lambda: _signatures(1)).drop("text"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    groups = materialize(signed.filter("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("id")), "sets")
    nodes = signed.join(groups, [*same, "id"], "left_semi").dropDuplicates(["id"]).drop("set_a", "set_b")

    orders = materialize(_sorted_orders(nodes), "orders")
    met = orders.select("id").distinct()
    texts = table.join(met, "id", "left_semi").dropDuplicates(["id"])
    near = materialize(nodes.join(met, "id", "left_semi").join(texts, "id"), "near-documents")
    links = materialize(_confirmed(_nearest(orders), near, percent), "links")
    mixed = _mixed(orders, components(links, "id", "lead"))
    links = materialize(links.unionByName(_confirmed(_leaders(mixed), near, percent)), "links")
    mixed = _mixed(mixed, components(links, "id", "lead"))
    found = components(links.unionByName(_completed(mixed, near, percent)), "id", "lead")
    named = groups.join(found, groups["id"] == found["node"], "left").select(*same, F.coalesce("component", "id").alias("component"))
    joined = signed.select("id", *same).join(named, same, "left")
    component = F.when(F.col("id").isNull(), F.col("id")).otherwise(F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def _sorted_orders(nodes: DataFrame) -> DataFrame:
    """region, id, before, depth: every tree's documents sorted by signature, as far as they
    share a region. ``before`` is the document just before in that order and ``depth`` the
    number of leading values the two share; both are null at the start of a region.

    The order is cut into ranges of rows, so a region of any size is spread over tasks. The
    first document of a range has no neighbour in that one tree.
    """
    kind = nodes.schema["id"].dataType.simpleString()

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = (LEAST_DEPTH * np.arange(1, TREES + 1)[:, None] + np.arange(8)) % _HASHES
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, _HASHES)
            deeper = np.ascontiguousarray(sketch[:, at]).view(">i8").astype(np.int64).ravel()
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), TREES)))
            yield pa.RecordBatch.from_arrays([batch.column(1).flatten(), pa.array(deeper), ids], names=["region", "deeper", "id"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0  # the last rows so far: one waits for its successor, one before it is done
        for batch in chain(batches, [None]):
            rows = [b for b in (held, batch) if b is not None]
            if not rows:
                return
            rows = pa.concat_batches(rows)
            region, deeper = (rows.column(c).to_numpy() for c in (0, 1))
            follows = np.r_[False, region[1:] == region[:-1]]
            end = len(rows) - (batch is not None)
            # Regions at the edges of a range may go on in the next one.
            shared = follows | np.r_[follows[1:], True]
            shared[0] |= not done
            at = done + np.flatnonzero(shared[done:end])
            unlike = (deeper[at] ^ deeper[at - 1]).view(np.uint64)
            depth = LEAST_DEPTH + sum((unlike < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
            before = pa.array(at - 1, mask=~follows[at])
            ids = rows.column(2)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(at)), ids.take(pa.array(at)), ids.take(before), pa.array(depth, mask=~follows[at])],
                names=["region", "id", "before", "depth"],
            )
            held = rows.slice(max(end - 1, 0))
            done = min(end, 1)

    rows = nodes.select("id", "regions", "sketch").mapInArrow(labels, f"region bigint, deeper bigint, id {kind}")
    order = ["region", "deeper", "id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, f"region bigint, id {kind}, before {kind}, depth bigint")


def _nearest(orders: DataFrame) -> DataFrame:
    """For every document the two neighbours it shares most leading values with, over all
    trees."""
    met = orders.filter("before is not null").groupBy("id", "before").agg(F.sum("depth").alias("depth"))
    best = met.groupBy("id").agg(F.collect_list(F.struct("depth", F.col("before").alias("lead"))).alias("met"))
    return best.select("id", F.explode(F.slice(F.sort_array("met", asc=False), 1, 2)).alias("best")).select("id", "best.lead")


def _mixed(orders: DataFrame, parts: DataFrame) -> DataFrame:
    """region, id, part, main, lead, k, strays: members of the regions that hold several
    components. ``main`` is the largest component there, ``lead`` its smallest member, k the
    number of members and ``strays`` that of the members outside the main component."""
    placed = materialize(_placed(orders.select("region", "id"), parts), "placed-regions")
    held = placed.groupBy("region", "part").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lead"))
    largest = F.max(F.struct("n", "part", "lead")).alias("top")
    held = held.groupBy("region").agg(largest, F.sum("n").alias("k"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    return materialize(placed.join(held.select("region", F.col("top.part").alias("main"), "top.lead", "k", (F.col("k") - F.col("top.n")).alias("strays")), "region"), "mixed-regions")


def _leaders(mixed: DataFrame) -> DataFrame:
    """For every document outside a region's main component the leader it meets most often."""
    met = mixed.filter("part != main").groupBy("id", "lead").agg(F.count(F.lit(1)).alias("n"))
    return met.groupBy("id").agg(F.max_by("lead", F.struct("n", "lead")).alias("lead"))


def _placed(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` with the component of ``id``, which is itself where it has no link."""
    return rows.join(parts.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")


def _completed(mixed: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Links (id, lead) that join the components of every region.

    A region's members are dealt to blocks of bounded size, and every block of members
    outside the main component meets every block of the region. Signatures first tell which
    members of two blocks may be linked, each pair in the first tree that it shares. Only
    their texts are then brought together, and a task returns no more links than it needs to
    join the components it holds.
    """
    members = mixed.join(near.drop("text"), "id").withColumn("tree", F.array_position("regions", F.col("region")).cast("int") - 1)
    dealt_to = lambda rows: F.pmod(F.xxhash64("id"), F.ceil(rows / _BLOCK))
    strays = members.filter("part != main").withColumn("few", dealt_to(F.col("strays")))
    members = members.withColumn("other", dealt_to(F.col("k")))
    meetings = strays.select("region", "few").distinct().join(members.select("region", "other").distinct(), "region")
    columns = ["region", "few", "other", "id", "part", "n_shingles", "sketch", "tree"]
    one = strays.join(meetings, ["region", "few"])
    other = members.join(meetings, ["region", "other"])
    dealt = one.select(*columns, F.lit(True).alias("outside")).unionByName(other.select(*columns, F.lit(False).alias("outside")))
    kind = near.schema["id"].dataType.simpleString()

    def likely(rows: pa.Table) -> pa.Table:
        pairs = _likely_pairs(rows, percent)
        return rows.drop_columns(["tree"]).take(pa.array(np.unique(np.concatenate([x for pair in pairs for x in pair] or [np.zeros(0, np.int64)]))))

    def link(rows: pa.Table) -> pa.Table:
        sets = dict(shingle_sets(rows["text"].combine_chunks()))
        joined = np.unique(rows["part"].to_numpy(), return_inverse=True)[1]
        found = []
        for one, others in _likely_pairs(rows, percent):
            for other in others:
                if joined[one[0]] != joined[other] and _similar(sets[one[0]], sets[other], percent):
                    joined[joined == joined[other]] = joined[one[0]]
                    found.append((one[0], other))
        ids = rows["id"].combine_chunks()
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"id": ids.take(pa.array(ends[:, 0])), "lead": ids.take(pa.array(ends[:, 1]))})

    key = ["region", "few", "other"]
    schema = f"region bigint, few bigint, other bigint, id {kind}, part {kind}, n_shingles bigint, sketch binary, outside boolean"
    chosen = materialize(dealt.groupBy(*key).applyInArrow(likely, schema), "likely-members")
    return chosen.join(near.select("id", "text"), "id").groupBy(*key).applyInArrow(link, f"id {kind}, lead {kind}")


def _likely_pairs(rows: pa.Table, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For members outside the main component, as an array of one row number, the rows of
    other components whose signatures do not rule a link out. With a column ``tree``, pairs
    that share a region of an earlier tree are left to that."""
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, _HASHES)
    part, n, outside = (rows[c].to_numpy() for c in ("part", "n_shingles", "outside"))
    earlier = LEAST_DEPTH * rows["tree"][0].as_py() if "tree" in rows.column_names else 0
    others, found = np.flatnonzero(~outside), []
    for row in np.flatnonzero(outside):
        sizes = 100 * np.minimum(n[row], n[others]) >= percent * np.maximum(n[row], n[others])
        at = others[(part[row] != part[others]) & sizes]
        alike = sketch[at] == sketch[row]
        good = alike.sum(axis=1) >= _least_agreements(percent)
        at, alike = at[good], alike[good]
        if earlier:
            at = at[~alike[:, :earlier].reshape(len(at), earlier // LEAST_DEPTH, LEAST_DEPTH).all(axis=2).any(axis=1)]
        if len(at):
            found.append((np.array([row]), at))
    return found


def _least_agreements(percent: int) -> float:
    """Of all signature values, how many agree at least in two sets of ``percent`` %
    similarity: six standard deviations below the mean, which rules out far fewer linked
    pairs than the trees miss."""
    p = percent / 100
    return _HASHES * p - 6 * (_HASHES * p * (1 - p)) ** 0.5


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` % of their union."""
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return 100 * shared >= percent * (len(merged) - shared)


def _confirmed(pairs: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, lead) whose full sets are similar."""
    one = near.select("id", F.col("text").alias("one"))
    other = near.select(F.col("id").alias("lead"), F.col("text").alias("other"))

    def similar(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.zeros(len(batch), bool)
        sets = (shingle_sets(batch.column(batch.schema.get_field_index(c))) for c in ("one", "other"))
        for (row, a), (_, b) in zip(*sets):
            found[row] = _similar(a, b, percent)
        return [pa.array(found)]

    both = pairs.join(one, "id").join(other, "lead")
    return add_columns(both, "similar boolean", lambda: similar).filter("similar").select("id", "lead")
