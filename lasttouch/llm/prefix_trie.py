"""The trie of conversation prefixes: which openings conversations share, and how many
tokens a trainer or server saves that handles each shared opening once.

A node is a distinct sequence of first turns. Nodes are named by (owner, depth), the
smallest conversation that starts with the sequence and its number of turns. The nodes with
one owner lie below each other, so the trie falls into one downward path for each distinct
conversation.

Sums over subtrees come from the Euler tour, which enters and leaves every node once,
siblings in the order of their owners. The tour enters all nodes of a path in a row, and
leaves them in a few rows that end wherever a branch follows. These stretches are the
elements of a linked list; its ranks give every arc's place in the tour, and a subtree's sum
is the difference of the running totals where the tour leaves and enters it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.list_rank import distance_to_end
from lasttouch.operators.scan import in_slices, running
from lasttouch.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_HALF = (1 << 32) - 1
_NODE = ["owner", "depth"]


@dataclass(frozen=True)
class PrefixTrie:
    """nodes: owner, depth, parent_owner (null for the root), n_convs (conversations that
    start with the node), n_children, n_leaves (nodes without children in its subtree) and
    saved_tokens (words in its subtree that repeat an earlier conversation's).
    ends: conversation and the node (owner, depth) that holds all of its turns."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
) -> PrefixTrie:
    """The trie over ``turns``, one row for each turn. ``conversations`` names further
    conversations, which have no turns and belong to the root alone.

    Turns come in the order of ``order``, null first; turns with the same value follow a
    fixed order of their contents. A null role or text is read as empty. Rows without a
    conversation are left out, repeated rows are turns of their own, and other columns are
    ignored. Without conversations there are no nodes, not even a root.

    A prefix is known by the sum of 128-bit hashes of its turns and their places, a running
    total, so a conversation of any length spreads over many tasks.
    """
    said = [F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))]
    known = turns.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(order).alias("at"), F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2"),
        F.regexp_count(said[1], F.lit(WORD)).cast("bigint").alias("words"),
    )
    prefixes = materialize(_prefixes(known), "prefixes")
    ids = prefixes.filter("depth = 1").select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select(conversation).filter(F.col(conversation).isNotNull())).distinct()
    total = ids.agg(F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")

    nodes = materialize(_nodes(prefixes, total), "nodes")
    last = prefixes.groupBy("conv").agg(F.max_by("key", "depth").alias("key"), F.max("depth").alias("depth"))
    ends = last.join(nodes.select("owner", "depth", "key"), ["depth", "key"]).select("conv", "owner", "depth")
    turnless = ids.join(last, "conv", "left_anti").crossJoin(F.broadcast(total.select("owner"))).withColumn("depth", F.lit(0).cast("bigint"))
    toured = _subtree_sums(materialize(_with_siblings(nodes), "siblings"))
    return PrefixTrie(toured, ends.unionByName(turnless).withColumnRenamed("conv", conversation))


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv, depth, key (of the first ``depth`` turns), parent (key without the last of
    them), words (of that last turn)."""
    numbered = running(in_slices(turns, ["conv"], [F.col("at").asc_nulls_first(), "h1", "h2"], "turns"), ["conv"], sums={"depth": F.lit(1)})
    hashes = [F.xxhash64(F.lit(i), "h1", "h2", "depth") for i in (1, 2)]
    parts = {f"p{i}": part for i, h in enumerate(hashes) for part in [h.bitwiseAND(_HALF)]}
    parts |= {f"q{i}": F.shiftrightunsigned(h, 32) for i, h in enumerate(hashes)}
    summed = running(numbered, ["conv"], sums=parts)

    def key(value: dict[str, Column]) -> Column:
        joined = [F.shiftleft(value[f"q{i}"].bitwiseAND(_HALF), 32).bitwiseOR(value[f"p{i}"].bitwiseAND(_HALF)) for i in (0, 1)]
        return F.struct(joined[0].alias("a"), joined[1].alias("b"))

    return summed.select(
        "conv", F.col("depth").cast("bigint").alias("depth"), key({n: F.col(n) for n in parts}).alias("key"),
        key({n: F.col(n) - part for n, part in parts.items()}).alias("parent"), "words",
    )


def _nodes(prefixes: DataFrame, total: DataFrame) -> DataFrame:
    """owner, depth, key, parent_owner, n_convs, saved: every distinct prefix and the root."""
    found = prefixes.groupBy("depth", "key").agg(
        F.min("conv").alias("owner"), F.max("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")
    )
    found = materialize(found.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("words"), "distinct-prefixes")
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent"), F.col("owner").alias("parent_owner"))
    columns = ["owner", "depth", "key", "parent_owner", "n_convs", "saved"]
    deeper = found.filter("depth > 1").join(above, ["depth", "parent"]).select(columns)
    top = F.broadcast(total.select(F.col("owner").alias("parent_owner")))  # one row
    first = found.filter("depth = 1").crossJoin(top).select(columns)
    zero = F.lit(0).cast("bigint")
    root = total.select(
        "owner", zero.alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("key"),
        F.lit(None).cast(found.schema["owner"].dataType).alias("parent_owner"), "n_convs", zero.alias("saved"),
    )
    return deeper.unionByName(first).unionByName(root)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds next (owner of the next sibling), n_children and first_child (its owner)."""
    family = ["parent_owner", "depth"]
    sliced = in_slices(nodes.drop("key"), family, ["owner"], "families")
    placed = running(sliced, family, last={"next": F.col("owner")}, backward=True, inclusive=False).drop("_slice", "_row")
    children = nodes.filter("parent_owner is not null").groupBy(F.col("parent_owner").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("owner").alias("first_child")
    )
    return placed.join(children, _NODE, "left").fillna(0, ["n_children"])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Adds n_leaves and saved_tokens by an Euler tour."""
    # The tour goes on from leaving a node to leaving the one above it on the path, except
    # where a sibling comes next; ``top`` is the depth of the last node left in a row.
    turns_off = F.col("next").isNotNull() | ~F.col("owner").eqNullSafe(F.col("parent_owner"))
    paths = running(in_slices(nodes, ["owner"], ["depth"], "paths"), ["owner"], last={"top": F.when(turns_off, F.col("depth"))})
    paths = materialize(paths.drop("_slice", "_row"), "tops")

    def element(owner: str, top: Column) -> Column:
        return F.struct(F.col(owner).alias("owner"), top.cast("bigint").alias("top"))

    down = F.lit(-1)  # the stretch that enters a path's nodes
    lowest = F.max(F.struct("depth", "first_child", "top")).alias("low")
    entering = paths.groupBy("owner").agg(F.count(F.lit(1)).alias("size"), F.min("depth").alias("from"), lowest)
    into = F.when(F.col("low.first_child").isNull(), element("owner", F.col("low.top"))).otherwise(element("low.first_child", down))
    entering = entering.select(element("owner", down).alias("id"), into.alias("next"), "size", "from")

    leaving = paths.groupBy("owner", "top").agg(F.count(F.lit(1)).alias("size"), F.max("depth").alias("from"))
    last = paths.filter("depth = top").select("owner", "top", "next", "parent_owner")
    above = paths.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("top"), F.col("top").alias("above"))
    sideways = last.filter("next is not null").select("owner", "top", element("next", down).alias("next"))
    upwards = last.filter("next is null").join(above, ["parent_owner", "top"], "left").select(
        "owner", "top", F.when(F.col("parent_owner").isNotNull(), element("parent_owner", F.col("above"))).alias("next")
    )
    leaving = leaving.join(sideways.unionByName(upwards), ["owner", "top"]).select(
        element("owner", F.col("top")).alias("id"), "next", "size", "from"
    )
    stretches = materialize(entering.unionByName(leaving), "stretches")
    starts = distance_to_end(stretches).join(stretches.select("id", "from"), "id").select("id.owner", "id.top", "from", "after")
    starts = materialize(starts, "starts")

    # Places count from the end of the tour, so that they need no total.
    entered = paths.join(starts.filter("top = -1").drop("top"), "owner").select(
        *_NODE, (F.col("depth") - F.col("from") - F.col("after")).alias("place"), (F.col("n_children") == 0).cast("bigint").alias("leaf"), "saved"
    )
    left = paths.join(starts, ["owner", "top"]).select(
        *_NODE, (F.col("from") - F.col("depth") - F.col("after")).alias("place"), F.lit(0).cast("bigint").alias("leaf"), F.lit(0).cast("bigint").alias("saved")
    )
    tour = running(in_slices(entered.unionByName(left), [], ["place"], "tour"), [], sums={"leaves": F.col("leaf"), "tokens": F.col("saved")})
    within = [(F.max(s) - F.min(s) + F.max(own)).alias(name) for s, own, name in (("leaves", "leaf", "n_leaves"), ("tokens", "saved", "saved_tokens"))]
    return nodes.select(*_NODE, "parent_owner", "n_convs", "n_children").join(tour.groupBy(*_NODE).agg(*within), _NODE)
