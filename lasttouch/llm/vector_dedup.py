"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are laid out in the order of the grid cells they fall into along the
leading principal directions; cells are as wide as the distance that two similar unit
vectors can have at most. Intervals of that order are joined recursively: a pair of
intervals whose bounding boxes are further apart than that is skipped with all it holds,
any other is split, down to blocks whose vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.components import components
from lasttouch.llm.places import starts
from lasttouch.session import materialize

BLOCK = 256
_FANOUT_BITS = 3  # an interval holds up to eight of the next lower level
_GRID = 4  # directions that order the cells
_BOX = 16  # directions that bound an interval


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision; scaled first, so that very large or
    small components neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _projected(column: pa.Array, directions: np.ndarray) -> np.ndarray:
    """The vectors, scaled to length one, along the directions. Vectors shorter or longer
    than the directions use the components that both have, which never moves two vectors of
    one length further apart."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    at = np.zeros((len(column), directions.shape[1]))
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        at[same] = _unit(_matrix(column.take(pa.array(same))))[:, : len(directions)] @ directions[:size]
    return at


def _directions(nodes: DataFrame, sample: int) -> np.ndarray:
    """Principal directions of up to ``sample`` vectors, those of the commonest length. Any
    directions give right results; these let the most intervals be skipped."""
    rows = nodes.orderBy(F.xxhash64("vector"), "id").limit(sample).select("vector").toArrow()
    if not rows.num_rows:
        return np.zeros((0, 0))
    vectors = rows["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    kinds, counts = np.unique(sizes, return_counts=True)
    unit = _unit(_matrix(vectors.take(pa.array(np.flatnonzero(sizes == kinds[counts.argmax()])))))
    return np.linalg.eigh(np.cov(unit, rowvar=False, bias=True).reshape(unit.shape[1], -1))[1][:, ::-1][:, :_BOX]


def near_vectors(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98, sample: int = 10_000
) -> DataFrame:
    """For every row: ``key``, n_links (other vectors linked with it directly),
    component_id (smallest key linked with it, directly or through others, itself
    included) and kept (it is that one).

    Vectors of equal non-null label and equal length are linked when their cosine is at
    least ``cosine``. A vector that is null, empty or zero, or holds a null or non-finite
    component, is linked with nothing, and so is a row with a null key. Equal vectors are
    compared with the others once and counted each.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    # Lengths are told apart by the group, so a block holds vectors of one length.
    group = F.xxhash64("label", F.size("vector")).alias("group")
    nodes = materialize(
        valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("*", group), "vectors"
    )
    directions = _directions(nodes, sample)
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    blocks = _blocks(nodes, directions, reach)
    close = _close_blocks(blocks, reach)
    counted, links = _compare(blocks, close, cosine)

    found = components(links, "a", "b")
    totals = counted.groupBy("id").agg(F.sum("n").alias("n"))
    per_node = (
        nodes.select("label", "vector", "id", "copies").join(totals, "id", "left").join(found, nodes["id"] == found["node"], "left")
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    joined = rows.join(per_node, ["label", "vector"], "left")
    known = F.col("id").isNotNull()
    component = F.when(known, F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias(key), F.when(known, F.coalesce("links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def _blocks(nodes: DataFrame, directions: np.ndarray, reach: float) -> DataFrame:
    """The vectors in grid order, BLOCK to a row, numbered, with their bounding boxes."""
    width = directions.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _projected(batch.column(3), directions) if width and len(batch) else np.zeros((len(batch), 0))
            cells = np.floor(at[:, :_GRID] / reach).astype(np.int32)
            column = lambda x, t: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(t)) if x.shape[1] else pa.array([[]] * len(x), pa.list_(t))
            yield pa.RecordBatch.from_arrays([*batch.columns, column(cells, pa.int32()), column(at, pa.float64())], names=["group", "id", "copies", "vector", "cells", "at"])

    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema.fields}
    base = f"group bigint, id {kinds['id']}, copies bigint, vector {kinds['vector']}"
    placed = nodes.select("group", "id", "copies", "vector").mapInArrow(place, base + ", cells array<int>, at array<double>")
    ordered = placed.repartitionByRange("group", "cells", "id").sortWithinPartitions("group", "cells", "id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece = TaskContext.get().partitionId(), 0
        for batch in batches:
            groups = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
            for a, b in ((i, min(i + BLOCK, end)) for start, end in zip(cuts, cuts[1:]) for i in range(start, end, BLOCK)):
                own = batch.slice(a, b - a)
                at = _matrix(own.column(5)) if width else np.zeros((b - a, 0))
                lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), own.column(i)) for i in (1, 2, 3)]
                boxes = [pa.array([x.tolist()], pa.list_(pa.float64())) for x in (at.min(axis=0), at.max(axis=0))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([piece], pa.int32()), pa.array([1], pa.int64()), own.column(0).slice(0, 1), *lists, *boxes],
                    names=["part", "piece", "one", "group", "ids", "copies", "vectors", "low", "high"],
                )
                piece += 1

    schema = f"part int, piece int, one bigint, group bigint, ids array<{kinds['id']}>, copies array<bigint>, vectors array<{kinds['vector']}>, low array<double>, high array<double>"
    packed = materialize(ordered.mapInArrow(pack, schema), "vector-blocks")
    return packed.join(starts(packed, "piece", "one"), ["part", "piece"]).withColumnRenamed("start", "block").drop("part", "piece", "one")


def _close_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """a, b: the pairs of blocks (a <= b) of one group that may hold similar vectors."""
    boxes = materialize(blocks.select("group", "block", "low", "high"), "boxes")
    last = boxes.agg(F.max("block")).first()[0] or 0
    level = 0
    while last >> (_FANOUT_BITS * level):
        level += 1

    def intervals(level: int) -> DataFrame:
        width = len(boxes.select("low").first()[0]) if last or boxes.take(1) else 0
        bounds = [F.array(*[f(F.col(side)[i]) for i in range(width)]).alias(side) for side, f in (("low", F.min), ("high", F.max))]
        return boxes.groupBy("group", F.shiftright("block", _FANOUT_BITS * level).alias("at")).agg(*bounds) if width else boxes.select(
            "group", F.shiftright("block", _FANOUT_BITS * level).alias("at"), "low", "high"
        ).distinct()

    top = intervals(level)
    pairs = top.select("group", F.col("at").alias("a"), F.col("at").alias("b"))
    gap = lambda low, high, low2, high2: F.greatest(low - high2, low2 - high, F.lit(0.0))
    for lower in range(level - 1, -1, -1):
        own = intervals(lower).withColumn("up", F.shiftright("at", _FANOUT_BITS))
        one = own.select("group", F.col("up").alias("a"), F.col("at").alias("a2"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
        two = own.select("group", F.col("up").alias("b"), F.col("at").alias("b2"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        gaps = F.zip_with(
            F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))
        )
        near = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x) <= reach * reach
        pairs = pairs.join(one, ["group", "a"]).join(two, ["group", "b"]).filter((F.col("a2") <= F.col("b2")) & near).select(
            "group", F.col("a2").alias("a"), F.col("b2").alias("b")
        )
        pairs = materialize(pairs, "block-pairs")
    return pairs.select("a", "b")


def _compare(blocks: DataFrame, pairs: DataFrame, cosine: float) -> tuple[DataFrame, DataFrame]:
    """How many vectors each one is linked with (id, n: partial counts), and links (a, b)
    that connect all that are linked. A pair of blocks gives at most one link for each of
    its vectors, however many are similar."""
    own = blocks.select("block", "ids", "copies", "vectors")
    both = pairs.join(own.withColumnsRenamed({"block": "a", "ids": "ids_a", "copies": "copies_a", "vectors": "vectors_a"}), "a").join(
        own.withColumnsRenamed({"block": "b", "ids": "ids_b", "copies": "copies_b", "vectors": "vectors_b"}), "b"
    ).select("a", "b", "ids_a", "copies_a", "vectors_a", "ids_b", "copies_b", "vectors_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                same = batch.column(0)[i].as_py() == batch.column(1)[i].as_py()
                ids_a, copies_a, x, ids_b, copies_b, y = (batch.column(c)[i].values for c in range(2, 8))
                similar = _unit(_matrix(x)) @ _unit(_matrix(y)).T >= cosine
                if same:
                    np.fill_diagonal(similar, False)
                n_a, n_b = similar @ copies_b.to_numpy(), similar.T @ copies_a.to_numpy()
                rows, columns = np.flatnonzero(n_a), np.flatnonzero(n_b)
                first = similar[rows].argmax(axis=1)  # one partner for each, then what joins the groups
                links = {(int(r), int(c)) for r, c in zip(rows, first)} | {(int(similar[:, c].argmax()), int(c)) for c in columns}
                links |= _bridges(similar, links)
                ends = np.array(sorted(links), np.int64).reshape(-1, 2)
                names = [ids_a.take(pa.array(rows)), ids_a.take(pa.array(ends[:, 0]))]
                others = [ids_b.take(pa.array(columns)), ids_b.take(pa.array(ends[:, 1]))]
                if same:
                    names, counts = [names[0], names[1]], n_a[rows]
                    left, right = pa.concat_arrays(names), pa.concat_arrays([pa.nulls(len(rows), ids_b.type), others[1]])
                else:
                    counts = np.concatenate([n_a[rows], n_b[columns]])
                    left = pa.concat_arrays([names[0], others[0], names[1]])
                    right = pa.concat_arrays([pa.nulls(len(counts), ids_b.type), others[1]])
                yield pa.RecordBatch.from_arrays([left, right, pa.array(np.concatenate([counts, np.zeros(len(ends), np.int64)]))], names=["a", "b", "n"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    found = materialize(both.mapInArrow(compare, f"a {kind}, b {kind}, n bigint"), "vector-links")
    return found.filter("b is null").select(F.col("a").alias("id"), "n"), found.filter("b is not null").select("a", "b")


def _bridges(similar: np.ndarray, links: set[tuple[int, int]]) -> set[tuple[int, int]]:
    """Further links, so that rows and columns joined by ``similar`` are joined by links."""
    parent = list(range(sum(similar.shape)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    n = similar.shape[0]
    for r, c in links:
        parent[root(r)] = root(n + c)
    more = set()
    roots = np.array([root(i) for i in range(len(parent))])
    rows, columns = np.nonzero(similar & (roots[:n, None] != roots[None, n:]))
    for r, c in zip(rows.tolist(), columns.tolist()):
        if root(r) != root(n + c):
            parent[root(r)] = root(n + c)
            more.add((r, c))
    return more
