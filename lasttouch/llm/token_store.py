"""Token ids of a corpus in files, with constant-time access by document key.

A store is a folder of three parquet tables, so that Spark's committers make writing safe
when tasks are repeated and any file system Spark knows can hold it:

* ``shards``: the ids of consecutive documents in key order, back to back as little-endian
  unsigned 16- or 32-bit integers, with the keys' hashes and where each document ends;
* ``starts``: how many ids of the whole store come before each shard;
* ``index``: per bucket of keys a minimal perfect hash with, at each key's position, the
  key's fingerprint and the place of its ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lasttouch.llm import perfect_hash
from lasttouch.llm.columns import text_groups
from lasttouch.llm.pieces import PieceEncoder, shared_encoder
from lasttouch.llm.places import starts

# Ids after which a shard is closed, and keys per bucket of the index. Both bound what one
# task holds at a time.
SHARD_IDS = 1 << 20
BUCKET_KEYS = 1 << 15
GROUP_CHARS = 1 << 20
# Text is cut at the characters the tokenizers take for white space.
_WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _key_hash(key: Column) -> Column:
    return F.xxhash64(key.cast("string"))


def _fingerprint(key: Column) -> Column:
    return F.hash(key.cast("string"))


@dataclass(frozen=True)
class TokenStore:
    """A written store. ``wide``: ids take 32 bits."""

    spark: SparkSession
    path: str
    wide: bool
    buckets: int

    def locate(self, keys: DataFrame, key: str) -> DataFrame:
        """The distinct non-null values of ``key`` that the store holds, each with start
        (ids of the whole store before it), n_tokens, and its part, shard and first id."""
        wanted = (
            keys.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
            .withColumns({"_hash": _key_hash(F.col("_key")), "_print": _fingerprint(F.col("_key"))})
            .withColumn("_bucket", F.pmod("_hash", F.lit(self.buckets)))
        )
        index = self.spark.read.parquet(f"{self.path}/index")
        kind = wanted.schema["_key"].dataType.simpleString()
        found = wanted.groupBy("_bucket").cogroup(index.groupBy("bucket")).applyInArrow(
            _look_up, f"_key {kind}, part int, shard int, first bigint, n_tokens bigint"
        )
        starts = self.spark.read.parquet(f"{self.path}/starts")
        return found.join(starts, ["part", "shard"]).select(
            F.col("_key").alias(key), (F.col("start") + F.col("first")).alias("start"), "n_tokens", "part", "shard", "first"
        )

    def read(self) -> DataFrame:
        """Every document's ids from the files: part, shard, first, and ids packed as
        little-endian unsigned 32-bit integers."""
        kind = "<u4" if self.wide else "<u2"

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, ends = np.frombuffer(row["ids"], kind).astype("<u4"), np.frombuffer(row["ends"], "<i8")
                    firsts = np.concatenate([[0], ends[:-1]])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(ends), row["part"], np.int32)),
                            pa.array(np.full(len(ends), row["shard"], np.int32)),
                            pa.array(firsts),
                            pa.array([ids[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
                        ],
                        names=["part", "shard", "first", "ids"],
                    )

        shards = self.spark.read.parquet(f"{self.path}/shards").select("part", "shard", "ids", "ends")
        return shards.mapInArrow(cut, "part int, shard int, first bigint, ids binary")


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, key: str = "doc_id", text: str = "text"
) -> TokenStore:
    """Encode the whole ``text`` of every row (null: empty), add ``end_id`` and write the
    ids in ascending order of ``key`` into a new store at ``path``.

    Rows with a null key are left out. Of rows with the same key the one whose text sorts
    first is stored. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    wide = max(end_id, Tokenizer.from_str(definition).get_vocab_size()) > 0xFFFF
    kind = "<u4" if wide else "<u2"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition, lambda: PieceEncoder(Tokenizer.from_str(definition), _WORD.findall))
        part, shard, last = TaskContext.get().partitionId(), 0, None
        ids: list[np.ndarray] = []
        hashes: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes)).astype("<i8")
            values = [part, shard, int(ends[-1]), np.concatenate(ids).tobytes(), np.concatenate(hashes).tobytes(), ends.tobytes()]
            ids.clear(), hashes.clear(), sizes.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3))],
                names=["part", "shard", "n_ids", "ids", "keys", "ends"],
            )

        for batch in batches:
            keys = np.empty(len(batch), [("hash", "<i8"), ("print", "<i4")])
            keys["hash"], keys["print"] = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            fresh = np.ones(len(batch), bool)
            fresh[1:] = keys[1:] != keys[:-1]
            fresh[:1] = keys[0] != last if last is not None else True
            last = keys[-1].copy()
            keys, texts, done = keys[fresh], batch.column(2).filter(pa.array(fresh)), 0
            for group in text_groups(texts, GROUP_CHARS):
                found, ends = encoder(group)
                ids.append(np.insert(found, ends, end_id).astype(kind))
                sizes.append(np.diff(ends, prepend=0) + 1)
                hashes.append(keys[done : done + len(group)])
                done += len(group)
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield row()
                    shard += 1
        if ids:
            yield row()

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).filter(F.col("_key").isNotNull())
    ordered = rows.repartitionByRange("_key").sortWithinPartitions("_key", "_text")
    keyed = ordered.select(_key_hash(F.col("_key")).alias("hash"), _fingerprint(F.col("_key")).alias("print"), "_text")
    keyed.mapInArrow(pack, "part int, shard int, n_ids bigint, ids binary, keys binary, ends binary").write.parquet(f"{path}/shards")
    shards = spark.read.parquet(f"{path}/shards")
    starts(shards, "shard", "n_ids").write.parquet(f"{path}/starts")
    entries = shards.select("part", "shard", "keys", "ends").mapInArrow(
        _entries, "hash bigint, print int, part int, shard int, first bigint, n_tokens bigint"
    )
    n = shards.agg(F.sum(F.length("ends") / 8)).first()[0] or 0
    buckets = int(n) // BUCKET_KEYS + 1
    (
        entries.withColumn("bucket", F.pmod("hash", F.lit(buckets))).groupBy("bucket")
        .applyInArrow(_index, "bucket bigint, levels binary, bits binary, entries binary")
        .write.parquet(f"{path}/index")
    )
    return TokenStore(spark, path, wide, buckets)


_ENTRY = np.dtype([("print", "<i4"), ("part", "<i4"), ("shard", "<i4"), ("first", "<i8"), ("n_tokens", "<i8")])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys = np.frombuffer(row["keys"], [("hash", "<i8"), ("print", "<i4")])
            ends = np.frombuffer(row["ends"], "<i8")
            firsts = np.concatenate([[0], ends[:-1]])
            same = lambda x: np.full(len(ends), row[x], np.int32)
            columns = [np.ascontiguousarray(keys["hash"]), np.ascontiguousarray(keys["print"]), same("part"), same("shard"), firsts, ends - firsts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "print", "part", "shard", "first", "n_tokens"])


def _index(rows: pa.Table) -> pa.Table:
    hashes = rows["hash"].to_numpy().astype(np.uint64)
    levels, bits = perfect_hash.build(hashes)
    entries = np.empty(len(hashes), _ENTRY)
    at = perfect_hash.positions(hashes, levels, bits)
    for name in _ENTRY.names:
        entries[name][at] = rows[name].to_numpy()
    return pa.table(
        {
            "bucket": rows["bucket"][:1],
            "levels": pa.array([levels.astype("<i8").tobytes()], pa.binary()),
            "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
            "entries": pa.array([entries.tobytes()], pa.binary()),
        }
    )


def _look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
    names = ["part", "shard", "first", "n_tokens"]
    entries = np.frombuffer(index["entries"][0].as_py(), _ENTRY) if len(index) else np.zeros(0, _ENTRY)
    if not len(entries) or not len(wanted):
        found, at = np.zeros(0, np.int64), np.zeros(0, np.int64)
    else:
        levels = np.frombuffer(index["levels"][0].as_py(), "<i8")
        bits = np.unpackbits(np.frombuffer(index["bits"][0].as_py(), np.uint8), count=levels.sum()).astype(bool)
        at = perfect_hash.positions(wanted["_hash"].to_numpy().astype(np.uint64), levels, bits)
        found = np.flatnonzero((at >= 0) & (entries["print"][at] == wanted["_print"].to_numpy()))
        at = at[found]
    columns = {"_key": wanted["_key"].take(pa.array(found))}
    return pa.table(columns | {n: pa.array(np.ascontiguousarray(entries[n][at])) for n in names})
