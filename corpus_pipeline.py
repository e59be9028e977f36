"""From raw documents to token ids: the corpus clean-up as a chain of stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. Its result is
written as parquet and read again as the next stage's ``docs``, so a failure costs one
stage at most. ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lasttouch.llm import queries
from lasttouch.llm.byte_bpe import decode, encode
from lasttouch.llm.contamination import find_passages
from lasttouch.llm.line_dedup import dedup_lines
from lasttouch.llm.near_dedup import near_duplicates
from lasttouch.llm.toxicity import score_toxicity
from lasttouch.session import materialize
from lasttouch.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _apart(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``. The others are renamed meanwhile, so
    that columns which ``change`` adds never replace one of the same name."""
    aside = {c: f"_own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    changed = change(docs.withColumnsRenamed(aside))
    return changed.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose whole text is not judged toxic. Null texts are judged like empty
    ones; repeated rows get the same verdict."""
    model = queries.toxicity_model(spark, docs, folder)
    return _apart(docs, lambda d: score_toxicity(d, model).filter(F.col("score") < queries.TOXIC_FROM))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; a document of which no word
    is left goes. Null and empty texts stay; rows equal in id and text count as one."""
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)

    def change(d: DataFrame) -> DataFrame:
        return dedup_lines(d).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).withColumn("n_chars", length)

    return _apart(docs, change)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.
    Null and empty texts are in no group; rows that share an id stay or go together."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def reject_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Null texts hold none."""
    hit = find_passages(docs, read_table(spark, folder, "benchmark")).filter("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source, n_tokens, ids (packed 32-bit integers), and intact: whether the
    ids decode to the text. A null text has no ids."""
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = decode(encode(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.length("ids") / 4).cast("bigint")
    return coded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "ids", intact.alias("intact"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("byte-level BPE", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
