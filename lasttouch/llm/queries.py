"""The operators applied to the tables of a corpus folder.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``. Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lasttouch.llm.byte_bpe import decode, encode
from lasttouch.llm.contamination import find_passages
from lasttouch.llm.language import identify_language, learn_languages
from lasttouch.llm.line_dedup import dedup_lines
from lasttouch.llm.near_dedup import near_duplicates as find_near_duplicates
from lasttouch.llm.page_text import extract_articles
from lasttouch.llm.passages import remove_repeats
from lasttouch.llm.token_store import write_token_store
from lasttouch.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from lasttouch.llm.url_filters import filter_urls, label_pages
from lasttouch.llm.vector_dedup import near_vectors
from lasttouch.session import work_dir
from lasttouch.sources.tables import read_table

TOXIC_FROM = 0.7
END_ID = 1
# The longest rule that fits a page decides.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# What marks a page as bad: parts of host names that sell gambling, drugs or sex, and abuse.
BAD_HOST_WORDS = ("adult", "bet", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "slots", "viagra", "xxx")
BAD_TEXT_WORDS = ("asshole", "bastard", "bitch", "cunt", "fuck", "idiot", "moron", "scum", "slut", "whore")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of a row, from its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Learned from the labelled rows of ``docs`` outside the held-out fold."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").filter(_fold("doc_id", 3) != 1)
    return learn_toxicity(docs.select("doc_id", "text"), labels)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score and verdict: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = learn_languages(docs.filter(_fold("doc_id", 4) != 2))
    found = identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests: doc_id,
    n_tokens, ids_sha256, decoded_sha256."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode(encode(docs, ranks).select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a token store, find every document through its
    index and read its ids back: doc_id, start, n_tokens, ids_crc32."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    store = write_token_store(docs, work_dir(spark, "token-store"), tokenizer_file("word_bpe_49k.json"), end_id=END_ID)
    read = store.read().select("part", "shard", "first", F.crc32("ids").alias("ids_crc32"))
    return store.locate(docs, "doc_id").join(read, ["part", "shard", "first"]).select("doc_id", "start", "n_tokens", "ids_crc32")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat an earlier one: doc_id, text, n_lines,
    n_removed."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's verdict by rules and path templates: page_id, host, path, rule, verdict,
    template, purity."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    labelled = label_pages(pages, BAD_HOST_WORDS, BAD_TEXT_WORDS)
    return filter_urls(pages.drop("html"), URL_RULES, labelled).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id, kept."""
    return find_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings: vec_id, n_links, component_id, kept."""
    return near_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return find_passages(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones: doc_id, n_words,
    n_removed, kept_sha256."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars."""
    found = extract_articles(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
