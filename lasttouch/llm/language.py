"""Language identification by compression.

Each language gets a dictionary of its own text. A text is compressed with every
dictionary, and the language whose dictionary leaves the fewest bytes is chosen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lasttouch.llm.columns import BatchFunction, add_columns
from lasttouch.llm.compression import compressor

# Texts are compressed in windows of this many characters and the lengths added up, so
# that a long text cannot stand in for the dictionary.
WINDOW_CHARS = 2000
UNKNOWN = "und"


def learn_languages(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", sample_docs: int = 300, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """A dictionary for each non-null language of ``docs``.

    It holds equal parts of ``sample_docs`` different texts of the language, chosen by a
    hash of the text, and at most ``dictionary_bytes``. Each part starts at a place that
    the hash chooses, as many texts begin alike. Only these parts reach the driver.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = rows.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample_docs)
    chosen = chosen.withColumn("share", (dictionary_bytes / F.max("n").over(Window.partitionBy("lang"))).cast("int"))
    start = F.pmod("hash", F.greatest(F.length("text") - F.col("share"), F.lit(0)) + 1) + 1
    parts = rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "n", "share", F.substring("text", start.cast("int"), F.col("share")).alias("part"))
    texts: dict[str, list[bytes]] = {}
    for row in parts.dropDuplicates(["lang", "n"]).orderBy("lang", "n").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["part"].lower().encode()[: row["share"]])
    return {name: b"\n".join(own)[:dictionary_bytes] for name, own in texts.items()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], *, text: str = "text", min_margin: float = 0.0
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` runs from 1 / languages (all fit alike) towards 1 (one fits much better).
    ``lang_pred`` is ``und`` for a null text, one without a letter, when there is no
    dictionary, or when the runner-up needs less than ``min_margin`` (a share) more bytes;
    equal lengths go to the first language by name. The whole text is compressed.
    """
    position = docs.columns.index(text)
    names = sorted(dictionaries)

    def make() -> BatchFunction:
        settings = dict(window_log=17, chain_log=16, hash_log=15, search_log=4, min_match=4, target_length=16)
        tools = [compressor(dictionaries[n], strategy=zstandard.STRATEGY_GREEDY, **settings) for n in names]

        def judge(value: str | None) -> tuple[str, float]:
            if not names or not value or not any(map(str.isalpha, value)):
                return UNKNOWN, 0.0
            value = value.lower()
            windows = [value[i : i + WINDOW_CHARS].encode() for i in range(0, len(value), WINDOW_CHARS)]
            sizes = np.array([sum(len(t.compress(w)) for w in windows) for t in tools], float)
            excess = np.sort(sizes / sizes.min() - 1)
            known = len(names) == 1 or excess[1] >= min_margin
            return names[int(sizes.argmin())] if known else UNKNOWN, float(1 / np.exp(-50 * excess).sum())

        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [judge(x.as_py()) for x in batch.column(position)]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return run

    return add_columns(docs, "lang_pred string, score double", make)
