"""Removing repeated lines with an exact set-similarity join.

A line is the set of its lower-cased words. A line is removed when an earlier line of the
corpus has a set with a Jaccard similarity of at least ``similarity``. Earlier means a
smaller document id, then a smaller line number; every line is judged against the lines
of the input, kept or not.

The words of every set are put in one global order, longest first, since long words are
rare. Two sets that are similar enough differ in a few words at most. Each of these breaks
up two pairs of neighbours in that order, so one of the first few pairs is the same in both
sets, and only lines that meet in such a pair are compared. Pairs are rare even where all
words are common, and those that one set alone has are dropped after a single shuffle.
Below a similarity of about 0.7 there may be no unbroken pair, and single words take their
place.

Every set also has 64 bits, each telling whether an odd number of its words hash to it. Two
sets differ in at least as many words as bits, so nearly all lines that meet by chance are
told apart by their bits. The others are verified on their texts, the only ones fetched again.

A block of near copies shares its pairs, and comparing all its lines would be quadratic. So
each line is first compared with the earliest line at each of its pairs. That settles
nearly all copies; only lines without a match so far are then compared with every earlier
line they meet.
"""

from __future__ import annotations

from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lasttouch.session import materialize, only_last_table_kept

_LINE = ("doc", "text_hash", "line")
_EARLIER = ("before", "other", "m", "other_bits")
_OTHER_SPACES = "\t\r\f\x0b"
_EPSILON = 1e-9


def dedup_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", similarity: float = 0.9) -> DataFrame:
    """``docs`` with later repeats removed from ``text``, and the columns ``n_lines`` and
    ``n_removed`` (replaced if present).

    Lines end at line feeds. Lines without a word are kept. Null texts stay null and have no
    lines. Rows equal in id and text count as one document and get the same result; a null
    id sorts first.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    with only_last_table_kept():
        removed = _removed_lines(texts, similarity)
    return _rebuild(docs, removed, key, text)


def _removed_lines(texts: DataFrame, similarity: float) -> DataFrame:
    """doc, text_hash and _removed, the numbers of the lines to remove."""
    lines = materialize(_line_sets(texts, similarity), "line-sets")
    place = F.struct(*_LINE)
    sets = lines.groupBy("set").agg(
        F.min(place).alias("place"), F.min("n").alias("n"), F.min("bits").alias("bits"), F.count(F.lit(1)).alias("k")
    )
    sets = materialize(sets, "distinct-line-sets")
    copies = sets.filter("k > 1").select("set", F.col("place").alias("first"))
    similar = _similar(texts, lines, sets, similarity).withColumn("first", F.lit(None).cast(copies.schema["first"].dataType))
    verdicts = materialize(copies.unionByName(similar), "line-verdicts")
    repeats = lines.select(*_LINE, "set").join(verdicts, "set").filter(F.col("first").isNull() | (place != F.col("first")))
    removed = repeats.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("_removed"))
    return materialize(removed, "removed-lines")


def _words(line: Column) -> Column:
    """The lower-cased words of a line, and empty ones where white space is repeated."""
    lower = F.lower(line)
    for space in _OTHER_SPACES:
        lower = F.replace(lower, F.lit(space), F.lit(" "))
    return F.split(lower, " ")


def _line_sets(texts: DataFrame, similarity: float) -> DataFrame:
    """doc, text_hash, line, set (a hash of the whole set), n (its size), first: the codes of
    its first words, as many as may be needed to meet every similar set, and bits. A code
    orders words by length, longest first, then by hash."""
    lines = texts.select("doc", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    code = lambda w: F.shiftrightunsigned(F.xxhash64(w), 6) - F.shiftleft(F.least(F.length(w), F.lit(31)).cast("bigint"), 58)
    codes = F.array_remove(F.array_distinct(F.transform(_words(F.col("value")), code)), code(F.lit("")))
    n = F.size("codes")
    # A smaller set has no similar one but itself.
    able = n * (1 - similarity) >= similarity - _EPSILON
    own = n - F.ceil(n * F.lit(similarity) - _EPSILON)  # words that a similar set may lack
    both = F.floor((n + F.floor(n / F.lit(similarity) + _EPSILON)) * F.lit((1 - similarity) / (1 + similarity)) + _EPSILON)
    needed = own + both + 2 if _pairs_suffice(similarity) else own + 1
    first = F.when(able, F.slice("codes", F.lit(1), needed.cast("int")))
    flip = lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), c.bitwiseAND(63).cast("int")))
    bits = F.when(able, F.aggregate("codes", F.lit(0).cast("bigint"), flip))
    # A test on the words themselves would be pushed down and split every line twice.
    worded = lines.filter(F.trim("value", F.lit(" " + _OTHER_SPACES)) != "")
    return worded.withColumn("codes", F.sort_array(codes)).select(*_LINE, F.xxhash64("codes").alias("set"), n.alias("n"), first.alias("first"), bits.alias("bits"))


def _pairs_suffice(similarity: float) -> bool:
    """Whether similar sets of any size share a pair of neighbours: whether each has more
    pairs than can be broken up."""
    if similarity == 1:
        return True
    least = ceil(similarity / (1 - similarity) - _EPSILON)
    broken = lambda n: n - ceil(n * similarity - _EPSILON) + floor((n + floor(n / similarity + _EPSILON)) * (1 - similarity) / (1 + similarity) + _EPSILON)
    return similarity > 0.7 and all(n - 1 > broken(n) for n in range(least, least + 100))


def _similar(texts: DataFrame, lines: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """set: the sets that are similar to a set that occurs earlier."""
    # Pairs are shuffled once, and those of a single set go before anything is added to them.
    if _pairs_suffice(similarity):
        neighbours = F.arrays_zip(F.slice("first", F.lit(1), F.size("first") - 1).alias("a"), F.slice("first", F.lit(2), F.size("first")).alias("b"))
        pairs = lines.filter("first is not null").select("set", F.inline(neighbours).alias("a", "b")).select(F.xxhash64("a", "b").alias("pair"), "set")
    else:
        pairs = lines.select(F.explode("first").alias("pair"), "set")
    at = Window.partitionBy("pair")
    ranges = pairs.repartition("pair").distinct().select("*", F.min("set").over(at).alias("a"), F.max("set").over(at).alias("b"))
    met = materialize(ranges.filter("a != b").select("pair", "set"), "shared-pairs")
    shared = materialize(met.join(sets.drop("k"), "set"), "sets-at-pairs")
    leads = shared.groupBy("pair").agg(F.min(F.struct("place", "set", "n", "bits")).alias("lead"))
    leads = materialize(leads.select("pair", "lead.*").toDF("pair", *_EARLIER), "first-lines")
    at_first = materialize(_likely(shared, leads, similarity), "likely-at-first-lines")

    # Lines unlike the first ones may be similar to others that they meet.
    others = shared.select("pair", "place", "set", "n", "bits").toDF("pair", *_EARLIER)
    unlike = shared.join(at_first.select("set").distinct(), "set", "left_anti")
    likely = materialize(at_first.unionByName(_likely(unlike, others, similarity)), "likely-pairs")
    found = materialize(_verified(texts, likely), "line-matches")

    # So may the few that only seemed to be similar to a first line.
    doubtful = at_first.select("set").distinct().join(found, "set", "left_anti")
    likely = materialize(_likely(shared.join(doubtful, "set", "left_semi"), others, similarity), "likely-pairs")
    return found if likely.isEmpty() else found.unionByName(_verified(texts, likely))


def _likely(sets: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """The pairs of a set and an earlier one it meets whose sizes and bits allow them to be
    similar, each once, with the number of words needed in common."""
    n, m = F.col("n"), F.col("m")
    needed = F.ceil((n + m) * F.lit(similarity / (1 + similarity)) - _EPSILON)
    differing = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    met = sets.join(earlier, "pair").filter(F.col("before") < F.col("place"))
    possible = met.filter((F.least(n, m) >= needed) & (differing <= n + m - 2 * needed))
    return possible.select("set", "place", "other", "before", needed.alias("needed")).distinct()


def _values(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """set, value: the line at each set's place. Documents are read once, whatever the
    number of lines wanted."""
    wanted = sets.groupBy("place.doc", "place.text_hash").agg(F.collect_list(F.struct("place.line", "set")).alias("wanted"))
    own = materialize(wanted.withColumnRenamed("doc", "own"), "wanted-lines")
    same = F.col("own").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("text_hash"))
    held = texts.join(own, same).select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    return held.select("w.set", F.get("lines", F.col("w.line")).alias("value"))


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct ``set`` of the pairs that have the needed words in common."""
    wanted = pairs.select("set", "place").union(pairs.select("other", "before")).distinct()
    values = materialize(_values(texts, wanted), "line-texts")
    both = pairs.select("set", "other", "needed").join(values, "set").join(values.toDF("other", "other_value"), "other")
    common = F.size(F.array_remove(F.array_intersect(_words(F.col("value")), _words(F.col("other_value"))), ""))
    return both.filter(common >= F.col("needed")).select("set").distinct()


def _rebuild(docs: DataFrame, removed: DataFrame, key: str, text: str) -> DataFrame:
    own = removed.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_text_hash"), "_removed")
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    joined = docs.select(*kept).join(own, F.xxhash64(text).eqNullSafe(F.col("_text_hash")) & F.col(key).eqNullSafe(F.col("_doc")), "left")
    lines = F.split(text, "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_removed", i)), "\n")
    return joined.select(
        *[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(left).alias(c) if c == text else F.col(c) for c in kept],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).alias("n_removed"),
    )
