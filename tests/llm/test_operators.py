"""Every operator against a direct Python version on small tables made up for the tests:
nulls, empty and very long texts, ties, repeated rows, empty tables and extra columns."""

from __future__ import annotations

import os
import random
import re
from math import ceil, comb
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from lasttouch.llm import line_dedup, perfect_hash
from lasttouch.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks
from lasttouch.llm.columns import PART_BYTES, add_columns
from lasttouch.llm.contamination import find_passages
from lasttouch.llm.language import identify_language, learn_languages
from lasttouch.llm.line_dedup import dedup_lines
from lasttouch.llm.near_dedup import _least_agreements, near_duplicates
from lasttouch.llm.passages import remove_repeats
from lasttouch.llm.token_store import write_token_store
from lasttouch.llm.toxicity import _sample, _sample_by_key, learn_toxicity, score_toxicity
from lasttouch.llm.url_filters import filter_urls, label_pages
from lasttouch.llm.vector_dedup import _directions, _projected, near_vectors
from lasttouch.session import materialize, only_last_table_kept

SCHEMA = "doc_id bigint, text string, score string, ids string, n_words string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _prose(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def _texts():
    rng = random.Random(3)
    base = _prose(rng, 120)
    words = base.split()
    near = [" ".join(w if i % 60 != k else "other" for i, w in enumerate(words)) for k in (7, 8, 9)]
    odd = [None, "", " \n\t", "one two", "One  two", "a b c d e", "\0 nul \0", "é ü 漢字 😀", "x" * 5000]
    texts = [base, base.upper(), *near, *odd, _prose(rng, 3000), _prose(rng, 60) + " " + base, "same\n" * 3 + "same too"]
    return dict(enumerate(texts, 10))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s", "i", "n") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _components(ids, linked):
    part = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            part[a] = part[b] = min(part[a], part[b])
    return part


def _near_by_brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _fold(text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    part = _components(sets, linked)
    return {i: (len(s), part[i], part[i] == i) for i, s in sets.items()}, len(linked)


def test_near_duplicates(docs, texts, empty):
    want, n_links = _near_by_brute_force(texts)
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(docs).collect()}
    assert got == want and n_links > 5
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_in_regions_with_many_components(spark):
    """One family larger than a block, whose members are linked, nearly linked or neither."""
    rng = random.Random(8)
    base = _prose(rng, 150).split()
    texts = {i: " ".join(f"x{i}" if rng.random() < i % 9 / 150 else w for w in base) for i in range(260)}
    want, n_links = _near_by_brute_force(texts)
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()}
    assert got == want and n_links > 1000 and sum(kept for _, _, kept in want.values()) > 20


def test_passages(docs, texts, empty):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first, want = {}, {}
    for i, own in words.items():
        gone = set()
        for j in range(len(own) - 49):
            if first.setdefault(tuple(own[j : j + 50]), i) < i:
                gone.update(range(j, j + 50))
        want[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    assert {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(docs).collect()} == want
    assert any(n for _, n, _ in want.values()) and remove_repeats(empty).count() == 0


def test_contamination(spark, docs, texts, empty):
    long = texts[10].split()
    items = {1: " ".join(long[20:45]), 2: "One, two!", 3: None, 4: "...", 5: "not there at all", 6: "漢字"}
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _fold(t))
    want = {}
    for i, text in texts.items():
        own, hit, found = cut(text), set(), set()
        for item, passage in items.items():
            words = cut(passage)
            for run in {tuple(words[j : j + 10]) for j in range(max(1, len(words) - 9))} if words else ():
                for j in range(len(own) - len(run) + 1):
                    if tuple(own[j : j + len(run)]) == run:
                        hit.update(range(j, j + len(run)))
                        found.add(item)
        want[i] = (len(own), len(hit), found)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], set(r["items"])) for r in find_passages(docs, bench).collect()}
    assert got == want and sum(bool(f) for _, _, f in want.values()) > 4
    assert find_passages(empty, bench).count() == 0
    assert find_passages(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
    gap = spark.createDataFrame([(1, "one small two")], "doc_id bigint, text string")
    assert [r["items"] for r in find_passages(gap, bench, slack=1).collect()] == [[2]]


def test_lines(spark, docs, texts, empty):
    rng = random.Random(4)
    line = [f"v{i}" for i in range(30)]
    extra = ["\n".join([" ".join(line), _prose(rng, 12)]), " ".join(line[:-1] + ["new"]), " ".join(line[:20] + ["n"] * 10), "Same", "same  SAME"]
    all_texts = texts | dict(enumerate(extra, 100))
    table = docs.unionByName(spark.createDataFrame([(i + 100, t, "s", "i", "n") for i, t in enumerate(extra)], SCHEMA))
    seen, want = [], {}
    for i, text in all_texts.items():
        left = []
        for value in (text or "").split("\n"):
            words = set(re.split(r"[ \t\r\f\v]", value.lower())) - {""}
            if not words or all(len(words & s) < 0.9 * len(words | s) for s in seen):
                left.append(value)
            seen.append(words)
        want[i] = None if text is None else "\n".join(left)
    got = {r["doc_id"]: r["text"] for r in dedup_lines(table).collect()}
    assert got == want and want[101] == "" and want[102]
    assert dedup_lines(empty).count() == 0


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_lines_that_share_common_words(spark, similarity):
    """Hundreds of sets meet at every word, so that a second shared word decides."""
    rng = random.Random(8)
    lines = [rng.sample(range(24), rng.choice([1, 2, 3, 9, 10, 11, 18])) for _ in range(500)]
    table = spark.createDataFrame([(i, " ".join(f"c{w}" for w in line)) for i, line in enumerate(lines)], "doc_id bigint, text string")
    sets = [set(line) for line in lines]
    want = {i for i, a in enumerate(sets) if any(len(a & b) >= similarity * len(a | b) - 1e-9 for b in sets[:i])}
    assert {r["doc_id"] for r in dedup_lines(table, similarity=similarity).filter("n_removed > 0").collect()} == want


def test_lines_of_common_words_are_not_fetched_again(spark, monkeypatch):
    """Every word occurs in several lines, yet lines unlike each other hardly ever meet."""
    rng, rows = random.Random(9), {}

    def counted(df, name):
        table = materialize(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(line_dedup, "materialize", counted)
    table = spark.createDataFrame([(i, _prose(rng, 40)) for i in range(600)], "doc_id bigint, text string")
    assert line_dedup.dedup_lines(table).filter("n_removed > 0").count() == 0
    assert rows["line-texts"] < 200

    rows.clear()
    meeting = table.selectExpr("doc_id", "concat(text, ' neighbouringwordsofeveryline anotherlongwordofeveryline')  as text")
    assert line_dedup.dedup_lines(meeting).filter("n_removed > 0").count() == 0
    assert rows["sets-at-pairs"] >= 600 and rows["line-texts"] < 60


def test_tables_of_a_step_go_when_it_ends(spark):
    with only_last_table_kept():
        first = materialize(spark.range(3), "first")
        with only_last_table_kept():
            inner = materialize(first, "inner")
        result = materialize(inner, "result")
        files = [urlparse(t.inputFiles()[0]).path for t in (first, inner, result)]
        assert all(map(os.path.exists, files[::2]))
    assert [os.path.exists(f) for f in files] == [False, False, True] and result.count() == 3


def test_long_texts_are_handled_in_small_parts(spark):
    long = spark.range(0, 6000, 1, 1).selectExpr("id", "repeat('long text ', 300) as text")
    sized = add_columns(long, "size bigint", lambda: lambda part: [pa.array([part.nbytes] * len(part))])
    row = sized.selectExpr("max(size)", "count(distinct id)", "min(length(text))").first()
    assert row[0] <= PART_BYTES and row[1:] == (6000, 3000)


def test_byte_bpe(docs, texts, empty):
    tokens = read_ranks(RANKS)
    expected = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in decode(encode(docs, RANKS, offsets=True), RANKS).collect():
        text, ids = texts[r["doc_id"]] or "", np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == expected.encode_ordinary(text) and r["decoded"].decode() == text
        starts = np.frombuffer(r["char_starts"], "<u4").tolist()
        assert starts == (expected.decode_with_offsets(ids)[1] if ids else [])
    assert encode(empty, RANKS).count() == 0


def test_token_store(docs, texts, empty, tmp_path):
    store = write_token_store(docs.unionByName(docs.limit(3)), str(tmp_path / "s"), WORDS, end_id=1)
    ids = {(r["part"], r["shard"], r["first"]): np.frombuffer(r["ids"], "<u4").tolist() for r in store.read().collect()}
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    places = {r["doc_id"]: r for r in store.locate(docs, "doc_id").collect()}
    for i, text in sorted(texts.items()):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        r = places[i]
        assert (r["start"], r["n_tokens"], ids[r["part"], r["shard"], r["first"]]) == (start, len(want), want)
        start += len(want)
    unknown = docs.selectExpr("doc_id + 1000 as doc_id")
    assert store.locate(unknown, "doc_id").count() == 0
    assert write_token_store(empty, str(tmp_path / "e"), WORDS, end_id=1).locate(docs, "doc_id").count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)
    at = perfect_hash.positions(keys, *perfect_hash.build(keys))
    assert sorted(at.tolist()) == list(range(5000))
    with pytest.raises(ValueError):
        perfect_hash.build(np.array([7, 7], np.uint64))


def test_vectors_of_several_lengths_are_told_apart(spark):
    """A few vectors of other lengths leave the directions of the rest in use, and no
    projection moves two vectors further apart."""
    rng = np.random.default_rng(6)
    sizes = [12] * 200 + [3] * 20 + [40] * 20
    rows = [(i, rng.normal(size=n).tolist()) for i, n in enumerate(sizes)]
    nodes = spark.createDataFrame(rows, "id bigint, vector array<double>")
    directions = _directions(nodes, 1000)
    assert len(directions) == 12 and directions.shape[1]
    column = nodes.orderBy("id").toArrow()["vector"].combine_chunks()
    at = _projected(column, directions)
    for a, b in ((0, 200), (200, 220), (220, 240)):
        unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows[a:b]])
        apart = np.linalg.norm(unit[:, None] - unit, axis=2)
        assert (np.linalg.norm(at[a:b, None] - at[a:b], axis=2) <= apart + 1e-9).all() and np.ptp(at[a:b]) > 0.1


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    rows = np.concatenate([base, base[:20] * 3 + rng.normal(size=(20, 8)) * 0.2, base[:5]]).astype(np.float32)
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]
    data += [(100, None, 0), (101, [0.0] * 8, 0), (102, [float("nan")] * 8, 0), (103, [None] * 8, 0), (104, rows[0].tolist(), None), (105, [], 0)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = [(a, b) for a in range(65) for b in range(a + 1, 65) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    part = _components(range(65), linked)
    want = {i: (sum(i in p for p in linked), part[i]) for i in range(65)} | {i: (0, i) for i in range(100, 106)}
    assert got == want and linked
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_urls(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"))
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/fr", "https://notexample.net#t", "http://b.org/en/1", "example.net/en/", None, ""]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = [tuple(r) for r in filter_urls(pages, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert got == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/fr", "net/", "block"), ("notexample.net", "", None, "allow"),
        ("b.org", "/en/1", None, "allow"), *[("", "", None, "allow")] * 3,
    ]
    labels = [(f"http://c.org/ads/{i}", True) for i in range(30)] + [(f"http://c.org/news/{i}", False) for i in range(90)]
    labelled = spark.createDataFrame(labels, "url string, blocked boolean")
    new = spark.createDataFrame([(1, "http://c.org/ads/77"), (2, "http://c.org/news/78")], "page_id bigint, url string")
    assert {r["page_id"]: r["verdict"] for r in filter_urls(new, rules, labelled).collect()} == {1: "block", 2: "allow"}


def test_urls_without_a_rule_are_judged_by_host_names_and_texts(spark):
    # All pages are made up for the test.
    prose, abuse = "<p>" + "plain words " * 15, "<p>You scum.<script>fine</script>"
    kinds = {"free-bets.com": prose, "alphabets.com": prose, "forum.com": abuse, "thin.com": "<p>Hi <b class='scum'>", "none.com": None}
    rows = [(f"http://{host}/en/{i}", html) for host, html in kinds.items() for i in range(9)]
    pages = spark.createDataFrame(rows, "url string, html string")
    labelled = label_pages(pages, ["bets"], ["scum"])
    assert {(r["url"].split("/")[2], r["blocked"]) for r in labelled.collect()} == {
        ("free-bets.com", True), ("alphabets.com", False), ("forum.com", True), ("thin.com", None), ("none.com", None)
    }
    judged = filter_urls(pages, [("forum.com/", "allow")], labelled).select("host", "verdict").distinct()
    assert {r["host"] for r in judged.filter("verdict = 'block'").collect()} == {"free-bets.com"} and judged.count() == 5
    table = spark.createDataFrame([("http://free-bets.com/en/1",), ("http://b.net/1",)], "url string")
    assert filter_urls(table, [("net/", "block")]).filter("purity is not null").count() == 0


def test_toxicity_and_language_on_held_out_texts(spark, docs, empty):
    rng = random.Random(6)
    insults, kinds = ["grubling", "snotface", "dolt"], {"aa": "abcdefg", "bb": "stuvwxyz"}
    known = {k: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(400)] for k, letters in kinds.items()}

    def text(toxic, lang):
        return " ".join(rng.choices(known[lang], k=60) + rng.choices(insults, k=4) * toxic)

    rows = [(i, text(i % 4 == 0, "ab"[i % 2] * 2), int(i % 4 == 0), "ab"[i % 2] * 2) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, lang string")
    train, held = table.filter("doc_id < 600"), table.filter("doc_id >= 600")
    model = learn_toxicity(train)
    scored = score_toxicity(held, model).selectExpr("avg(int((score >= 0.7) = (toxic = 1)))").first()[0]
    assert scored >= 0.97
    assert identify_language(held, learn_languages(train)).filter("lang_pred != lang").count() <= 10
    assert score_toxicity(docs, model).filter("score between 0 and 1").count() == docs.count()
    assert score_toxicity(docs, learn_toxicity(table.limit(0))).filter("score < 0.01").count() == docs.count()
    unknown = identify_language(docs, learn_languages(train)).filter("lang_pred = 'und'")
    assert {r["doc_id"] for r in unknown.collect()} == {15, 16, 17}
    assert identify_language(empty, {}).count() == 0


def test_language_dictionaries_hold_different_texts_from_different_places(spark):
    texts = [f"{'opening ' * 50}{'body' + chr(97 + i)} " + f"{'body' + chr(97 + i)} " * 300 for i in range(8)]
    table = spark.createDataFrame([(t, "aa") for t in texts for _ in range(20)], "text string, lang string")
    found = learn_languages(table, sample_docs=6, dictionary_bytes=1200)["aa"].decode()
    assert len(set(re.findall(r"body[a-h]", found))) >= 5 and len(found) > 1100


def test_toxicity_is_learned_from_few_labels(spark):
    # Insults made up for the test; each stands in a few toxic texts only.
    rng = random.Random(8)
    insults = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(24)]
    rows = [(_prose(rng, 60) + " " + " ".join(rng.sample(insults, 4) if i % 9 == 0 else []), int(i % 9 == 0)) for i in range(540)]
    model = learn_toxicity(spark.createDataFrame(rows[:270], "text string, toxic int"))
    held = score_toxicity(spark.createDataFrame(rows[270:], "text string, toxic int"), model).filter("score >= 0.7")
    assert held.filter("toxic = 1").count() >= 20 and held.filter("toxic = 0").count() <= 2


def test_signatures_rule_out_fewer_linked_pairs_than_the_bands_miss():
    missed = sum(comb(128, k) * 0.75**k * 0.25 ** (128 - k) for k in range(ceil(_least_agreements(75))))
    assert missed < (1 - 0.75**4) ** 32 / 100


def test_url_sections_below_the_fourth_level_are_told_apart(spark):
    labels = [(f"http://c.org/a/b/c/d/ads/{i}x/p{chr(97 + i % 26)}", True) for i in range(40)] + [(f"http://c.org/a/b/c/d/news/{i}", False) for i in range(90)]
    new = spark.createDataFrame([(f"http://c.org/a/b/c/d/{end}",) for end in ("ads/7x/pa", "ads/new/page", "news/8", "news/new")], "url string")
    judged = filter_urls(new, [], spark.createDataFrame(labels, "url string, blocked boolean")).collect()
    assert {r["url"].split("/d/")[1]: r["verdict"] for r in judged} == {"ads/7x/pa": "block", "ads/new/page": "block", "news/8": "allow", "news/new": "allow"}


def test_copies_do_not_change_what_is_learned_about_toxicity(spark):
    # The texts and the insult are made up for the test.
    rng = random.Random(9)
    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [(_prose(rng, 40).translate(letters) + " grubling" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    once, often = (spark.createDataFrame(r, "text string, toxic int") for r in (rows, rows + rows[:8] * 60))
    one, other = learn_toxicity(once), learn_toxicity(often)
    assert one.ordinary and one.ordinary == other.ordinary
    assert 0 < _sample(often, "text", "toxic", 50).count() <= 50


def test_labels_by_key_meet_hashes_instead_of_texts(spark):
    rows = [(i % 90 or None, None if i % 7 == 0 else f"text {i % 40}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, (0, 1, 2, None)[i % 4]) for i in range(80)] + [(5, 0)], "doc_id bigint, toxic int")
    joined = docs.join(labels, "doc_id")
    for limit in (10, 1000):
        want = _sample(joined, "text", "toxic", limit)
        got = _sample_by_key(docs, labels, "doc_id", "text", "toxic", limit)
        assert sorted(got.collect()) == sorted(want.collect()) != []
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_number_signs_are_no_letters(spark):
    table = spark.createDataFrame([("½ ²",), ("ª",), ("5 words",)], "text string")
    found = identify_language(table, {"aa": b"some words", "bb": b"other text"}).collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, False, False]
