"""Article extraction. All pages are made up for the test."""

from __future__ import annotations

from itertools import combinations

import pytest

from lasttouch.llm.page_text import extract_articles
from lasttouch.llm.page_tree import PageTree, match_trees


def _text(html):
    return "\n".join(text for _, text, _ in PageTree(html).blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text\n here", "plain text here"),
        ("<p>One<p>two <b>bold</b>er<br>line<div>three</div>four", "One\ntwo bolder line\nthree\nfour"),
        ("<p>a &amp; b &copy; &#233; &nbsp; &lt;i&gt; R&D &amp", "a & b © é <i> R&D &"),
        ("<script>var t='</p>';</script><style>p{}</style><p>x<!-- no --></p>", "x"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table>", "a\nb\nc\nd\n1\n2\n3"),
        ("<nav><p>menu</nav><div class='Ad-Box ad'>buy</div><div id=comments><p>first!</div><p>kept</p><p hidden>no</p><form>f</form>", "kept"),
        ("<p class='adverb shadow'>kept</p></nav></b><p>cut <b>off", "kept\ncut off"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_blocks(html, text):
    assert _text(html) == text


def _largest_match(a, b):
    """Tries every set of node pairs."""
    pairs = [(i, j) for i in range(len(a)) for j in range(len(b)) if a[i][1] == b[j][1] and (i == 0) == (j == 0)]

    def fits(chosen):
        places = dict(chosen)
        if len(places) < len(chosen) or len(set(places.values())) < len(chosen):
            return False
        if any(i and places.get(a[i][0]) != b[j][0] for i, j in chosen):
            return False
        return all(a[i][0] != a[x][0] or (i < x) == (j < y) for (i, j), (x, y) in combinations(chosen, 2))

    return max(n for n in range(len(pairs) + 1) for chosen in combinations(pairs, n) if fits(chosen))


def test_tree_matching_is_the_largest():
    trees = [PageTree(h).tree for h in ("<div><p>a</p><ul><li>b</ul></div><p>c", "<p>c</p><div><ul><li>b</ul><p>a</div>", "<section><p>", "<div><ul><li>")]
    for a in trees:
        for b in trees:
            found = match_trees(a, b)
            assert len(found) == _largest_match(a, b) and all(a[i][1] == b[j][1] for i, j in found.items())


def test_what_a_host_repeats_is_template(spark):
    page = "<body><div><p>Read us daily</p></div><section><p>Story {0}</p><p>told by {0}</p><p>Join our club!</p></section></body>"
    rows = [(i, f"https://News.example/{i}", page.format(i), "old") for i in range(9)]
    rows += [(10, "https://news.example/short", "<p>Read us daily</p>", "old"), (11, "https://news.example/empty", None, "old")]
    rows += [(20 + i, "https://copies.example/", page.format("same"), "old") for i in range(12)]
    rows += [(40 + i, f"https://two.example/{i}", page.format(i), "old") for i in range(2)]
    rows += [(50 + i, None, page.format(i), None) for i in range(6)]
    rows += [(60 + i, f"https://art.example/{i}", f"<p>Around</p><article><h1>T{i}</h1><header>h</header>x</article><p>After {i}", "") for i in range(2)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_articles(table).collect()}
    whole = "Read us daily\nStory {0}\ntold by {0}\nJoin our club!"
    want = {i: f"Story {i}\ntold by {i}" for i in range(9)} | {10: "Read us daily", 11: ""}
    want |= {20 + i: whole.format("same") for i in range(12)} | {40 + i: whole.format(i) for i in range(2)}
    want |= {50 + i: whole.format(i) for i in range(6)} | {60 + i: f"T{i}\nx" for i in range(2)}
    assert got == want


def test_no_pages(spark):
    assert extract_articles(spark.createDataFrame([], "url string, html string")).count() == 0
