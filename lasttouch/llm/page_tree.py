"""A web page as text blocks at the places of a small tree, and matching two such trees."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never hold article text.
SKIPPED_TAGS = frozenset(
    "aside button canvas dialog footer form header iframe input math menu nav noscript object script select style svg template textarea title".split()
)
# Words in class, id or role that mark an element as something beside the article.
SKIPPED_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu "
    "modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head hr html li main ol "
    "option p pre section summary table tbody td tfoot th thead tr ul".split()
) | SKIPPED_TAGS
_NOT_P = BLOCK_TAGS - {"p"}
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag ends an open element of these names, unless one of the others lies between.
ENDS = {
    "li": ({"li"}, {"ol", "ul"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
_SPLIT = re.compile(r"[^a-z]+")

# Parent (an earlier node; -1 for the root) and tag of every node.
Tree = tuple[tuple[int, str], ...]


class PageTree(HTMLParser):
    """``tree``: the page's block elements, siblings with one tag merged into one node, so
    that lists and tables of any length take few nodes. ``blocks``: (node, text, whether it
    lies in an article) for each block of visible text in page order, white space reduced
    to single spaces. Skipped elements appear in neither."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: dict[tuple[int, str], int] = {(-1, ""): 0}
        self.blocks: list[tuple[int, str, bool]] = []
        self._open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # tag, node, skipped, in an article
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    @property
    def tree(self) -> Tree:
        return tuple(self.nodes)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            _, node, _, article = self._open[-1]
            self.blocks.append((node, text, article))

    def _close_down_to(self, depth: int) -> None:
        if any(tag in BLOCK_TAGS for tag, *_ in self._open[depth:]):
            self._end_block()
        del self._open[depth:]

    def _close(self, tags: set[str], barrier: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth][0]
            if tag in tags:
                return self._close_down_to(depth)
            if tag in barrier:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCK_TAGS
        if block:
            self._end_block()
            self._close({"p"}, _NOT_P)
            if tag in ENDS:
                self._close(*ENDS[tag])
        if tag in VOID_TAGS:
            if tag == "br":
                self._text.append(" ")
            return
        _, node, skipped, article = self._open[-1]
        if not skipped:
            marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            skipped = tag in SKIPPED_TAGS or any(name == "hidden" for name, _ in attrs)
            skipped = skipped or not SKIPPED_WORDS.isdisjoint(_SPLIT.split(marks.lower()))
            if block and not skipped:
                node = self.nodes.setdefault((node, tag), len(self.nodes))
        self._open.append((tag, node, skipped, article or tag == "article"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in BLOCK_TAGS else BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)


def match_trees(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the largest set of node pairs (a's to b's) with equal tags whose
    parents are paired too and whose siblings keep their order."""
    below_a, below_b = _children(a), _children(b)
    pairs, frontier = [], [(0, 0)]
    while frontier:  # every pair that can be matched, parents first
        pairs += frontier
        frontier = [(i, j) for x, y in frontier for i in below_a[x] for j in below_b[y] if a[i][1] == b[j][1]]
    size: dict[tuple[int, int], int] = {}
    for x, y in reversed(pairs):
        size[x, y] = 1 + _align(below_a[x], below_b[y], size)[-1][-1]
    matched, open_ = {}, [(0, 0)]
    while open_:
        x, y = open_.pop()
        matched[x] = y
        best = _align(below_a[x], below_b[y], size)
        i, j = len(below_a[x]), len(below_b[y])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                open_.append((below_a[x][i], below_b[y][j]))
    return matched


def _children(tree: Tree) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in tree]
    for node, (parent, _) in enumerate(tree):
        if parent >= 0:
            below[parent].append(node)
    return below


def _align(a: list[int], b: list[int], size: dict[tuple[int, int], int]) -> list[list[int]]:
    """best[i][j]: most node pairs below the first i children of one and j of the other."""
    best = [[0] * (len(b) + 1)]
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(row[j], best[-1][j + 1], best[-1][j] + size[x, y] if (x, y) in size else 0))
        best.append(row)
    return best
