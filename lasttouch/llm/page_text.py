"""The article text of web pages, by wrapper induction: what stays the same on the pages of
a host is its template, what varies is content."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lasttouch.llm.columns import BatchFunction, add_columns
from lasttouch.llm.page_tree import PageTree, Tree, match_trees
from lasttouch.llm.url_filters import host_of
from lasttouch.session import materialize

SKELETON = "host string, tree string, page bigint, nodes array<int>, texts array<bigint>"


def extract_articles(
    pages: DataFrame, *, url: str = "url", html: str = "html", least_pages: int = 5, template_share: float = 0.8
) -> DataFrame:
    """``pages`` with ``text``: the blocks of the article in page order, joined by line
    breaks; a column of this name is replaced.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments and scripts go by
    their tags and class names. The rest is compared with the other pages of its host: a
    block whose text stands at the same place on ``template_share`` of the host's different
    pages belongs to the template and goes too, on hosts with at least ``least_pages``. A
    page with ``article`` elements keeps only the text in them. A null or empty page has an
    empty text, and pages without a host are not compared.
    """
    host = F.nullif(host_of(F.col(url)), F.lit(""))
    templates = learn_templates(pages.select(host.alias("host"), F.col(html).alias("html")), least_pages, template_share)
    found = pages.withColumn("_host", host).join(templates.toDF("_host", "_template"), "_host", "left")
    at = [found.columns.index(c) for c in (html, "_template")]

    def make() -> BatchFunction:
        @lru_cache(64)
        def template(value: str | None) -> tuple[Tree, frozenset[tuple[int, int]]]:
            tree, constant = json.loads(value or "[[], []]")
            return tuple((p, t) for p, t in tree), frozenset((n, t) for n, t in constant)

        def extract(batch: pa.RecordBatch) -> list[pa.Array]:
            pairs = zip(*(batch.column(i) for i in at))
            return [pa.array([_article(page.as_py() or "", *template(t.as_py())) for page, t in pairs], pa.string())]

        return extract

    return add_columns(found, "text string", make).select(*[c for c in pages.columns if c.lower() != "text"], "text")


def learn_templates(pages: DataFrame, least_pages: int, template_share: float) -> DataFrame:
    """host and template (as JSON: the host's tree, and the node and text hash of each
    constant block) for every host that has any constant block.

    Every page is reduced to its tree and the hashes of its blocks. Each host's most common
    tree is the one that the others are matched with. Copies of a page count once, so that
    an article posted many times is no template. All counts are reduced before they are
    shuffled, and no host's pages meet in one task.
    """

    def skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0), batch.column(1)):
                page = PageTree(html.as_py())
                blocks = list(dict.fromkeys((node, _hash(text)) for node, text, _ in page.blocks))
                rows.append((host.as_py(), json.dumps(page.tree), _hash(json.dumps(blocks)), [n for n, _ in blocks], [t for _, t in blocks]))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "tree", "page", "nodes", "texts"])

    known = pages.filter("host is not null and html != ''").select("host", "html").mapInArrow(skeletons, SKELETON)
    known = materialize(known.dropDuplicates(["host", "page"]), "skeletons")
    trees = known.groupBy("host", "tree").agg(F.count(F.lit(1)).alias("n"))
    hosts = trees.groupBy("host").agg(F.max(F.struct("n", "tree")).alias("common"), F.sum("n").alias("pages"))
    hosts = materialize(hosts.filter(F.col("pages") >= least_pages).select("host", F.col("common.tree").alias("model"), "pages"), "hosts")

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        names = batch.schema.names
        tree, model, nodes = (batch.column(names.index(c)).to_pylist() for c in ("tree", "model", "nodes"))
        return [pa.array([[matched(a, b).get(n, -1) for n in own] for a, b, own in zip(tree, model, nodes)], pa.list_(pa.int32()))]

    placed = add_columns(known.join(hosts, "host"), "nodes array<int>", lambda: place)
    blocks = placed.select("host", "pages", F.explode(F.arrays_zip("nodes", "texts")).alias("b")).filter("b.nodes >= 0")
    constant = blocks.groupBy("host", "pages", F.col("b.nodes").alias("node"), F.col("b.texts").alias("text")).agg(F.count(F.lit(1)).alias("n"))
    constant = constant.filter(F.col("n") >= template_share * F.col("pages"))
    # At most blocks per page / template_share blocks of a host can be constant.
    listed = constant.groupBy("host").agg(F.collect_list(F.format_string("[%d, %d]", "node", "text")).alias("blocks"))
    template = F.concat(F.lit("["), "model", F.lit(", ["), F.array_join("blocks", ", "), F.lit("]]"))
    return materialize(listed.join(hosts, "host").select("host", template.alias("template")), "templates")


@lru_cache(4096)
def matched(tree: str, model: str) -> dict[int, int]:
    """The nodes of one tree with their places in the other, both given as JSON."""
    return match_trees(*(tuple((p, t) for p, t in json.loads(x)) for x in (tree, model)))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _article(html: str, model: Tree, constant: frozenset[tuple[int, int]]) -> str:
    page = PageTree(html)
    blocks = page.blocks
    if constant:
        places = match_trees(page.tree, model)
        blocks = [b for b in blocks if (places.get(b[0], -1), _hash(b[1])) not in constant]
    if any(article for *_, article in blocks):
        blocks = [b for b in blocks if b[2]]
    return "\n".join(text for _, text, _ in blocks)
