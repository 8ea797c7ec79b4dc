"""Main text of web pages by boosted trees over the nodes of their DOM.

A page is read into its tree of block elements.  Every node gets features of
its tag and its own hashed attribute words, its depth, its siblings and the text and links of
its subtree.  Gradient-boosted trees say how much a node looks like main text;
then one pass up the tree and one down choose the subtrees to keep, so that no
kept node lies in a dropped one.

The trees learn from pages that mark their main text with ``article`` or
``main``.  Some of them are also shown with their telling names removed, so
that text and links count where a page has no such marks.
"""

from __future__ import annotations

import html as entities
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.staging import stage
from edupanel.sources.tables import read_table

SAMPLE_PAGES = 300
# About one training page in this many is shown without names as well.
UNNAMED_SHARE = 4
# One tag, comment or declaration.  A quote opens a value only after "="; what is
# never closed ends with the page, so each character is read once.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = {"script", "style", "template", "noscript", "textarea", "svg", "iframe"}
_VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_NEVER_TEXT = {"head", "title", "select", "button", "option", "label"}
_MAIN = {"article", "main"}
_COMMENT_NAMES = {"comment", "comments", "reply", "replies"}
# Buckets that the words of a node's tag, class, id and role are hashed into.
NAME_BUCKETS = 128
_CONTENT_NAMES = {"article", "main", "content", "post", "entry", "story", "body"}
_OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "dialog", "footer", "form",
    "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}


@dataclass
class Node:
    tag: str
    parent: int
    names: set[str]
    blocks: list[int] = field(default_factory=list)
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[str, int]]]:
    """Block elements in page order (the first is the root) and the text blocks
    with the number of their characters inside links."""
    nodes, blocks = [Node("", -1, set())], []
    open_, parts, in_link, linked, at = [0], [], 0, 0, 0
    depth, unclosed = Counter(), set()  # open elements by tag; raw ones that nothing closes any more

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            nodes[open_[-1]].blocks.append(len(blocks))
            blocks.append((text, min(linked, len(text))))
        parts, linked = [], 0

    def read(text: str) -> None:
        nonlocal linked
        text = entities.unescape(text)
        parts.append(text)
        linked += len(text) if in_link else 0

    while m := _MARKUP.search(page, at):
        read(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not m[1]:
            if tag == "svg" and m[3].endswith("/"):
                continue
            end = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            if end is None:
                unclosed.add(tag)
            if end or tag != "svg":  # an unclosed drawing ends with itself
                at = end.end() if end else len(page)
        elif tag == "a":
            in_link = 0 if m[1] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in _VOID or tag in _RAW:
            continue
        elif tag not in _INLINE:
            flush()
            if m[1]:
                while depth[tag]:
                    closed = nodes[open_.pop()].tag
                    depth[closed] -= 1
                    if closed == tag:
                        break
                continue
            last = nodes[open_[-1]].tag
            if last == "p" or (tag in _CLOSES_ITSELF and last == tag):
                open_.pop()
                depth[last] -= 1
            names = {w for n in _NAMES.findall(m[3]) for w in re.split(r"[^a-z]+", "".join(n).lower())} | {tag}
            nodes.append(Node(tag, open_[-1], names))
            nodes[open_[-1]].children.append(len(nodes) - 1)
            open_.append(len(nodes) - 1)
            depth[tag] += 1
    read(page[at:])
    flush()
    return nodes, blocks


def forget_misleading_names(nodes: list[Node], blocks: list[tuple[str, int]]) -> None:
    """Take names such as ``sidebar`` from the body, from the element named as
    main text that holds most of it, and from all elements around that one:
    there they tell what else is on the page."""
    chars = [sum(len(blocks[b][0]) for b in n.blocks) for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i].parent] += chars[i]
    named = [i for i, n in enumerate(nodes) if n.names & _CONTENT_NAMES and n.tag != "body" and not n.names & _COMMENT_NAMES]
    marked = [i for i in named if nodes[i].tag in _MAIN] or named
    around = max(marked, key=lambda i: (chars[i], i), default=0)
    spared = {i for i, n in enumerate(nodes) if n.tag in ("html", "body")}
    while around > 0:
        spared.add(around)
        around = nodes[around].parent
    for i in spared:
        nodes[i].names -= _OTHER_NAMES - {nodes[i].tag}


def _buckets(names: set[str]) -> set[int]:
    return {zlib.crc32(n.encode()) % NAME_BUCKETS for n in names if n}


def features(nodes: list[Node], blocks: list[tuple[str, int]], named: bool = True) -> list[tuple[list[float], set[int]]]:
    """Numbers and name buckets of every node; without ``named``, as if no tag
    or attribute told its purpose."""
    n = len(nodes)
    chars, links, inside, depth, good, bad = ([0.0] * n for _ in range(6))
    for i in range(n - 1, -1, -1):
        own = [blocks[b] for b in nodes[i].blocks]
        chars[i] += sum(len(t) for t, _ in own)
        links[i] += sum(k for _, k in own)
        inside[i] += 1
        if i:
            for sums in (chars, links, inside):
                sums[nodes[i].parent] += sums[i]
    alike = Counter((node.parent, node.tag) for node in nodes)
    rows = []
    for i, node in enumerate(nodes):
        up = node.parent
        if i:
            depth[i] = depth[up] + 1
            bad[i] = max(bad[up], float(named and bool(node.names & _OTHER_NAMES)))
            good[i] = 0.0 if bad[i] else max(good[up], float(named and bool(node.names & _CONTENT_NAMES - {"body"})))
        around = chars[up] if i else chars[i]
        numbers = [
            depth[i], good[i], bad[i], math.log1p(chars[i]), links[i] / max(1.0, chars[i]), chars[i] / inside[i],
            float(len(nodes[up].children)) if i else 1.0, float(alike[up, node.tag]),
            chars[i] / max(1.0, around), math.log1p(around), links[up] / max(1.0, chars[up]) if i else 0.0,
            float(node.tag == "p"), float(node.tag in ("h1", "h2", "h3", "h4", "h5", "h6")), float(node.tag in ("li", "ul", "ol")), chars[i] / max(1.0, chars[0]),
        ]
        rows.append((numbers, _buckets(node.names) if named else set()))
    return rows


def _marked_main(nodes: list[Node]) -> list[float] | None:
    """1 for nodes inside the marked main text or around it alone, else 0; None without marks."""
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        inside[i] = (inside[node.parent] or node.tag in _MAIN) and not node.names & _OTHER_NAMES
    if not any(inside):
        return None
    holds = list(inside)
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
    return [float(h) for h in holds]


Tree = float | tuple[int, float, "Tree", "Tree"]


def _read_tree(lines: Iterator[str]) -> Tree:
    """A tree from Spark's printed form."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)
    return int(feature), float(threshold), low, _read_tree(lines)


@dataclass(frozen=True)
class PageModel:
    """Weighted trees whose sum is positive for main text; without trees
    every node counts as main text."""

    trees: tuple[tuple[float, Tree], ...] = ()

    def margin(self, numbers: list[float], names: set[int]) -> float:
        total, n = 0.0 if self.trees else 1.0, len(numbers)
        for weight, tree in self.trees:
            while isinstance(tree, tuple):
                at = tree[0]
                tree = tree[2] if (numbers[at] if at < n else at - n in names) <= tree[1] else tree[3]
            total += weight * tree
        return total

    def main_text(self, page: str | None) -> str:
        """Blocks of the kept nodes, one per line."""
        nodes, blocks = parse(page or "")
        forget_misleading_names(nodes, blocks)
        rows = features(nodes, blocks)
        value = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            node = nodes[i]
            own = sum(len(blocks[b][0]) for b in node.blocks)
            # A node speaks for its own text and, less so, for what is below it.
            value[i] += self.margin(*rows[i]) * (own + 0.25 * math.expm1(rows[i][0][3]))
            if i and value[i] > 0 and node.tag not in _NEVER_TEXT:
                value[node.parent] += value[i]
        kept, chosen = [value[0] > 0] + [False] * (len(nodes) - 1), []
        for i, node in enumerate(nodes):
            if i:
                kept[i] = kept[node.parent] and value[i] > 0 and node.tag not in _NEVER_TEXT
            if kept[i]:
                chosen += node.blocks
        return "\n".join(blocks[b][0] for b in sorted(chosen))

    def column(self, page: Column | str) -> Column:
        """Main text of every page; empty for null, empty and text-free pages."""
        model = self

        @F.arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array([model.main_text(p.as_py()) for p in pages], pa.string())

        return main_text(page)


def fit(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> PageModel:
    """Learn from at most ``sample_pages`` pages that mark their main text."""

    @F.arrow_udf("array<struct<features:array<double>,label:double>>")
    def examples(sources: pa.Array) -> pa.Array:
        out = []
        for s in sources:
            nodes, blocks = parse(s.as_py() or "")
            forget_misleading_names(nodes, blocks)
            labels = _marked_main(nodes)
            views = (True, False) if len(blocks) % UNNAMED_SHARE == 0 else (True,)
            shown = [f + [float(k in names) for k in range(NAME_BUCKETS)] for named in views for f, names in features(nodes, blocks, named)] if labels else []
            out.append([{"features": r, "label": y} for r, y in zip(shown, (labels or []) * len(views), strict=True)])
        return pa.array(out, pa.list_(pa.struct([("features", pa.list_(pa.float64())), ("label", pa.float64())])))

    marked = pages.where(F.lower(html_col).rlike("<(article|main)[ >]"))
    ids = marked.select(F.col(id_col).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(sample_pages)
    sample = marked.join(F.broadcast(ids.distinct()), F.col(id_col) == F.col("_id"))
    rows = stage(sample.select(F.inline(examples(html_col))), "page-nodes")
    if rows.select("label").distinct().count() < 2:
        return PageModel()
    trees = GBTClassifier(maxIter=16, maxDepth=4, stepSize=0.3, seed=5).fit(rows.select(array_to_vector("features").alias("features"), "label"))
    return PageModel(tuple((w, _read_tree(iter(t.toDebugString.splitlines()[1:]))) for w, t in zip(trees.treeWeights, trees.trees, strict=True)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", fit(pages).column("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
