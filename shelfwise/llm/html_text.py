"""Main text of web pages, chosen part by part by boosted trees.

A page becomes a tree of block elements with its runs of text as leaves. Each node is
described by its text, its links, its names, its depth and its siblings, and boosted
trees say how likely it holds main text. A part can only be kept inside kept parts, so
the best consistent choice is found from the leaves up: a node is worth its own score
and the worth of what it would keep below.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.page_layouts import MAIN, Page

#: Generated pages that the trees are fitted on.
SAMPLE = 1200
TREES, DEPTH = 10, 5

INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed frame hr img input keygen link meta param source track wbr".split())
HIDDEN = set("audio button canvas datalist iframe math noembed noframes noscript object script select style svg template textarea title video".split())
#: Elements that an opening tag ends if they are open, and the elements up to which it looks.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements by how much they speak for main text.
RANK = {tag: rank for rank, tags in enumerate([
    "nav menu", "footer", "form fieldset", "aside", "header", "table tbody tr td th", "ul ol li dl dt dd", "", "section figure figcaption",
    "h1 h2 h3 h4 h5 h6", "p pre blockquote", "article main"]) for tag in tags.split()}
OTHER = 7
#: Words in class, id and role that tell what a part is for.
NAMES = {word: 1 << bit for bit, words in enumerate([
    "nav navbar navigation menu menubar breadcrumb breadcrumbs toolbar topnav pagination pager",
    "header masthead top banner head",
    "footer copyright bottom foot contentinfo colophon",
    "sidebar side aside related recommended widget complementary more teaser",
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner",
    "cookie cookies consent notice alert popup warning disclaimer modal overlay dialog gdpr privacy message",
    "comment comments discussion replies reply respond disqus reader",
    "form search login newsletter subscribe signup contact register share social tags",
    "article post entry content story main text body",
]) for word in words.split()}
GROUPS = 9
MAIN_GROUP = 1 << GROUPS - 1
TAG_NAMES = {"nav": "nav", "menu": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "article": "article", "main": "main"}


def _whole(html: str) -> str:
    """A page without a comment or tag that it breaks off in."""
    last = html.rfind("<!--")
    if last >= 0 and html.find("-->", last) < 0:
        html = html[:last]
    last = html.rfind("<")
    return html[:last] if re.match("</?[a-zA-Z][^>]*$", html[last:]) else html


@functools.lru_cache(100_000)
def _groups(tag: str, names: str) -> int:
    found = NAMES.get(TAG_NAMES.get(tag, ""), 0)
    if tag not in ("html", "body"):
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names[:1000]):
            found |= NAMES.get(word.lower(), 0)
    return found


class Blocks(HTMLParser):
    """The block elements and text runs of a page in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.ends = ["html"], [0], [0], [0]
        self.own, self.around = [0], [0]  # groups of names, the node's and with those it stands in
        self.texts: list[list[str] | None] = [None]
        self.links, self.inputs = [0], [0]
        self.open, self.count = [0], Counter()
        self.run, self.hidden, self.link = None, [], None
        self.feed(_whole(html))
        self.close()
        self._leave(0)

    def _add(self, tag: str, groups: int) -> int:
        parent = self.open[-1]
        for values, value in ((self.tags, tag), (self.parents, parent), (self.depths, len(self.open)), (self.ends, 0), (self.own, groups),
                              (self.around, groups | self.around[parent]), (self.texts, None), (self.links, 0), (self.inputs, 0)):
            values.append(value)
        return len(self.tags) - 1

    def _leave(self, level: int) -> None:
        """Close all open elements from a level of the stack on."""
        for node in self.open[level:]:
            self.ends[node] = len(self.tags)
            self.count[self.tags[node]] -= 1
            if self.link == node:
                self.link = None
        del self.open[level:]
        self.run = None

    def _end(self, tags: set[str], limits: set[str] = frozenset()) -> None:
        if any(self.count[tag] > 0 for tag in tags):
            for level in range(len(self.open) - 1, 0, -1):
                tag = self.tags[self.open[level]]
                if tag in tags:
                    return self._leave(level)
                if tag in limits:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
            return
        if tag in ("br", "wbr"):
            if self.run is not None and tag == "br":
                self.texts[self.run].append(" ")
            return
        if tag in VOID:
            self.inputs[self.open[-1]] += tag == "input"
            if tag == "hr":
                self.run = None
            return
        given = dict(attrs)
        if tag in HIDDEN or "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", ""):
            self.inputs[self.open[-1]] += tag in ("button", "select", "textarea")
            self.hidden.append(tag)
        elif tag in INLINE:
            if tag == "a":
                self.link = self.open[-1]
        elif tag not in ("html", "body", "head"):
            self._end({"p"}, {"table", "td", "th"})
            if tag in ENDS:
                self._end(*ENDS[tag])
            names = " ".join(given.get(name) or "" for name in ("class", "id", "role")) if attrs else ""
            self.open.append(self._add(tag, _groups(tag, names)))
            self.count[tag] += 1
            self.run = None

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.link = None
        elif tag not in INLINE:
            self._end({tag})

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            self.run = self._add("", 0)
            self.ends[self.run] = len(self.tags)
            self.texts[self.run] = []
        self.texts[self.run].append(data)
        if self.link is not None:
            self.links[self.run] += len(data)


def describe(pages: list[Blocks], texts: list[str | None]) -> np.ndarray:
    """One row of figures per node of all pages, in order."""
    sizes = np.array([len(p.tags) for p in pages])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined = lambda name: np.fromiter((v for p in pages for v in getattr(p, name)), np.int64, sizes.sum())
    parent, end, depth, own, around = joined("parents") + first, joined("ends") + first, joined("depths"), joined("own"), joined("around")
    at = np.arange(len(parent))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[end] - total[at]

    length = np.fromiter((len(t) if t else 0 for t in texts), np.int64, len(texts))
    chars, runs = below(length), below(length > 0)
    stops = below(np.fromiter((sum(map(t.count, ".,!?;。、")) if t else 0 for t in texts), np.int64, len(texts)))
    links, inputs = below(joined("links")), below(joined("inputs"))
    rank = np.fromiter((RANK.get(tag, OTHER) for p in pages for tag in p.tags), np.int64, len(parent))
    rank = np.where(length > 0, rank[parent], rank)
    page, some = chars[first], lambda values: np.maximum(values, 1)
    before = np.cumsum(length) - length
    _, kind, alike = np.unique(parent * 16 + rank, return_inverse=True, return_counts=True)
    figures = [
        rank, rank[parent], length > 0, np.log1p(chars), chars / some(page), chars / some(chars[parent]), np.log1p(chars / some(runs)),
        links / some(chars), links[parent] / some(chars[parent]), stops / np.maximum(chars, 60), np.log1p(runs), inputs, inputs[parent],
        np.minimum(depth, 50), (before - before[first]) / some(page), alike[kind], chars[parent] / some(page)]
    figures += [own >> bit & 1 for bit in range(GROUPS)] + [around >> bit & 1 for bit in range(GROUPS)]
    return np.column_stack(figures).astype(np.float64)


def _read(html: list[str]) -> tuple[list[Blocks], list[str | None]]:
    pages = [Blocks(text) for text in html]
    return pages, [None if run is None else " ".join("".join(run).split()) for p in pages for run in p.texts]


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pages, texts = _read([Page(int(seed)).html for seed in batch["id"]])
        labels, at = [], 0
        for page in pages:
            wanted = np.array([text is not None and MAIN in text for text in texts[at : at + len(page.tags)]])
            total = np.concatenate([[0], np.cumsum(wanted)])
            labels.append(total[page.ends] > total[:-1])
            at += len(page.tags)
        figures = describe(pages, [text and text.replace(MAIN, "") for text in texts])
        yield pd.DataFrame({"label": np.concatenate(labels).astype(float), "figures": list(figures)})


#: A tree as arrays: column to test, threshold, nodes below (left if the value is no larger) and value.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@functools.cache
def fit_trees(spark: SparkSession, pages: int = SAMPLE) -> list[Tree]:
    """Boosted trees fitted on ``pages`` generated pages, once per session; each tree's weight is in its values."""
    rows = spark.range(0, pages, 1, 1).mapInPandas(_labelled, "label double, figures array<double>")
    rows = rows.select("label", array_to_vector("figures").alias("features")).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.5, maxBins=64, seed=1).fit(rows)
    rows.unpersist()
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes, at = [tree._call_java("rootNode")], 0
        table = []
        while at < len(nodes):
            node, at = nodes[at], at + 1
            if node.subtreeDepth():
                table.append((node.split().featureIndex(), node.split().threshold(), len(nodes), len(nodes) + 1, 0.0))
                nodes += [node.leftChild(), node.rightChild()]
            else:
                table.append((-1, 0.0, at - 1, at - 1, weight * node.prediction()))
        trees.append(tuple(np.array(column) for column in zip(*table)))
    return trees


def score(trees: list[Tree], figures: np.ndarray) -> np.ndarray:
    """Log-odds of holding main text."""
    total, rows = np.zeros(len(figures)), np.arange(len(figures))
    for column, threshold, left, right, value in trees:
        at = np.zeros(len(figures), np.int64)
        for _ in range(DEPTH):
            at = np.where(figures[rows, column[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return 2 * total


def main_text(html: list[str], trees: list[Tree]) -> list[str]:
    """The main text of each page."""
    pages, texts = _read(html)
    worth, found, at = score(trees, describe(pages, texts)).tolist(), [], 0
    for page in pages:
        size, parents = len(page.tags), page.parents
        value, own = worth[at : at + size], texts[at : at + size]
        for node in range(size - 1, 0, -1):
            if value[node] > 0:
                value[parents[node]] += value[node]
        kept = [True] * size
        for node in range(1, size):
            kept[node] = kept[parents[node]] and value[node] > 0
        found.append(" ".join(text for text, keep in zip(own, kept) if text and keep))
        at += size
    return found


def extract_text(pages: DataFrame, html: str = "html", trees: list[Tree] | None = None) -> DataFrame:
    """``pages`` without the column ``html`` and with its main text as ``text``.

    Main text is the article with its headings; menus, page headers and footers, side
    columns, notices, adverts, forms and reader comments go. References such as
    ``&amp;`` are decoded, white space inside a block becomes one space, and blocks are
    joined by one. Null and empty pages, and pages without main text, give an empty
    text. Other columns, repeated rows and null keys stay as they are; a column named
    ``text`` is replaced. An empty table gives no rows.

    ``trees`` come from ``fit_trees``, which is called if there are none.
    """
    trees = trees or fit_trees(pages.sparkSession)

    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [text or "" for text in batch]
            yield pd.Series([text for at in range(0, len(texts), 200) for text in main_text(texts[at : at + 200], trees)], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")]
    return pages.select(*others, read(F.col(html)).alias("text"))
