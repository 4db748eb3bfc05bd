"""The main text of web pages, by a graphical model over the tree of their elements.

Every block element of a page is main text or not.  Potentials say how well each of the two fits an element
by itself (its tag, the words in its class and id, how much text it has and how much of that is
links) and next to its parent.  Sum-product messages, up the tree and down again, give the
probability that an element is main text in view of the whole page.  The potentials are trained on
pages whose main text is marked, so that these probabilities fit the marks best.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.labelled_pages import invented_pages

#: Elements that stand within a line of text and belong to the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr nobr".split()
)
#: Elements without content, and those whose content is no text of the page.
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video select textarea button".split())
#: Hidden elements that may stand in a head.  Any other element but an empty one of ``HEAD_EMPTY`` ends it, as text does.
HEAD_HIDDEN = frozenset("script style noscript noframes template title".split())
HEAD_EMPTY = frozenset("base basefont bgsound link meta".split())
#: Which open elements a start tag ends where their end tags are left out.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
PAGES_TO_LEARN_FROM = 400
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class _Node:
    tag: str
    parent: int
    main: bool
    features: list[str]
    chars: int = 0
    link_chars: int = 0
    below: int = 0


class _Tree(HTMLParser):
    """Block elements of a page in page order, and its runs of text with the element that each is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("#page", -1, False, [])]
        self.open, self.links, self.hidden = [0], 0, []
        self.runs: list[tuple[int, list[str]]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden[:1] == ["head"]:
            if self.hidden == ["head"] and tag in HEAD_HIDDEN:
                self.hidden.append(tag)
                return
            # A body also ends what was left open in the head.
            if tag == "body" or self.hidden == ["head"] and tag not in HEAD_EMPTY | {"head", "html"}:
                self.hidden.clear()
        if self.hidden:
            if tag not in EMPTY and self.hidden != ["head"]:
                self.hidden.append(tag)
            return
        if tag in EMPTY:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.runs.append((self.open[-1], []))
            return
        if tag in HIDDEN:
            self.hidden.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            return
        ends = ENDS.get(tag, {"p"})
        while len(self.open) > 1 and self.nodes[self.open[-1]].tag in ends:
            self.open.pop()
        self.links = 0
        names = [w.lower() for k, v in attrs if k in ("class", "id", "role") and v for w in _NAME.findall(v)]
        features = [f"tag {tag}", *(f"name {w}" for w in dict.fromkeys(names)), f"named {bool(names)}"]
        self.nodes.append(_Node(tag, self.open[-1], any(k == "data-main" for k, _ in attrs), features))
        self.open.append(len(self.nodes) - 1)
        self.runs.append((self.open[-1], []))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        if self.hidden:
            # The end tag of an element around it ends a hidden element that was left open.
            if not (tag == "a" and self.links) and all(self.nodes[i].tag != tag for i in self.open):
                return
            self.hidden.clear()
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[i]].tag == tag:
                del self.open[i:]
                self.links = 0
                self.runs.append((self.open[-1], []))
                return

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if self.hidden:
            return
        at = self.open[-1]
        if not self.runs or self.runs[-1][0] != at:
            self.runs.append((at, []))
        self.runs[-1][1].append(data)
        size = len(data) - data.count(" ")
        self.nodes[at].chars += size
        self.nodes[at].link_chars += size if self.links else 0


def _bin(n: int, edges: tuple[int, ...]) -> int:
    return sum(n >= e for e in edges)


def _features(tree: _Tree) -> None:
    nodes = tree.nodes
    links = [n.link_chars for n in nodes]
    for i in range(len(nodes) - 1, -1, -1):
        nodes[i].below += nodes[i].chars
        if i:
            nodes[nodes[i].parent].below += nodes[i].below
            links[nodes[i].parent] += links[i]
    for n, linked in zip(nodes, links, strict=True):
        n.features += [
            f"own {_bin(n.chars, (1, 20, 80, 300))}",
            f"below {_bin(n.below, (1, 40, 200, 1000))}",
            f"links {_bin(10 * linked // max(1, n.below), (1, 4, 8))}",
        ]


@dataclass
class _Forest:
    """The trees of many pages as arrays."""

    parent: np.ndarray
    levels: list[np.ndarray]
    node: np.ndarray
    feature: np.ndarray
    edge_kind: np.ndarray


@dataclass
class MainTextModel:
    """Weights of the features, and of parent and child being (not main, main), by whether the child has a name."""

    index: dict[str, int]
    single: np.ndarray = field(default_factory=lambda: np.zeros(0))
    pair: np.ndarray = field(default_factory=lambda: np.zeros((2, 2, 2)))

    def forest(self, trees: list[_Tree]) -> _Forest:
        parent, depth, node, feature, kind = [], [], [], [], []
        for tree in trees:
            base = len(parent)
            for i, n in enumerate(tree.nodes):
                parent.append(base + n.parent if i else -1)
                depth.append(depth[parent[-1]] + 1 if i else 0)
                kind.append(int("named True" in n.features))
                known = [self.index[f] for f in n.features if f in self.index]
                node += [base + i] * len(known)
                feature += known
        level = np.array(depth, int)
        order = np.argsort(level, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(level))[:-1]) if len(level) else []
        return _Forest(np.array(parent, int), levels, np.array(node, int), np.array(feature, int), np.array(kind, int))

    def marginals(self, forest: _Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each element being main text, and of each (parent, child) pair of states."""
        n = len(forest.parent)
        fits = np.zeros((n, 2))
        fits[:, 1] = np.bincount(forest.node, self.single[forest.feature], n)
        pair = self.pair[forest.edge_kind]
        up, sent = fits.copy(), np.zeros((n, 2))
        for level in reversed(forest.levels[1:]):
            sent[level] = np.logaddexp.reduce(up[level][:, None, :] + pair[level], axis=2)
            np.add.at(up, forest.parent[level], sent[level])
        full, both = up.copy(), np.zeros((n, 2, 2))
        for level in forest.levels[1:]:
            rest = full[forest.parent[level]] - sent[level]
            joint = rest[:, :, None] + pair[level] + up[level][:, None, :]
            full[level] = np.logaddexp.reduce(joint, axis=1)
            both[level] = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
        return np.exp(full[:, 1] - np.logaddexp(full[:, 0], full[:, 1])), both

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: its blocks in order, with single spaces."""
        trees = [_Tree(p) for p in pages]
        for tree in trees:
            _features(tree)
        main, at, out = self.marginals(self.forest(trees))[0] > 0.5, 0, []
        for tree in trees:
            blocks = (" ".join("".join(run).split()) for i, run in tree.runs if main[at + i])
            out.append(" ".join(b for b in blocks if b))
            at += len(tree.nodes)
        return out


def train(pages: list[str], steps: int = 200) -> MainTextModel:
    """Fit the potentials to pages in which the elements of the main text have the attribute ``data-main``."""
    trees = [_Tree(p) for p in pages]
    for tree in trees:
        _features(tree)
    seen = dict.fromkeys(f for tree in trees for n in tree.nodes for f in n.features)
    model = MainTextModel({f: i for i, f in enumerate(seen)})
    model.single = np.zeros(len(seen))
    forest = model.forest(trees)
    label = np.array([n.main for tree in trees for n in tree.nodes], int)
    child = np.flatnonzero(forest.parent >= 0)
    true_pairs = np.zeros((2, 2, 2))
    np.add.at(true_pairs, (forest.edge_kind[child], label[forest.parent[child]], label[child]), 1)
    moving = [np.zeros_like(model.single), np.zeros_like(model.pair)]
    scale = [np.zeros_like(m) for m in moving]
    for step in range(1, steps + 1):
        main, both = model.marginals(forest)
        expected = np.zeros((2, 2, 2))
        np.add.at(expected, forest.edge_kind[child], both[child])
        slopes = [np.bincount(forest.feature, (label - main)[forest.node], len(seen)) - 0.3 * model.single, true_pairs - expected - 0.3 * model.pair]
        for k, (weights, slope) in enumerate(zip((model.single, model.pair), slopes, strict=True)):
            moving[k] = 0.9 * moving[k] + 0.1 * slope
            scale[k] = 0.99 * scale[k] + 0.01 * slope**2
            weights += 0.1 * (moving[k] / (1 - 0.9**step)) / (np.sqrt(scale[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: DataFrame, model: MainTextModel | None = None, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of its html; without a model, one is trained on invented pages.

    White space within a block becomes one space, and blocks are joined by one.  A page without main text,
    an empty and a null page give an empty text.  Every row and every other column is kept; a column
    named ``text`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(invented_pages(PAGES_TO_LEARN_FROM)))
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*rest, F.col(html).cast("string").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = batch.column(batch.num_columns - 1)
            texts = [t for at in range(0, len(source), 200) for t in shared.value.texts([p or "" for p in source.slice(at, 200).to_pylist()])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(of_batches, rows.schema)
