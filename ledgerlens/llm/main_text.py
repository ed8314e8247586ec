"""The main text of web pages: the article without what stands around it.

A page is read into a tree of blocks, with its runs of text as leaves. Boosted trees score every node by
the text below it, its links and punctuation, its depth, its place among its siblings, and the names of
its element, classes and ids and of those around it. A score speaks for or against main text below the
node. Decoding keeps the set of nodes with the greatest sum in which every node's ancestors are kept, so
no text is kept inside a part that goes.

Character references are decoded. White space inside a block becomes one space, and blocks are joined in
page order by one. Scripts and styles are never text. A null or empty page, or one without an article,
gives ''. Markup left open ends with the page. Repeated rows get equal texts. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.boosted_trees import Trees, boost
from ledgerlens.llm.page_layouts import labelled_pages
from ledgerlens.llm.textarrays import slices
from ledgerlens.sources.tables import table_path

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open one of the given kinds, looked for up to the nearest of the others.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: A quote means something only behind an equals sign, so a stray one doesn't swallow text.
TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>|!--|[!?/][^>]*+>)""")
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style")}
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PAUSE = re.compile(r"[.,;:!?。、]")
CUTS = 15
CHUNK = 1 << 12


class Page:
    """The nodes of one page in page order: each one's parent, names, text (None for blocks) and linked characters."""

    def __init__(self, html: str):
        self.parent, self.names, self.text, self.linked = [-1], [("page",)], [None], [0]
        self.open, self.run, self.in_link, self.in_run = [(0, "page")], [], False, 0
        # Behind the last bracket no tag can end.
        at, limit = 0, html.rfind(">") + 1
        while found := TAG.search(html, at, limit):
            self._say(html[at:found.start()])
            at, tag = found.end(), found[2]
            if tag is None:
                if html.startswith("<!--", found.start()):
                    end = html.find("-->", found.start() + 2)
                    at = end + 3 if end >= 0 else len(html)
            elif found[1]:
                self._close(tag.lower())
            elif (tag := tag.lower()) in RAW:
                close = RAW[tag].search(html, at)
                at = close.start() if close else len(html)
            else:
                self._start(tag, found[3])
        self._say(CUT_OFF.split(html[at:], maxsplit=1)[0])
        self._flush()

    def _add(self, names: tuple, text: str | None, linked: int) -> None:
        self.parent.append(self.open[-1][0])
        self.names.append(names)
        self.text.append(text)
        self.linked.append(linked)

    def _say(self, text: str) -> None:
        if text:
            self.run.append(text)
            if self.in_link:
                self.in_run += len(text)

    def _flush(self) -> None:
        """End the run of text."""
        if self.run:
            text = " ".join(unescape("".join(self.run)).split())
            if text:
                self._add(self.names[self.open[-1][0]], text, self.in_run)
            self.run, self.in_run = [], 0

    def _end(self, kinds, barrier=frozenset()) -> None:
        """End the innermost open block of these kinds, and all in it, unless a barrier comes first."""
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][1] in kinds:
                del self.open[n:]
                return
            if self.open[n][1] in barrier:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
        elif tag in VOID:
            self.run.append(" ")
        else:
            self._flush()
            self.in_link = False
            if self.open[-1][1] == "p":
                self.open.pop()
            if tag in ENDS:
                self._end(*ENDS[tag])
            marks = " ".join(a or b or c for a, b, c in MARKS.findall(attributes)) if attributes else ""
            self._add((f"<{tag}>", *{m.lower() for m in NAME.findall(marks)}), None, 0)
            self.open.append((len(self.parent) - 1, tag))

    def _close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif any(tag == name for _, name in self.open):
            self._flush()
            self._end({tag})


@dataclass
class Nodes:
    """The nodes of many pages in a row, as arrays; ``end`` is behind the last node below each."""

    parent: np.ndarray
    end: np.ndarray
    page: np.ndarray
    numbers: np.ndarray
    names: list[tuple]
    text: list[str | None]


def read_nodes(pages: Iterable[str | None]) -> Nodes:
    parents, page, names, text, linked = [], [], [], [], []
    for number, html in enumerate(pages):
        tree = Page(html or "")
        first = len(names)
        parents += [p + first if p >= 0 else -1 for p in tree.parent]
        page += [number] * len(tree.parent)
        names += tree.names
        text += tree.text
        linked += tree.linked
    parent, page = np.array(parents, np.int64), np.array(page, np.int64)
    end, depth = list(range(1, len(names) + 1)), [0] * len(names)
    for node in range(len(names) - 1, -1, -1):
        if parents[node] >= 0 and end[node] > end[parents[node]]:
            end[parents[node]] = end[node]
    for node, above in enumerate(parents):
        if above >= 0:
            depth[node] = depth[above] + 1
    end = np.array(end, np.int64)
    return Nodes(parent, end, page, _numbers(parent, end, page, np.array(depth), names, text, linked), names, text)


def _numbers(parent, end, page, depth, names, text, linked) -> np.ndarray:
    """What is measured of every node, a column each."""
    count = len(names)
    own = np.array([(len(t), t.count(" ") + 1, len(PAUSE.findall(t)), 1, min(k, len(t))) if t else (0, 0, 0, 0, 0)
                    for t, k in zip(text, linked)], np.float64).reshape(count, 5)
    upto = np.vstack([np.zeros((1, 5)), np.cumsum(own, axis=0)])
    chars, words, pauses, leaves, links = (upto[end] - upto[:count]).T
    top = np.searchsorted(page, page)
    whole, above = np.maximum(chars[top], 1), np.maximum(parent, 0)
    # Siblings in order: sorted by parent, each one's place among them.
    order = np.argsort(parent, kind="stable")
    first = np.searchsorted(parent[order], parent[order])
    place, siblings = np.zeros(count), np.bincount(above, minlength=count)[above]
    place[order] = np.arange(count) - first
    kinds = np.unique([n[0] for n in names], return_inverse=True)[1] if count else np.zeros(0, np.int64)
    _, alike, times = np.unique(parent * (int(kinds.max(initial=0)) + 1) + kinds, return_inverse=True, return_counts=True)
    before = np.zeros(count)
    later = np.flatnonzero(place[order] > 0)
    before[order[later]] = chars[order[later - 1]]
    blocks = end - np.arange(count) - leaves
    return np.stack([
        chars, words, leaves, links / np.maximum(chars, 1), pauses / np.maximum(words, 1), chars / np.maximum(leaves, 1),
        chars / np.maximum(blocks, 1), chars / whole, chars / np.maximum(chars[above], 1), (upto[:count, 0] - upto[top, 0]) / whole,
        depth, place, siblings, times[alike] / np.maximum(siblings, 1), before, (links / np.maximum(chars, 1))[above],
        np.array([t is not None for t in text], np.float64)], axis=1) if count else np.zeros((0, 17))


@dataclass
class MainTextModel:
    """Where each number is cut, the names that count, and the trees that ask about both. ``lean`` is added
    to every score: losing a block of the article is worse than keeping one too many."""

    cuts: np.ndarray
    names: dict[str, int]
    trees: Trees | None = None
    lean: float = 0.5

    def features(self, nodes: Nodes, first: int, last: int, around: np.ndarray) -> np.ndarray:
        """Nodes ``first`` to ``last`` as zeros and ones; ``around`` gets the names on the way to each."""
        size = len(self.names)
        own = np.zeros((last - first, size + 1), np.uint8)
        known = self.names
        at = [(n, known[name]) for n in range(first, last) for name in nodes.names[n] if name in known]
        if at:
            rows, columns = np.array(at).T
            own[rows - first, columns] = 1
        return np.hstack([own[:, :size], around, *[
            nodes.numbers[first:last, k, None] > self.cuts[k] for k in range(len(self.cuts))]]).astype(np.uint8)

    def surroundings(self, nodes: Nodes) -> np.ndarray:
        """Which names stand on a block around each node, packed to bits."""
        sets, known = [], self.names
        width = (len(known) + 7) // 8
        for above, names in zip(nodes.parent.tolist(), nodes.names):
            if above < 0:
                sets.append((0, 0))
                continue
            outer = sets[above][0] | sets[above][1]
            own = 0
            for name in names:
                if name in known:
                    own |= 1 << known[name]
            sets.append((outer, own))
        packed = b"".join(outer.to_bytes(width, "little") for outer, _ in sets)
        return np.frombuffer(packed, np.uint8).reshape(len(sets), width)

    def table(self, nodes: Nodes) -> Iterable[np.ndarray]:
        around = self.surroundings(nodes)
        for first in range(0, len(nodes.names), CHUNK):
            last = min(first + CHUNK, len(nodes.names))
            yield self.features(nodes, first, last, np.unpackbits(around[first:last], axis=1, count=len(self.names), bitorder="little"))

    def texts(self, pages: Iterable[str | None], count: int) -> list[str]:
        """The main text of every page."""
        nodes = read_nodes(pages)
        score = np.concatenate([np.zeros(0), *[self.trees.score(x) for x in self.table(nodes)]])
        found = [[] for _ in range(count)]
        for n in decode(nodes.parent.tolist(), (score + self.lean).tolist()):
            if nodes.text[n] is not None:
                found[nodes.page[n]].append(nodes.text[n])
        return [" ".join(blocks) for blocks in found]


def decode(parent: list[int], score: list[float]) -> list[int]:
    """The nodes to keep: those of the greatest sum in which each one's parent is kept too. Parents come first."""
    best = list(score)
    for n in range(len(parent) - 1, -1, -1):
        if parent[n] >= 0 and best[n] > 0:
            best[parent[n]] += best[n]
    kept, open_ = [], [False] * len(parent)
    for n, above in enumerate(parent):
        if best[n] > 0 and (above < 0 or open_[above]):
            open_[n] = True
            kept.append(n)
    return kept


def learn(pages: Iterable[tuple[str, set[str]]], common: int = 5) -> MainTextModel:
    """A model from pages, each with the blocks of its main text. Names on fewer than ``common`` blocks don't count."""
    htmls, mains = zip(*pages)
    nodes = read_nodes(htmls)
    main = np.array([t is not None and t in mains[p] for t, p in zip(nodes.text, nodes.page)], np.int64)
    upto = np.append(0, np.cumsum(main))
    label = (upto[nodes.end] > upto[:-1]).astype(np.float64)
    often = Counter(name for names, text in zip(nodes.names, nodes.text) if text is None for name in names)
    names = {name: k for k, name in enumerate(sorted(n for n, times in often.items() if times >= common))}
    model = MainTextModel(np.quantile(nodes.numbers, np.linspace(0, 1, CUTS + 2)[1:-1], axis=0).T, names)
    model.trees = boost(np.vstack(list(model.table(nodes))), label)
    return model


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of ``html``, for every row."""
    def extract(batches):
        for batch in slices(batches, "html"):
            texts = model.texts(batch.column("html").to_pylist(), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])
    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


@cache
def composed_model(examples: int) -> MainTextModel:
    """The model learned from so many composed pages."""
    return learn(labelled_pages(examples))


def page_texts(spark: SparkSession, data_dir: str, examples: int = 800) -> DataFrame:
    """The main text of every page and its length, by a model learned from ``examples`` composed pages."""
    found = extract_main_text(spark.read.parquet(table_path(data_dir, "pages")), composed_model(examples))
    return found.selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
