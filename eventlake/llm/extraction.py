"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. Each is joined to the two terminals by what a linear
classifier of its tags, names, links and length says, and to its neighbours in page order and
in the same element by edges that cost more the closer the blocks are. The minimum cut is the
labelling with the least total cost, so a short paragraph follows the text around it, and one
in an element with a doubtful name stays if the text beside it does.
"""

from __future__ import annotations

import functools
import html
import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.encoding import text_groups

TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|textarea|svg|iframe|title)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<names>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?][^>]*>
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that an opening tag of the same kind closes.
UNNESTED = frozenset("p li dt dd tr td th option".split())
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("nav header footer aside form button select dialog menu fieldset".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice popup promo related search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or what kind of thing an element is, not what it is about.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box button buttons column container div footer group header inner item items left level link links list main message outer page panel posts primary region right row secondary section signup site slot text thread top unit wrap wrapper".split()
)
#: First words of names for what a layout has beside the element, such as with-sidebar.
BESIDE = frozenset("has no with without".split())
#: What an element says about its text: that it is content, that it is boilerplate, or a name that may be its subject.
CONTENT, BOILERPLATE, SUBJECT = 3.0, -5.0, -1.5
#: How much an element still says inside another one that says something itself.
FURTHER = 0.25
#: The classifier's weights for the text: all of it being links, its length up to 20 words, a sentence's end, and a start.
LINKS, LENGTH, SENTENCE, BIAS = -2.0, 1.5, 0.5, -0.75
#: The cost of parting neighbours in page order, and neighbours in the same element.
ADJACENT, SIBLING = 0.4, 0.8


@dataclass
class Block:
    text: str
    element: int
    parent: int
    depth: int
    linked: float
    hint: float = 0.0

    def score(self) -> float:
        """Above zero for content."""
        length = max((self.text.count(" ") + 1) / 20, len(self.text) / 200)
        return self.hint + LINKS * self.linked + LENGTH * min(1.0, length) + SENTENCE * (self.text[-1] in ".!?…。！？") + BIAS


@functools.lru_cache(4096)
def _named(names: str) -> float:
    """What an element's class, id and role say; a name for content beside one for boilerplate says nothing."""
    found = set()
    for value in NAMES.findall(names):
        for name in value.strip("\"'").split():
            words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]
            if not words or words[0] in BESIDE:
                continue
            if not BOILERPLATE_NAMES.isdisjoint(words):
                found.add(BOILERPLATE if all(w in BOILERPLATE_NAMES or w in CONTENT_NAMES or w in LAYOUT_WORDS for w in words) else SUBJECT)
            elif not CONTENT_NAMES.isdisjoint(words):
                found.add(CONTENT)
    return min(found) if found and len({x > 0 for x in found}) == 1 else 0.0


@dataclass
class _Element:
    parent: int
    says: float
    form: bool = False
    #: Boilerplate by its names alone.
    named: bool = False
    #: Holds the page's title or its main element.
    holds_main: bool = False
    chars: int = 0


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    elements: list[_Element] = field(default_factory=lambda: [_Element(0, 0.0)])
    stack: list[tuple[str, int]] = field(default_factory=lambda: [("", 0)])  # tag, element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            at = next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i][0] not in INLINE)
            element = self.stack[at][1]
            self.elements[element].chars += len(text)
            self.blocks.append(Block(text, element, self.stack[max(0, at - 1)][1], at, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return
            if tag in INLINE and self.stack[i][0] not in INLINE:
                return

    def open(self, tag: str, names: str) -> None:
        if tag in UNNESTED:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i][0] == tag:
                    del self.stack[i:]
                    break
                if self.stack[i][0] not in INLINE:
                    break
        named = _named(names) if names and tag not in ("html", "body") else 0.0
        if tag in BOILERPLATE_TAGS:
            says = BOILERPLATE
            if tag == "header" and any(t in CONTENT_TAGS for t, _ in self.stack):  # an article's own title
                says = 0.0
        else:
            says = named or CONTENT * (tag in CONTENT_TAGS)
        self.elements.append(_Element(self.stack[-1][1], says, tag == "form", tag not in BOILERPLATE_TAGS and says < 0, tag in ("h1", "main")))
        self.stack.append((tag, len(self.elements) - 1))

    def judge(self) -> None:
        """Give each block what the elements around it say, the nearest one most.

        A form or an element named like boilerplate says nothing if it wraps the page: if
        it has half of the page's text, and is a form or has the page's title in it.
        """
        for element in reversed(self.elements[1:]):
            around = self.elements[element.parent]
            around.chars += element.chars
            around.holds_main |= element.holds_main
        half = self.elements[0].chars / 2
        hints = [0.0]
        for i, element in enumerate(self.elements[1:], 1):
            wraps = element.chars >= half and (element.form or element.named and element.holds_main)
            around = hints[element.parent]
            hints.append(element.says + FURTHER * around if element.says and not wraps else around)
        for block in self.blocks:
            block.hint = hints[block.element]


def blocks_of(source: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space reduced; hidden text is left out."""
    page = _Page()
    for found in TOKENS.finditer(source):
        if (text := found["text"]) is not None:
            page.parts.append(text)
            if any(tag == "a" for tag, _ in page.stack[-3:]):
                page.linked += len(text)
        elif tag := (found["tag"] or "").lower():
            if tag not in INLINE:
                if tag == "br":
                    page.parts.append(" ")
                    continue
                page.end_block()
            if found["end"]:
                page.close(tag)
            elif tag not in VOID:
                page.open(tag, found["names"])
    page.end_block()
    page.judge()
    return page.blocks


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of a minimum cut, by maximum flow (Dinic's phases).

    A node above zero is joined to the content terminal, one below to the other; ``edges``
    are (node, node, cost of parting them).
    """
    n = len(scores)
    if all(s > 0 for s in scores) or not any(s > 0 for s in scores):
        return [s > 0 for s in scores]
    source, sink = n, n + 1
    to: list[int] = []
    left: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            left.append(capacity)

    for i, s in enumerate(scores):
        join(*((source, i, s, 0.0) if s > 0 else (i, sink, -s, 0.0)))
    for a, b, cost in edges:
        join(a, b, cost, cost)
    while True:
        level = [-1] * (n + 2)
        level[source], waiting = 0, deque([source])
        while waiting:
            a = waiting.popleft()
            for e in out[a]:
                if left[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    waiting.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                least = min(left[e] for e in path)
                for e in path:
                    left[e] -= least
                    left[e ^ 1] += least
                path, a = [], source
            while tried[a] < len(out[a]) and not (left[out[a][tried[a]]] > 1e-9 and level[to[out[a][tried[a]]]] == level[a] + 1):
                tried[a] += 1
            if tried[a] < len(out[a]):
                path.append(out[a][tried[a]])
                a = to[path[-1]]
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def main_text(source: str) -> str:
    """The content blocks of a page, joined by spaces; empty if there are none."""
    blocks = blocks_of(source)
    edges, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, ADJACENT / (1 + abs(block.depth - blocks[i - 1].depth))))
        if (before := latest.get(block.parent)) is not None:
            edges.append((before, i, SIBLING))
        latest[block.parent] = i
    return " ".join(b.text for b, keep in zip(blocks, content_side([b.score() for b in blocks], edges)) if keep)


def extract(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every page, from its whole html.

    A null, empty or textless page gives an empty text. Repeated rows each get their row; other columns are ignored.
    """

    def texts(batches):
        for group in text_groups(batches, 2):
            found = [main_text(x.as_py()) if x.is_valid else "" for x in group.column(2)]
            yield pa.RecordBatch.from_arrays([group.column(0), group.column(1), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    return rows.mapInArrow(texts, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))
