"""The main text of web pages, cut from menus, adverts and other boilerplate.

A page is read as a sequence of text blocks.  A linear classifier gives every
block a log-odds of being main text, from the elements around it, their class
names, its length and its links.  These scores become capacities to a source
and a sink; neighbouring blocks, and blocks under one parent, are tied to each
other the more strongly the nearer they lie in the element tree.  The minimum
cut then labels all blocks of the page at once, so a one-word paragraph stays
with the article around it and a long advert does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import slices

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "html head body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol optgroup option p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
# Elements whose text is not shown as part of the page's prose.
UNREAD_TAGS = frozenset(
    "head title script style template noscript iframe object svg canvas audio video map button select option optgroup textarea label datalist".split())
# Elements whose content holds no tags.
RAW_TAGS = frozenset("script style title textarea iframe".split())
OUTSIDE_TAGS = frozenset("nav aside footer menu dialog search".split())
INSIDE_TAGS = frozenset("article main".split())
# Words in class names, ids and roles that mark what surrounds an article, and those that mark the article.
OUTSIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion disqus feedback footer gdpr login masthead menu menubar modal "
    "nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion promoted rail recommended "
    "related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar topbar "
    "widget".split())
INSIDE_WORDS = frozenset("article body content entry main post prose story text".split())
# An open element of these ends when the key begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
            "tr": {"td", "th", "tr"}, "option": {"option"}}

# Log-odds of being main text, in hundredths, so that flows are whole numbers.
UNREAD, OUTSIDE, FORM, INSIDE_NAMED, INSIDE = None, -900, -300, 200, 400
LINKED, SENTENCE, HEADING, COPYRIGHT = -400, 50, 150, -400
WORD_DOUBLING, EVEN_WORDS_LOG2, SHAPE_RANGE = 90, 3.5, (-200, 300)
# Capacities between blocks: halved for every step in the element tree beyond that between siblings.
NEIGHBOURS, SIBLINGS, FARTHEST = 200, 100, 8

# A quoted value may hold ">"; elsewhere a quote is an ordinary character.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_TAG_START = re.compile(r"</?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_HUGE_REFERENCE = re.compile(r"&#[0-9]{20,};?")  # too long for a number, and no character
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class _Element:
    __slots__ = ("tag", "parent", "depth", "evidence", "last_block")

    def __init__(self, tag: str, parent: "_Element | None", evidence: int | None) -> None:
        self.tag, self.parent, self.evidence = tag, parent, evidence
        self.depth = parent.depth + 1 if parent else 0
        self.last_block = None  # the latest block whose element is a child of this one


class _PageReader:
    """Collects ``(text, linked characters, element)`` for each block of a page, in one pass over it."""

    def __init__(self, page: str) -> None:
        self.blocks: list[tuple[str, int, _Element]] = []
        self.at = _Element("", None, 0)
        self.open = Counter()
        self.parts: list[str] = []
        self.linked, self.link_depth = 0, None
        self.read(page)
        self.end_block()

    def read(self, page: str) -> None:
        """Go through text and tags; what a browser would drop at the end, such as an open comment, is dropped."""
        tag_pattern, at = _TAG, 0
        while (mark := page.find("<", at)) >= 0:
            if mark > at:
                self.add_text(page[at:mark])
            found = tag_pattern.match(page, mark)
            if found is None and _TAG_START.match(page, mark):
                tag_pattern = _PLAIN_TAG  # a quote that never closes: from here on quotes mean nothing
                found = tag_pattern.match(page, mark)
                if found is None:
                    return
            if found:
                at, tag = found.end(), found[2].lower()
                if found[1]:
                    self.end_tag(tag)
                elif tag in RAW_TAGS:
                    end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(page, at)
                    if end is None:
                        return
                    at = end.start()
                else:
                    self.start_tag(tag, found[3])
            elif page.startswith("<!--", mark):
                at = page.find("-->", mark + 4) + 3
                if at < 3:
                    return
            elif page.startswith(("<!", "<?", "</"), mark):
                at = page.find(">", mark) + 1
                if not at:
                    return
            else:
                self.add_text("<")
                at = mark + 1
        self.add_text(page[at:])

    def add_text(self, text: str) -> None:
        if self.at.evidence is not UNREAD:
            if "&" in text:
                text = unescape(_HUGE_REFERENCE.sub("\ufffd", text))
            self.parts.append(text)
            if self.link_depth is not None:
                self.linked += len(text)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link_depth = self.at.depth
        elif tag in ("br", "hr", "img"):
            self.parts.append(" ")
        if tag not in BLOCK_TAGS and tag not in UNREAD_TAGS:
            return
        if tag in BLOCK_TAGS:
            if self.at.tag == "head":
                self.leave()
            if self.at.tag == "p":
                self.leave()
            while self.at.tag in ENDED_BY.get(tag, ()):
                self.leave()
        self.end_block()
        self.open[tag] += 1
        self.at = _Element(tag, self.at, _evidence(tag, attributes, self.at))
        if tag == "svg" and attributes.endswith("/"):
            self.leave()

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = None
        elif self.open[tag] > 0:
            while self.at.tag != tag:
                self.leave()
            self.leave()
        elif tag in BLOCK_TAGS:
            self.end_block()

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((text, self.linked, self.at))
            self.parts, self.linked = [], 0

    def leave(self) -> None:
        self.end_block()
        self.open[self.at.tag] -= 1
        self.at = self.at.parent
        if self.link_depth is not None and self.at.depth < self.link_depth:
            self.link_depth = None


def _evidence(tag: str, attributes: str, parent: _Element) -> int | None:
    """What an element says about the text inside: what surrounds articles stays outside at any depth."""
    before = parent.evidence
    if tag in UNREAD_TAGS or before is UNREAD:
        return UNREAD
    said = {a.lower(): b or c or d for a, b, c, d in _ATTRIBUTE.findall(attributes)} if attributes.strip(" /") else {}
    if "hidden" in said:
        return UNREAD
    if before == OUTSIDE or tag in ("html", "body"):
        return before
    names = " ".join(said.get(a, "") for a in ("class", "id", "role")).split()
    if tag in INSIDE_TAGS:
        return OUTSIDE if OUTSIDE_WORDS.intersection(n.lower() for n in names) else INSIDE
    words = set()
    for name in names:
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if parts and parts[0] not in ("has", "is", "no", "with"):  # "has-sidebar" is said of the other column
            words.update(parts)
    if tag in OUTSIDE_TAGS or words & OUTSIDE_WORDS:
        return OUTSIDE
    if before <= 0 and (tag == "header" or ("header" in words and not words & INSIDE_WORDS)):
        return OUTSIDE
    if tag == "form":
        return min(before, 0) + FORM if before <= 0 else before
    return max(before, INSIDE_NAMED) if words & INSIDE_WORDS else before


def _score(text: str, linked: int, element: _Element) -> int:
    """Log-odds of one block, in hundredths."""
    low, high = SHAPE_RANGE
    length = log2(text.count(" ") + 2)
    score = element.evidence + min(high, max(low, round(WORD_DOUBLING * (length - EVEN_WORDS_LOG2))))
    score += round(LINKED * min(1.0, linked / len(text)))
    score += SENTENCE * (text[-1] in ".!?…。！？\"”»")
    score += HEADING * (element.tag in ("h1", "h2", "h3"))
    return score + COPYRIGHT * text.startswith(("©", "(c) ", "Copyright "))


def _steps(a: _Element, b: _Element) -> int:
    """Steps between two elements in the tree, ``FARTHEST`` at most."""
    steps = 0
    while a is not b and steps < FARTHEST:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def _ties(blocks: list[tuple[str, int, _Element]]) -> list[tuple[int, int, int]]:
    """``(block, block, capacity)`` for neighbours on the page and for siblings with other blocks between them."""
    ties = []
    for k, (_, _, element) in enumerate(blocks):
        if k:
            ties.append((k - 1, k, NEIGHBOURS >> max(0, _steps(blocks[k - 1][2], element) - 2)))
        if element.parent is not None:
            before, element.parent.last_block = element.parent.last_block, k
            if before is not None and before < k - 1:
                ties.append((before, k, SIBLINGS))
    return ties


def minimum_cut(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """The labels with the least total cost: True is main text.

    A block costs its score if labelled against it, a tie its capacity if its
    ends differ.  Of several best labellings, the one with most main text.  A
    block whose score outweighs all its ties is settled at once, and its ties
    pass on to its neighbours' scores; flow decides only what is left.
    """
    excess, label = list(scores), [None] * len(scores)
    near: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in ties:
        if a != b and capacity:
            near[a][b] = near[b][a] = near[a].get(b, 0) + capacity
    bound = [sum(n.values()) for n in near]
    waiting = deque(range(len(scores)))
    while waiting:
        k = waiting.popleft()
        if label[k] is not None or -bound[k] <= excess[k] < bound[k]:
            continue
        label[k] = excess[k] >= bound[k]
        for other, capacity in near[k].items():
            if label[other] is None:
                excess[other] += capacity if label[k] else -capacity
                bound[other] -= capacity
                waiting.append(other)
    open_blocks = [k for k, known in enumerate(label) if known is None]
    if open_blocks:
        residual = {k: {o: c for o, c in near[k].items() if label[o] is None} for k in open_blocks}
        _route(excess, residual)
        # Whatever can still send flow to the sink lies on its side of the cut.
        outside = deque(k for k in open_blocks if excess[k] < 0)
        for k in outside:
            label[k] = False
        while outside:
            k = outside.popleft()
            for other in residual[k]:
                if label[other] is None and residual[other][k] > 0:
                    label[other] = False
                    outside.append(other)
    return [known is not False for known in label]


def _route(excess: list[int], residual: dict[int, dict[int, int]]) -> None:
    """Send as much as possible from positive to negative ``excess``, along shortest paths first (Dinic's algorithm)."""
    while True:
        level = {k: 0 for k in residual if excess[k] > 0}
        queue, reached = deque(level), False
        while queue:
            k = queue.popleft()
            reached |= excess[k] < 0
            for other, capacity in residual[k].items():
                if capacity > 0 and other not in level:
                    level[other] = level[k] + 1
                    queue.append(other)
        if not reached:
            return
        near = {k: [other for other in residual[k] if level.get(other) == level[k] + 1] for k in level}
        for start in [k for k, depth in level.items() if depth == 0]:
            path = [start]
            while path and excess[start] > 0:
                k = path[-1]
                if excess[k] < 0:
                    steps = list(zip(path, path[1:]))
                    sent = min(excess[start], -excess[k], *(residual[a][b] for a, b in steps))
                    for a, b in steps:
                        residual[a][b] -= sent
                        residual[b][a] += sent
                    excess[start] -= sent
                    excess[k] += sent
                    path = [start]
                    continue
                while near[k] and residual[k][near[k][-1]] <= 0:
                    near[k].pop()
                if near[k]:
                    path.append(near[k][-1])
                else:  # a dead end: nothing in this pass leads through it again
                    path.pop()
                    if path:
                        near[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in order, joined by one space; empty for NULL."""
    blocks = _PageReader(html or "").blocks
    keep = minimum_cut([_score(*block) for block in blocks], _ties(blocks))
    return " ".join(text for (text, _, _), kept in zip(blocks, keep) if kept)


def extract_pages(pages: DataFrame, html: str = "html", columns: list[str] | None = None, output: str = "text") -> DataFrame:
    """``columns`` of ``pages`` (all by default) and the main text of every whole page in ``output``.

    NULL and empty pages, and pages without main text, give an empty text.
    Repeated rows stay, each with its text; a column already called ``output``
    is replaced.
    """
    kept = [c for c in (columns if columns is not None else pages.columns) if c != output]
    rows = pages.select(*kept, F.coalesce(F.col(html).cast("string"), F.lit("")).alias("_page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_page"):
            found = [main_text(page) for page in part.column(len(kept)).to_pylist()]
            yield pa.record_batch([part.column(k) for k in range(len(kept))] + [pa.array(found, pa.string())],
                                  names=[*kept, output])

    return rows.mapInArrow(run, pages.select(*kept).withColumn(output, F.lit("")).schema)
