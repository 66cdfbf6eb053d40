"""Main text of web pages by a minimum cut between content and boilerplate blocks."""

from __future__ import annotations

import re
from collections import deque
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <svg\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>
    | <(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | </?[a-z][^>]*(?:>|\Z)
    | <[!?][^>]*>""",
    re.S | re.I | re.X,
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags and roles whose text is rarely part of an article.
_OUTSIDE_TAGS = frozenset("nav footer aside form menu dialog button".split())
_OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu form".split())
#: Words in class and id attributes that name such parts.
_OUTSIDE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted related reply replies respond share sharing sidebar signup skyscraper social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: Those of them that never name a page's layout, however much text they hold.
_THREAD_NAMES = frozenset("comment comments disqus replies reply respond".split())
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Classifier costs and edge weights, in the same unit.
OUTSIDE_COST = 60
HEADER_COST = 30
ARTICLE_COST = 40
LINK_COST = 40
WORD_COST, MOST_WORDS = 1, 20
NEIGHBOUR_WEIGHT = 12
SIBLING_WEIGHT = 12


class _Element:
    """An open element: its parent, and what its own markup says for and against article text."""

    __slots__ = ("tag", "parent", "depth", "outside", "named", "article", "last_block")

    def __init__(self, tag: str, parent: _Element | None, attributes: str):
        self.tag, self.parent, self.last_block = tag, parent, None
        self.depth = parent.depth + 1 if parent else 0
        self.article, self.outside, self.named = tag in ("article", "main"), tag in _OUTSIDE_TAGS, False
        for kind, *values in _NAMES.findall(attributes) if attributes else ():
            value = "".join(values)
            if kind.lower() == "role":
                self.outside |= value.lower() in _OUTSIDE_ROLES
                self.article |= value.lower() in ("main", "article")
            elif tag not in ("html", "body"):  # names there tell of the page's layout
                words = {w.lower() for w in _NAME_WORDS.findall(value)}
                self.outside |= not words.isdisjoint(_THREAD_NAMES)
                self.named |= not words.isdisjoint(_OUTSIDE_NAMES)

    def costs(self) -> tuple[int, int]:
        """Cost of calling text in here content, and of calling it boilerplate."""
        outside = header = article = False
        at = self
        while at:
            outside |= at.outside or at.named
            header |= at.tag == "header"
            article |= at.article
            at = at.parent
        if outside:
            return OUTSIDE_COST, 0
        return (0, ARTICLE_COST) if article else (HEADER_COST * header, 0)


def blocks_of(html: str) -> list[tuple[str, int, _Element]]:
    """Text blocks in page order: text with single spaces, characters inside links, and the enclosing element.

    Unclosed elements end with their parents, and a new block-level element ends
    an open paragraph.  Markup that never ends is dropped with its text.
    """
    at = _Element("", None, "")
    blocks, pieces, linked, links, article_seen = [], [], 0, 0, False

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, linked, at))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            if links:
                linked += len(text)

    position = 0
    for found in _MARKUP.finditer(html):
        add(html[position : found.start()])
        position = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if found["end"] else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag not in _INLINE:
            finish()
            if tag == "p" or not found["end"]:
                if at.tag == "p":
                    at = at.parent
            if found["end"]:
                up = at
                while up and up.tag != tag:
                    up = up.parent
                if up and up.parent:
                    at = up.parent
            elif tag not in _VOID:
                if tag in ("li", "td", "th", "tr", "dt", "dd", "option") and at.tag == tag:
                    at = at.parent
                at = _Element(tag, at, found["attributes"])
                if at.article and not article_seen:  # what wraps the article says nothing against it
                    article_seen, up = True, at.parent
                    while up:
                        up.outside, up.named, up = False, False, up.parent
    add(html[position:])
    finish()
    if not article_seen:
        _clear_wrappers(blocks)
    return blocks


def _clear_wrappers(blocks: list[tuple[str, int, _Element]]) -> None:
    """Ignore the names of elements that hold most of the text outside links, such as a wrapper "has-sidebar"."""
    held: dict[_Element, int] = {}
    total = 0
    for text, linked, at in blocks:
        own = max(0, len(text) - linked)
        total += own
        while at:
            held[at] = held.get(at, 0) + own
            at = at.parent
    for element, own in held.items():
        if 2 * own > total:
            element.named = False


def content_side(surplus: list[int], edges: list[dict[int, int]]) -> set[int]:
    """Nodes on the source side of a minimum cut.

    ``surplus`` is a node's capacity from the source less that to the sink; the
    common part always flows.  ``edges[i][j]`` is the capacity from i to j and
    there is one from j to i.  Flow is sent along shortest paths until no node
    with surplus reaches one with a deficit.
    """
    while True:
        came: dict[int, int] = {i: i for i, s in enumerate(surplus) if s > 0}
        queue, end = deque(came), None
        while queue:
            i = queue.popleft()
            if surplus[i] < 0:
                end = i
                break
            for j, capacity in edges[i].items():
                if capacity > 0 and j not in came:
                    came[j] = i
                    queue.append(j)
        if end is None:
            return set(came)
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(-surplus[end], surplus[path[-1]], *(edges[i][j] for j, i in zip(path, path[1:])))
        surplus[end] += flow
        surplus[path[-1]] -= flow
        for j, i in zip(path, path[1:]):
            edges[i][j] -= flow
            edges[j][i] += flow


def main_text(html: str | None) -> str:
    """The article's text of one page, one line per block; empty if there is none.

    Calling a block content costs what its surroundings and its share of link
    text say against it; calling it boilerplate costs what an enclosing article
    and its number of words say for it.  Parting two blocks costs extra if they
    follow each other, the more the closer they are in the page's tree, and if
    they are neighbours under one parent.  The cheapest labelling is a minimum cut.
    """
    blocks = blocks_of(html or "")
    surplus, edges = [], [{} for _ in blocks]

    def tie(i: int, j: int, weight: int) -> None:
        edges[i][j] = edges[i].get(j, 0) + weight
        edges[j][i] = edges[j].get(i, 0) + weight

    for i, (text, linked, element) in enumerate(blocks):
        outside, article = element.costs()
        words = min(MOST_WORDS, text.count(" ") + 1) * WORD_COST
        surplus.append(article + words - outside - LINK_COST * linked // max(len(text), linked))
        parent = element.parent or element
        if i:
            before = blocks[i - 1][2]
            a, b = element, before
            while a is not b:
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
            apart = element.depth + before.depth - 2 * a.depth
            tie(i - 1, i, NEIGHBOUR_WEIGHT // max(1, apart))
        if parent.last_block is not None:
            tie(parent.last_block, i, SIBLING_WEIGHT)
        parent.last_block = i
    kept = content_side(surplus, edges)
    return "\n".join(text for i, (text, _, _) in enumerate(blocks) if i in kept)


def extract_text(html: Column) -> Column:
    """The main text of whole pages; see :func:`main_text`.  Null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(html)
