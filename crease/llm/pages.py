"""The main text of web pages, by classifying flat text blocks.

A page is read into a flat list of blocks: text between two block-level tags.
Each block is described by its words, the share of them inside links, the same
two numbers of its neighbours, and by where it stands.  A decision tree, trained
on a small labelled table of such descriptions, tells article blocks from the
rest.

Class and id names count unless they would leave out most of a page's prose;
then they are ignored.  Navigation, footers, asides and comments are never
article text, nor is a form that does not hold most of the page's prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr""".split())
# Elements whose content is never text of the page.
UNSEEN = set("""script style noscript template head title svg math canvas object iframe video audio map select option button textarea input dialog menu""".split())
# Elements that may stand in a head; any other one, and any text, ends it.
IN_HEAD = set("title style script noscript template base basefont bgsound link meta noframes".split())
FORMS = set("form fieldset".split())
# Elements whose end tag may be left out: those that a start tag ends, and those that shield them.
BLOCKS = set("""address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
SHIELDS = set("html body table td th caption button object template".split())
ITEM_SHIELDS = SHIELDS | (BLOCKS - {"address", "div", "p"})
ENDS = {"li": ({"li"}, ITEM_SHIELDS), "dt": ({"dt", "dd"}, ITEM_SHIELDS), "dd": ({"dt", "dd"}, ITEM_SHIELDS),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "option": ({"option"}, {"select"})}
ASIDE = set("nav footer aside".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu toolbar".split())
# Words in class and id names that mark page furniture.
FURNITURE = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
cookies consent gdpr notice alert warning newsletter subscribe subscription signup login sidebar related recommended
recommendations share sharing social menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer
masthead copyright disclaimer comment comments respond replies reply disqus popup modal overlay widget toolbar
skip hidden""".split())
REMARKS = set("comment comments respond replies reply disqus".split())
ARTICLE = set("article story post entry content main body text".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Where a block stands.
FURNISHED, NAMED, OUTSIDE, FREE, INSIDE = range(5)
PROSE_WORDS = 25


@dataclass
class Block:
    text: str
    place: int
    words: int = 0
    linked: int = 0
    in_form: bool = False

    @property
    def link_share(self) -> float:
        return self.linked / self.words if self.words else 0.0


@dataclass
class _Open:
    tag: str
    unseen: bool
    furnished: bool
    named: bool
    inside: bool
    linked: bool
    in_form: bool


@dataclass
class _Reader(HTMLParser):
    """Collects the blocks of one page; tolerates tags that are never closed or never opened."""
    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", False, False, False, False, False, False)]
        self.open: dict[str, int] = {}
        self.parts: list[tuple[str, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        if self.open.get("head") and (tag in ("html", "body") or (self.stack[-1].tag == "head" and tag not in IN_HEAD)):
            self.handle_endtag("head")
        if tag in BLOCKS:
            self._end({"p"}, SHIELDS)
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            return
        up, named = self.stack[-1], {k: v or "" for k, v in attrs}
        names = {p.lower() for p in _NAME_PART.findall(f"{named.get('class', '')} {named.get('id', '')}")}
        root = tag in ("html", "body")
        article = tag in ("article", "main") or (not root and bool(names & ARTICLE))
        called = not root and bool(names & FURNITURE) and not (article and not names & {"comment", "comments", "related"})
        furniture = tag in ASIDE or named.get("role", "").lower() in ROLES or (called and bool(names & REMARKS))
        header = (tag == "header" or "header" in names) and not up.inside and not root and not article
        unseen = tag in UNSEEN or "hidden" in named or named.get("aria-hidden") == "true" or bool(
            re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", named.get("style", "")))
        self.stack.append(_Open(tag, up.unseen or unseen, up.furnished or furniture or header,
                                up.named or called, up.inside or article, up.linked or tag == "a",
                                up.in_form or tag in FORMS))
        self.open[tag] = self.open.get(tag, 0) + 1

    def _end(self, tags: set[str], shields: set[str]) -> None:
        """End the nearest open element of ``tags``, unless one of ``shields`` lies between."""
        for held in reversed(self.stack):
            if held.tag in tags:
                return self.handle_endtag(held.tag)
            if held.tag in shields:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        while self.open.get(tag, 0):
            closed = self.stack.pop().tag
            self.open[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag == "head" and data.strip():
            self.handle_endtag("head")
        if not self.stack[-1].unseen:
            self.parts.append((data, self.stack[-1].linked))

    def flush(self) -> None:
        """End the current block, if it holds any text."""
        text = " ".join("".join(t for t, _ in self.parts).split())
        if text:
            at = self.stack[-1]
            place = FURNISHED if at.furnished else NAMED if at.named else INSIDE if at.inside else OUTSIDE
            linked = sum(len(t.split()) for t, link in self.parts if link)
            self.blocks.append(Block(text, place, text.count(" ") + 1, linked, at.in_form))
        self.parts = []


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order; none for null."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    found = reader.blocks
    # a form around the page holds its prose; any other one is there to be filled in
    if _prose(b for b in found if b.in_form) <= _prose(b for b in found if not b.in_form):
        found = [b for b in found if not b.in_form]
    _drop_misleading_marks(found)
    return found


def _prose(found: Iterable[Block]) -> int:
    """Words in long blocks with few links."""
    return sum(b.words for b in found if b.words >= PROSE_WORDS and b.link_share < 0.5)


def _drop_misleading_marks(found: list[Block]) -> None:
    """Free the blocks of a page without a marked article, and those whose marks leave out most of its prose."""
    marked = sum(b.words for b in found if b.place == INSIDE)
    prose = {place: _prose(b for b in found if b.place == place) for place in (NAMED, OUTSIDE)}
    freed = set()
    if not marked or prose[OUTSIDE] > 3 * marked:
        freed |= {OUTSIDE, INSIDE}
    if prose[NAMED] > marked + prose[OUTSIDE]:
        freed.add(NAMED)
    for b in found:
        b.place = FREE if b.place in freed else b.place


def features(found: list[Block]) -> np.ndarray:
    """Per block: place, then words and link share of the block, the one before and the one after."""
    own = np.array([(b.words, b.link_share) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([np.array([[b.place] for b in found], float).reshape(-1, 1), own,
                      np.vstack([edge, own])[:-1] if len(own) else own,
                      np.vstack([own, edge])[1:] if len(own) else own])


# Blocks judged by hand: place, words and link share of the block, of the one before
# and of the one after, and whether it belongs to the article.
LABELLED = """
furnished 1 1.0  0 0.0  1 1.0  no
furnished 6 1.0  1 1.0  40 0.0  no
furnished 9 0.0  6 1.0  12 0.0  no
furnished 80 0.0  9 0.0  60 0.0  no
furnished 35 0.1  70 0.0  0 0.0  no
furnished 220 0.0  90 0.0  5 0.0  no
furnished 6 1.0  90 0.0  6 1.0  no
named 1 1.0  0 0.0  1 1.0  no
named 9 0.0  6 1.0  12 0.0  no
named 16 0.0  6 1.0  90 0.0  no
named 12 0.0  70 0.0  80 0.0  no
named 20 0.0  80 0.0  120 0.0  no
named 45 0.0  3 0.0  2 1.0  no
named 70 0.1  4 0.0  1 1.0  no
named 60 0.7  50 0.0  60 0.0  no
named 120 0.8  8 1.0  9 1.0  no
named 40 0.0  60 0.0  70 0.0  no
named 80 0.0  9 0.0  60 0.0  no
named 50 0.0  70 0.0  4 1.0  no
named 130 0.0  3 0.0  2 1.0  no
named 220 0.0  90 0.0  5 0.0  no
named 80 0.0  60 0.0  0 0.0  no
named 6 1.0  90 0.0  6 1.0  no
named 30 0.0  5 0.0  0 0.0  no
outside 4 0.0  6 1.0  9 0.0  no
outside 12 0.0  80 0.0  0 0.0  no
outside 20 0.0  5 1.0  5 1.0  no
outside 3 1.0  3 1.0  3 1.0  no
outside 60 0.8  30 0.0  40 0.0  no
outside 90 0.7  3 1.0  3 1.0  no
outside 40 0.0  60 0.0  50 0.0  yes
outside 60 0.0  4 0.0  12 0.0  yes
outside 150 0.1  30 0.0  6 0.5  yes
outside 45 0.0  5 1.0  70 0.0  yes
outside 80 0.0  60 0.0  0 0.0  yes
outside 70 0.0  3 1.0  2 1.0  yes
outside 6 1.0  90 0.0  6 1.0  no
outside 6 1.0  90 0.0  0 0.0  no
inside 9 0.0  6 1.0  80 0.0  yes
inside 1 0.0  45 0.0  30 0.0  yes
inside 2 0.0  1 0.0  1 0.0  yes
inside 120 0.0  9 0.0  1 0.0  yes
inside 30 0.2  60 0.0  8 0.0  yes
inside 5 1.0  70 0.0  90 0.0  yes
inside 400 0.0  0 0.0  0 0.0  yes
inside 1 0.0  60 0.0  1 1.0  yes
inside 3 0.0  1 1.0  3 1.0  yes
inside 6 0.0  2 1.0  5 0.0  yes
inside 20 0.0  0 0.0  4 1.0  yes
inside 33 0.0  4 1.0  7 0.9  yes
inside 2 1.0  5 0.0  0 0.0  yes
inside 4 0.0  8 1.0  0 0.0  yes
inside 8 1.0  8 1.0  8 1.0  no
inside 3 1.0  3 1.0  3 1.0  no
inside 14 0.7  3 1.0  2 1.0  no
inside 4 1.0  60 0.0  4 1.0  no
inside 4 1.0  4 1.0  60 0.0  no
inside 5 1.0  6 1.0  0 0.0  no
inside 6 1.0  90 0.0  6 1.0  no
inside 8 1.0  60 0.0  40 0.0  yes
inside 9 1.0  30 0.0  20 0.0  yes
inside 12 0.8  20 0.0  0 0.0  yes
inside 3 1.0  9 0.0  6 0.0  yes
inside 40 0.5  10 0.0  30 0.0  yes
free 1 1.0  0 0.0  1 1.0  no
free 2 1.0  1 1.0  2 1.0  no
free 1 0.0  0 0.0  60 0.0  no
free 1 0.0  0 0.0  5 0.0  no
free 5 0.8  3 1.0  4 1.0  no
free 12 0.7  40 0.0  9 0.9  no
free 25 0.6  8 1.0  6 1.0  no
free 40 0.5  30 0.0  50 0.0  no
free 6 1.0  90 0.0  6 1.0  no
free 6 1.0  90 0.0  0 0.0  no
free 3 0.0  2 1.0  2 1.0  no
free 4 0.0  0 0.0  3 1.0  no
free 5 0.0  4 0.0  2 0.5  no
free 6 0.0  5 0.0  0 0.0  no
free 7 0.0  3 1.0  4 0.0  no
free 8 0.0  2 1.0  60 0.0  yes
free 6 0.0  40 0.0  75 0.0  yes
free 2 0.0  30 0.0  55 0.0  yes
free 1 0.0  90 0.0  20 0.0  yes
free 3 0.0  25 0.0  80 0.1  yes
free 20 0.0  8 0.0  45 0.0  yes
free 35 0.0  20 0.0  3 0.0  yes
free 60 0.1  35 0.0  2 1.0  yes
free 110 0.0  3 1.0  90 0.0  yes
free 45 0.2  60 0.0  70 0.0  yes
free 300 0.0  0 0.0  0 0.0  yes
free 22 0.0  0 0.0  0 0.0  yes
free 28 0.0  5 1.0  4 1.0  yes
"""
PLACES = {"furnished": FURNISHED, "named": NAMED, "outside": OUTSIDE, "free": FREE, "inside": INSIDE}


def labelled() -> tuple[np.ndarray, np.ndarray]:
    """The labelled table as features and answers."""
    rows = [line.split() for line in LABELLED.strip().splitlines()]
    return (np.array([[PLACES[r[0]], *map(float, r[1:-1])] for r in rows]),
            np.array([r[-1] == "yes" for r in rows]))


@dataclass
class Tree:
    """A node that asks whether a feature is at most a bound; a leaf has no feature."""
    answer: bool
    feature: int = -1
    bound: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(x), self.answer)
        return np.where(x[:, self.feature] <= self.bound, self.low.predict(x), self.high.predict(x))


def grow(x: np.ndarray, y: np.ndarray, depth: int = 8) -> Tree:
    """A decision tree that splits where the Gini impurity falls most."""
    node = Tree(bool(y.mean() >= 0.5))
    if depth == 0 or y.all() or not y.any():
        return node
    best = len(y) * 2 * y.mean() * (1 - y.mean()) - 1e-9
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= bound
            impurity = sum(len(part) * 2 * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if impurity < best:
                best, node.feature, node.bound = impurity, feature, float(bound)
    if node.feature >= 0:
        low = x[:, node.feature] <= node.bound
        node.low, node.high = grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)
    return node


def main_text(html: str | None, tree: Tree) -> str:
    """The article's blocks joined by single spaces."""
    found = blocks(html)
    keep = tree.predict(features(found))
    return " ".join(b.text for b, k in zip(found, keep) if k)


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text`` added, from each row's whole ``html``; empty for null and for pages without article."""
    tree = grow(*labelled())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(html, tree) for html in pages], dtype=object)

    return pages.withColumn("main_text", extracted("html"))
