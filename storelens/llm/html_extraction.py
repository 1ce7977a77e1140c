"""Main text of web pages by tag-path ratios.

Text blocks with the same path of tags from the root belong to the same part of
the layout.  For each path the text length and the punctuation are summed and
set against its number of blocks and links; the ratios are smoothed over
neighbouring paths, fused, and compared with a threshold.  What passes marks the
content node: the article or main element around it, or else the element that holds
it together with its headline and lead.  All blocks in there make up the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.texts import read

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>[^>\"']*+(?:(?:\"[^\"<]*+\"|'[^'<]*+'|[\"'])[^>\"']*+)*+)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that start a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no article text.
APART = frozenset("nav footer aside form head menu dialog button select".split())
#: Class, id and role words of parts that hold no article text.
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promoted related replies reply respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Elements that can hold a whole article, unlike a list or a quote.
HOLDERS = frozenset("article body div main section".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


class _Piece(NamedTuple):
    element: int
    text: str
    is_link: bool


@dataclass
class _Block:
    element: int
    pieces: list[_Piece] = field(default_factory=list)


class _Page:
    """The elements of a page in document order, each with its parent and its last descendant.

    Elements and tag paths are numbers, so a page takes memory in proportion to its length
    however deep it is nested."""

    def __init__(self) -> None:
        self.tag, self.parent, self.last, self.path = [""], [0], [0], [0]
        #: The outermost article element around an element, and the outermost main one; -1 if in neither.
        self.article, self.main = [-1], [-1]
        self.apart_by_name, self.apart_by_tag = [False], [False]
        self.paths: dict[tuple[int, str], int] = {}
        #: The nearest element that can hold a whole article, from an element outwards; table cells can, too.
        self.near = [0]
        self.stack = [0]
        self.open = Counter()
        self.blocks = [_Block(0)]

    def start(self, tag: str, attrs: str) -> None:
        own, top = len(self.tag), self.stack[-1]
        named = _has_apart_name(attrs)
        self.tag.append(tag)
        self.parent.append(top)
        self.last.append(own)
        self.near.append(own if tag in HOLDERS or tag == "td" else self.near[top])
        self.path.append(self.paths.setdefault((self.path[top], tag), len(self.paths) + 1))
        for outermost, name in ((self.article, "article"), (self.main, "main")):
            outermost.append(own if outermost[top] < 0 and tag == name and not named else outermost[top])
        in_content = self.article[top] >= 0 or self.main[top] >= 0
        self.apart_by_name.append(named and tag not in ("html", "body"))
        self.apart_by_tag.append(tag in APART or (tag == "header" and not in_content))
        self.stack.append(own)
        self.open[tag] += 1

    def end_top(self) -> None:
        own = self.stack.pop()
        self.last[own] = len(self.tag) - 1
        self.open[self.tag[own]] -= 1

    def end(self, tag: str) -> None:
        while self.open[tag]:
            closed = self.tag[self.stack[-1]]
            self.end_top()
            if closed == tag:
                break

    def named(self, element: int) -> int:
        """The article element around ``element``, or else the main one; 0 if it is in neither."""
        return max(self.article[element] if self.article[element] > 0 else self.main[element], 0)

    def within(self, inner: int, outer: int) -> bool:
        return outer <= inner <= self.last[outer]

    def holder(self, element: int) -> int:
        return element if self.tag[element] in HOLDERS else self.near[self.parent[element]]

    def common(self, elements: set[int]) -> int:
        """The innermost element around all ``elements``."""
        low, high = min(elements), max(elements)
        while not self.within(high, low):
            low = self.parent[low]
        return low

    def apart(self) -> np.ndarray:
        """Which elements hold no article text.

        Names mislead: a wrapper round the whole page may be called after its sidebar.  So an
        element with most of the article, or of the text if no article is marked, stays."""
        size, in_article = np.zeros(len(self.tag) + 1), np.zeros(len(self.tag) + 1)
        for piece in (p for block in self.blocks for p in block.pieces):
            size[piece.element + 1] += len(piece.text)
            if self.article[piece.element] >= 0 or self.main[piece.element] >= 0:
                in_article[piece.element + 1] += len(piece.text)
        marked = in_article.any()
        total = np.cumsum(in_article if marked else size)
        last = np.array(self.last) + 1
        holds_most = 2 * (total[last] - total[np.arange(len(last))]) > total[-1]
        by_name, by_tag = np.array(self.apart_by_name), np.array(self.apart_by_tag)
        found = np.where(holds_most & (marked | ~by_tag | (np.array(self.tag) == "form")), False, by_name | by_tag)
        for element, parent in enumerate(self.parent):
            found[element] |= found[parent]
        return found


def _has_apart_name(attrs: str) -> bool:
    if not attrs or "=" not in attrs:
        return False
    names = " ".join("".join(m) for m in _NAMES.findall(attrs)).lower()
    return not APART_WORDS.isdisjoint(re.split(r"[^a-z]+", names))


def parse(text: str) -> _Page:
    """The elements of a page and its blocks of text."""
    page = _Page()
    at, link = 0, False

    def add(piece: str) -> None:
        if piece:
            page.blocks[-1].pieces.append(_Piece(page.stack[-1], piece, link))

    for token in _TOKEN.finditer(text):
        add(text[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            link = not token["close"]
        if token["close"]:
            page.end(tag)
        elif tag in BLOCKS - VOID:
            # A new block ends an open paragraph; a new item ends the item before it.
            top = page.tag[page.stack[-1]]
            if top == "p" or (top == tag and tag in ("li", "dd", "dt", "td", "th", "tr", "option")):
                page.end_top()
            page.start(tag, token["attrs"])
        elif tag not in VOID and (tag in APART or _has_apart_name(token["attrs"])):
            page.start(tag, token["attrs"])
        if tag in BLOCKS:
            page.blocks.append(_Block(page.stack[-1]))
        elif tag == "br":
            # Inline elements are part of their block; a line break is white space.
            add(" ")
    add(text[at:])
    while page.stack:
        page.end_top()
    return page


def _smooth(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


class _Text(NamedTuple):
    """A block without its apart pieces; ``linked`` counts the characters in links."""

    element: int
    text: str
    linked: int


def _texts(page: _Page) -> list[_Text]:
    apart, found = page.apart(), []
    for block in page.blocks:
        pieces = [p for p in block.pieces if not apart[p.element]]
        text = " ".join(html.unescape("".join(p.text for p in pieces)).split())
        if text:
            found.append(_Text(block.element, text, sum(len(p.text) for p in pieces if p.is_link)))
    return found


def _strong_paths(page: _Page, texts: list[_Text]) -> set[int]:
    """The tag paths with the most text and punctuation for their blocks and links."""
    order: dict[int, int] = {}
    for t in texts:
        order.setdefault(page.path[t.element], len(order))
    length, marks, count = (np.zeros(len(order)) for _ in range(3))
    named = np.zeros(len(order), bool)
    for t in texts:
        i = order[page.path[t.element]]
        length[i] += max(0, len(t.text) - t.linked)
        marks[i] += len(_PUNCTUATION.findall(t.text))
        count[i] += 1
        named[i] |= page.named(t.element) > 0
    fused = _smooth(length / count) * (1 + _smooth(marks / count)) * np.sqrt(count)
    if named.any():
        fused = np.where(named, fused, 0)
    return {p for p, i in order.items() if fused[i] >= max(fused.mean(), fused.max() / 2) and fused[i] > 0}


def extract_text(page: str | None) -> str:
    """The article of an HTML page, one line for each block; empty if there is none.

    It is the marked article with most of the strong paths' text or, where none is marked,
    the element around all of that text, each with the headline and lead before it."""
    tree = parse(page or "")
    texts = _texts(tree)
    paths = _strong_paths(tree, texts) if texts else set()
    if not paths:
        return ""
    weight: dict[int, int] = defaultdict(int)
    for t in texts:
        if tree.path[t.element] in paths:
            weight[t.element] += len(t.text)
    in_named: dict[int, int] = defaultdict(int)
    for element, length in weight.items():
        in_named[tree.named(element)] += length
    in_named.pop(0, None)
    if in_named:
        core = max(in_named, key=in_named.get)
        # Beside an article element, only the main element around it can have more of the article.
        outermost = tree.main[core] if tree.main[core] > 0 else core
    else:
        core, outermost = tree.holder(tree.common(set(map(tree.holder, weight)))), 0

    def is_headline(t: _Text) -> bool:
        return re.fullmatch("h[1-6]", tree.tag[t.element]) is not None

    def is_menu(t: _Text) -> bool:
        return not is_headline(t) and 2 * t.linked > len(t.text)

    node = core
    for t in texts:
        if tree.within(t.element, core):
            break
        around = tree.holder(t.element)
        is_lead = is_headline(t) or _PUNCTUATION.search(t.text)
        if is_lead and not is_menu(t) and tree.within(node, around) and tree.within(around, outermost):
            node = around
    return "\n".join(
        t.text for t in texts if tree.within(t.element, core) or (tree.within(t.element, node) and not is_menu(t))
    )


@F.pandas_udf(T.StringType())
def article_text(pages: pd.Series) -> pd.Series:
    return pages.map(extract_text).astype(object)


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    A NULL or empty page, or one without an article, gives an empty text.  Each
    row is handled on its own, so repeated rows give repeated results.
    """
    texts = pages.select("page_id", "url", F.coalesce(article_text("html"), F.lit("")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(read(spark, data_dir, "pages"))
