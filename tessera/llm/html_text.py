"""Main text of web pages from text density along the page.

The standard library's parser turns a page into a stream of events, and those into lines, one per block of text.
Each line's ratio of text to tags is smoothed along the page with a Gaussian, and two-means clustering sets the
threshold between dense and thin lines. The element that holds all dense lines is the article. All of its text is
then returned, short lines included, with headings and paragraphs beside it, but for parts that are named as something
else. A name in a class or id does not count where it stands for most of the text, as on a wrapper "has-sidebar".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.words import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never article text.
SKIPPED = frozenset("head script style noscript template iframe object svg math canvas audio video map nav footer aside form menu dialog button select option textarea input".split())
#: Elements that an article may have as its own heading part, and pages as their banner.
BANNERS = frozenset(["header", "hgroup"])
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog menu menubar toolbar alert note".split())
#: Words in a class or id that name something else than the article.
NAMED = frozenset(
    "ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner sidebar aside rail nav navbar navigation menu breadcrumb breadcrumbs footer masthead "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search comment comments respond disqus replies "
    "share sharing social related recommended pagination pager widget toolbar hidden".split()
)
ARTICLES = frozenset(["article", "main"])
#: An element of the first set ends an open one of the second, as pages often leave these open.
_ENDS = {tag: frozenset(ended.split()) for tag, ended in {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}.items()}
_SCOPES = frozenset("ul ol dl table select article main section div body".split())
_WORD = re.compile(r"[a-z]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Text blocks that belong to the article when they stand beside its element.
_BESIDE = HEADINGS | frozenset("p blockquote pre".split())
#: What can hold an article; a dense paragraph stands for the nearest of these around it.
_HOLDERS = frozenset(["article", "main", "section", "div", "body", "html", ""])
SMOOTHING = 1.0
#: Elements nested deeper stand beside each other at this depth, as in browsers.
DEEPEST = 512


class Element:
    """``names`` are the words of class and id that name it as something else; ``outer`` is the nearest element around
    it that has such names, as far as the next article."""

    __slots__ = ("tag", "parent", "depth", "skipped", "article", "names", "outer")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, names: frozenset[str] = frozenset()):
        if parent and parent.depth == DEEPEST:
            parent = parent.parent
        self.tag, self.parent, self.skipped, self.names = tag, parent, skipped, names
        self.depth = parent.depth + 1 if parent else 0
        self.article = tag in ARTICLES or bool(parent and parent.article)
        self.outer: Element | None = None if tag in ARTICLES or not parent else parent if parent.names else parent.outer

    @property
    def named(self) -> Iterator[Element]:
        """The element itself and those around it, if they are named as something else."""
        element = self if self.names else self.outer
        while element:
            yield element
            element = element.outer

    @property
    def other(self) -> bool:
        return self.skipped or bool(self.names or self.outer)


class PageLines(HTMLParser):
    """Collects ``[text parts, tags, element]`` per block of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, False)
        self.lines: list[list] = [[[], 0, self.at]]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML, whatever their name; the parser knows only some."""
        return self.parse_bogus_comment(i)

    def _line(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 0, self.at])
        else:
            self.lines[-1][2] = self.at

    def _is_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED or tag in BANNERS and not self.at.article:
            return True
        if tag in ARTICLES or tag == "body" or tag == "html":
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
                return True
        return False

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        if tag in ARTICLES or tag == "body" or tag == "html":
            return frozenset()
        values = " ".join(value for name, value in attrs if name in ("class", "id") and value).lower()
        return frozenset(name for name in values.split() if not NAMED.isdisjoint(_WORD.findall(name)))

    def _close(self, tags: frozenset[str]) -> None:
        """Ends the nearest open element of these tags, unless it lies outside the present list, table or section."""
        element = self.at
        while element.parent and element.tag not in tags:
            if element.tag in _SCOPES:
                return
            element = element.parent
        if element.parent:
            self.at = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1][1] += 1
        if tag == "body":  # whatever the head left open
            while self.at.parent and self.at.tag != "html":
                self.at = self.at.parent
        elif tag not in INLINE:
            self._close(frozenset(["p"]))
            if tag in _ENDS:
                self._close(_ENDS[tag])
        if tag not in VOID:
            skipped, names = self.at.skipped or self._is_other(tag, attrs), self._names(tag, attrs)
            if tag in INLINE and skipped == self.at.skipped and (skipped or not names):
                return  # changes nothing about its text
            self.at = Element(tag, self.at, skipped, names)
        if tag not in INLINE or self.at.other != self.lines[-1][2].other:
            self._line()

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1][1] += 1
        element = self.at
        while element and element.tag != tag:
            element = element.parent
        if element and element.parent:
            self.at = element.parent
        if tag not in INLINE or self.at.other != self.lines[-1][2].other:
            self._line()

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.lines[-1][0].append(data)
        elif not data.isspace():
            self.lines[-1][0].append("")


def dense_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters of smoothed text-to-tag ratios."""
    ratios = lengths / np.maximum(tags, 1)
    reach = np.arange(-3, 4)
    weights = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(np.pad(ratios, 3), weights / weights.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        dense = smooth > (low + high) / 2
        if not dense.any() or dense.all():
            return np.ones(len(smooth), dtype=bool)
        if (low, high) == (now := (smooth[~dense].mean(), smooth[dense].mean())):
            break
        low, high = now
    return dense


def _mostly_named(lines: list[tuple[str, int, Element]]) -> set[str]:
    """Names that stand for two thirds of the dense text, or of that in articles if there is any."""
    lengths = np.array([len(text) for text, _, _ in lines])
    if not any(element.names or element.outer for _, _, element in lines) or not lengths.any():
        return set()
    dense = dense_lines(lengths, np.array([tags for _, tags, _ in lines])) & (lengths > 0)
    inside = dense & np.array([element.article for _, _, element in lines])
    chosen = np.flatnonzero(inside if inside.any() else dense).tolist()
    held: Counter[str] = Counter()
    for i in chosen:
        for name in {name for element in lines[i][2].named for name in element.names}:
            held[name] += int(lengths[i])
    return {name for name, n in held.items() if 3 * n >= 2 * int(lengths[chosen].sum())}


def _article_lines(lines: list[tuple[str, int, Element]]) -> list[tuple[str, int, Element]]:
    """The lines with the text of elements that are named as something else left out."""
    mostly, known = _mostly_named(lines), {None: False}
    ends = re.compile(r"[-_]|$")
    counts = lambda name: not any(name[: end.start()] in mostly for end in ends.finditer(name))
    kept, tags = [], 0
    for text, n, element in lines:
        chain = []
        for named in element.named:
            if named in known:
                break
            chain.append(named)
        for named in reversed(chain):
            known[named] = known[named.outer] or all(map(counts, named.names))
        other = known[element if element.names else element.outer]
        tags += n
        if text or not other:
            kept.append(("" if other else text, tags, element))
            tags = 0
    return kept


def _is_beside(element: Element, chosen: Element) -> bool:
    """Whether a line is a paragraph or heading next to the chosen element, or a heading in an element next to it."""
    block = element
    while block.parent and block.tag not in _BESIDE:
        block = block.parent
    around = block.parent
    return bool(around) and (around is chosen.parent or block.tag in HEADINGS and around.parent is chosen.parent)


def main_text(html: str | None) -> str:
    """The article of a page: white space within a block becomes one space, and one space joins blocks."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = _article_lines([(" ".join("".join(parts).split()), tags, element) for parts, tags, element in page.lines])
    lengths = np.array([len(text) for text, _, _ in lines])
    if not lengths.any():
        return ""
    dense = dense_lines(lengths, np.array([tags for _, tags, _ in lines])) & (lengths > 0)
    if not dense.any():
        dense = lengths > 0
    inside = dense & np.array([element.article for _, _, element in lines])
    if 10 * lengths[inside].sum() >= 8 * lengths[dense].sum():  # the page itself says where its article is
        dense = inside
    held: Counter[Element] = Counter()
    for i in np.flatnonzero(dense).tolist():
        element = lines[i][2]
        while element:
            held[element] += 1
            element = element.parent
    chosen = max((e for e, n in held.items() if n == dense.sum()), key=lambda e: e.depth)
    while chosen.tag not in _HOLDERS or chosen.article and chosen.parent.article:
        chosen = chosen.parent
    beside = lambda element: not chosen.article and _is_beside(element, chosen)
    return " ".join(text for text, _, element in lines if text and (_inside(element, chosen) or beside(element)))


def _inside(element: Element | None, outer: Element) -> bool:
    while element and element is not outer:
        element = element.parent
    return element is outer


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``page_id, url, html``.

    Null and empty pages, and pages without an article, give an empty text. Broken and deeply nested markup is read as
    browsers do, and pages of any length are read whole. Repeated rows give equal results, an empty table gives no
    rows and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    wanted = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return wanted.mapInArrow(extract, "page_id long, url string, text string")
