"""Main text of web pages.

The page is read as a stream of parser events and cut into lines, one per block of text.
Each line has a text-to-tag ratio: its characters outside links over its tags. The ratios are smoothed with a Gaussian and
split by a threshold; lines above it mark the content, and the article or container around them is kept whole, so that
short paragraphs, sections and table cells aren't lost. Parts that are never main text, such as menus and forms, don't take part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements beside the main text.
ASIDE = frozenset("""
head title script style noscript template nav header footer aside form button select option textarea label
dialog menu iframe object svg canvas audio video map
""".split())
# Roles of such parts.
ASIDE_ROLES = frozenset("banner complementary contentinfo navigation search menu menubar dialog alertdialog alert form".split())
ADVERTS = frozenset("ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion".split())
# Words that name such parts at the end of a class or id, as in "site-footer", or before a word for a box, as in "comment-list".
ASIDE_NAMES = ADVERTS | frozenset("""
banner comment comments disqus replies reply cookie cookies consent notice notices alert popup modal newsletter subscribe
signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination footer header masthead related recommended share
sharing social widget toolbar skip legal copyright search
""".split())
BOXES = frozenset("""
area bar block bottom box buttons container content form group inner items left links list main outer panel posts right section slot thread top
unit wrap wrapper
""".split())
# Words at the start that say what a page has or lacks, as in "with-sidebar".
ABOUT = frozenset("with without no not has have is hide show".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the second kind ends an open element of the first.
CLOSED_BY = {
    "p": frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article blockquote pre hr main nav header footer aside form figure address".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
# A region is the nearest of these around a line.
REGIONS = frozenset("html body main article section div td center".split())
# Regions that pages name as their content.
CONTENT = frozenset(["article", "main"])


def names_aside(name: str, nouns: frozenset) -> bool:
    """Whether a whole class name or id stands for a part beside the main text."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if w]
    if not words or words[0] in ABOUT:
        return False
    while len(words) > 1 and words[-1] in BOXES:
        words.pop()
    return words[-1] in nouns


def beside(tag: str, attrs: dict) -> bool:
    """Whether an element is beside the main text: by its kind, because it is hidden, or by its role and names.

    Headings and the regions that hold the page's content aren't judged by their names, nor sections by their ids, which are often made from
    the heading's text. Of inline elements only adverts are named.
    """
    if tag in ASIDE or "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    if tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False
    names = (attrs.get("class") or "").split()
    if tag in INLINE:
        return any(names_aside(n, ADVERTS) for n in names)
    if tag != "section":
        names.append(attrs.get("id") or "")
    return (attrs.get("role") or "").lower() in ASIDE_ROLES or any(names_aside(n, ASIDE_NAMES) for n in names)


@dataclass
class Line:
    """A block of text: its words, its region, and what its ratio is made of."""

    region: int
    text: list[str]
    tags: int = 1
    linked: int = 0

    @property
    def words(self) -> str:
        return " ".join("".join(self.text).split())


class Lines(HTMLParser):
    """Collects the lines of a page outside the parts that are never main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # name, beside the main text, region
        self.lines, self.links = [Line(0, [])], 0
        # Of each region, numbered as they open: its name, the region around it, and the outermost article or main it is in, or 0.
        self.names, self.around, self.content = [""], [0], [0]

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def _cut(self) -> None:
        if self.lines[-1].text:
            self.lines.append(Line(0, []))
        self.lines[-1].region = self._state()[1]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while self.open and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        aside, region = self._state()
        aside = aside or beside(tag, dict(attrs))
        if tag not in INLINE:
            if tag in REGIONS:
                self.names.append(tag)
                self.around.append(region)
                region, outer = len(self.names) - 1, self.content[region]
                self.content.append(outer or (region if tag in CONTENT else 0))
        if tag not in VOID:
            self.open.append((tag, aside, region))
        self.links += tag == "a"
        if tag in INLINE:
            self.lines[-1].tags += 1
        else:
            self._cut()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == tag:
                del self.open[i:]
                break
            if tag in INLINE and name not in INLINE:
                break
        if tag not in INLINE:
            self._cut()

    def handle_data(self, data: str) -> None:
        if not self._state()[0] and (data.strip() or self.lines[-1].text):
            self.lines[-1].text.append(data)
            self.lines[-1].region = self._state()[1]
            self.lines[-1].linked += len(data) if self.links else 0


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Each value averaged with its neighbours by a Gaussian; ends count their own side only."""
    reach = max(1, int(3 * sigma))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[middle] / np.convolve(np.ones(len(ratios)), weights)[middle]


def container(around: list[int], regions: set[int]) -> int:
    """The innermost region that holds all of ``regions``."""
    low, high = min(regions), max(regions)
    while low != high:  # an outer region has a smaller number than those in it
        low, high = sorted((low, around[high]))
    return low


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 0.3) -> str:
    """The main text of a page, blocks joined by a space; empty if there is none.

    Lines whose smoothed ratio reaches ``threshold`` times the usual ratio mark the content; a line of nothing but links never
    does. The usual ratio is the mean, or the median of lines with text if that is less, so that one long line can't raise it.
    If most of the marked text is in an ``article`` or ``main``, all lines of the outermost ones are kept, and marked regions beside them.
    Otherwise all lines of the innermost region around the marked ones are kept, but for divisions of nothing but links
    before or after all text, which are menus.
    """
    html = html or ""
    if (cut := html.rfind("<")) > html.rfind(">") and html[cut + 1:cut + 2].isalpha():
        html = html[:cut]  # the page ends within a tag
    parser = Lines()
    parser.feed(html)
    parser.close()
    lines = [(line, words) for line in parser.lines if (words := line.words)]
    if not lines:
        return ""
    ratios = np.array([max(0, len(words) - line.linked) / line.tags for line, words in lines])
    if not ratios.any():
        return ""
    usual = min(ratios.mean(), np.median(ratios[ratios > 0]))
    marked = [lines[i] for i in np.flatnonzero((smoothed(ratios, sigma) >= threshold * usual) & (ratios > 0))]
    regions = {line.region for line, _ in marked}
    named = {parser.content[region] for region in regions} - {0}
    if 2 * sum(len(words) for line, words in marked if parser.content[line.region]) >= sum(len(words) for _, words in marked):
        return " ".join(words for line, words in lines if line.region in regions or parser.content[line.region] in named)
    inside = [False] * len(parser.around)
    inside[container(parser.around, regions)] = True
    for region, outer in enumerate(parser.around):
        inside[region] |= inside[outer]
    held = [(line, words, ratio > 0) for (line, words), ratio in zip(lines, ratios) if inside[line.region]]
    texts = [i for i, (_, _, text) in enumerate(held) if text]
    return " ".join(words for i, (line, words, _) in enumerate(held)
                    if texts[0] <= i <= texts[-1] or line.region in regions or parser.names[line.region] == "td")


def extract(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Adds the main text of every page as column ``into``, replacing one of that name.

    A null or empty page has an empty text; repeated rows are read each for itself.
    """
    @F.pandas_udf("string")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn(into, read(F.col(html)))
