"""The main text of web pages.

The standard library's parser streams a page's tags and text, which become lines,
one per block of the page.  A line's ratio is its text length per tag.  Ratios are
smoothed with a Gaussian over neighbouring lines and parted by a threshold, as
articles are long lines with few tags and menus the reverse.  The element that
holds all lines above the threshold holds the article; all of its lines are kept,
short ones too, and so are blocks beside it that aren't just links.

Forms and elements named like a sidebar or an advert are left out, unless they hold
most of the text: then they are wrappers of the whole page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text isn't part of an article.
ASIDE = frozenset("script style noscript template head nav footer aside button select textarea iframe svg menu dialog".split())
#: Words in a class, id or role that mark such elements.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|nav\w*|menu|"
    r"breadcrumbs?|sidebar|footer|comments?|replies|respond|disqus|sharing|complementary|contentinfo)(?:$|[\s_-])|"
    # these begin subjects too, such as side-effects
    r"(?:notice|side|related|share|social)(?:$|\s|[_-](?:area|articles?|bar|block|box|buttons?|col|icons?|inner|items?|links?|list|media|menu|nav|news|panel|posts?|"
    r"section|stories|this|widget|wrap)))",
    re.I,
)
#: Parts of a class that tell how a page is laid out, not what the element is.
LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|no|with)[-_]\S*", re.I)
#: Words that mark what readers wrote.
READER_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
#: A line of so many characters is running text.
LONG = 80
#: Elements that may hold an article.
HOLDERS = frozenset("article main section div body td".split())
#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when their like begins.
UNNESTED = frozenset("p li dt dd tr td th option".split())


class Line(NamedTuple):
    text: str
    tags: int
    inner: int  # number of the innermost element around it; 0 is the page
    linked: bool  # all of its words are links
    block: int  # a block has several lines if parts of it may be left out
    spaces: tuple[bool, bool]  # whether white space was before and after it


@dataclass(slots=True)
class Element:
    """An element that may hold an article or be left out.  It holds the lines from ``first`` up to ``end``.

    ``doubtful`` and ``article`` number the innermost elements around it, itself included,
    that are left out unless they hold most of the text, and that are articles.
    """

    kind: str
    outer: int
    first: int
    end: int = -1
    doubtful: int = 0
    article: int = 0
    by_readers: bool = False


class PageLines(HTMLParser):
    """Lines of a page, without those of elements that are never part of an article.

    Every step takes about the same time however many elements are open.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", 0, 0)]
        self.open: list[tuple[str, bool, int]] = []  # name, hidden, innermost numbered element
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each name stands
        self.text: list[str] = []
        self.tags = self.hidden = self.links = self.block = 0
        self.linked, self.space = True, False

    def inner(self, depth: int) -> int:
        """The innermost numbered element of the ``depth`` outermost open ones."""
        return self.open[depth - 1][2] if depth else 0

    def flush(self, ends: bool = True) -> None:
        """End a line, and its block too unless the next line goes on with it."""
        whole = "".join(self.text)
        if text := " ".join(whole.split()):
            spaces = self.space or whole[0].isspace(), whole[-1].isspace()
            self.lines.append(Line(text, self.tags, self.inner(len(self.open)), self.linked, self.block, spaces))
            self.tags, self.space = 0, False
        self.space = not ends and (self.space or bool(whole) and not text)
        self.block += ends
        self.text, self.linked = [], True

    def handle_starttag(self, tag, attrs):
        if tag in UNNESTED:
            self.end(tag, HOLDERS | {"ul", "ol", "dl", "table"})
        if tag == "body":
            self.end("head")
        if tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE:
            if tag not in EMPTY:
                self.end("label", HOLDERS)
            self.flush()
        self.tags += 1
        if tag in EMPTY:
            return
        aside = tag in ASIDE or tag == "header" and not self.places["article"] or tag == "label" and bool(self.places["form"])
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        named = tag not in ("html", "body", "article", "main") and ASIDE_NAMES.search(names) and ASIDE_NAMES.search(LAYOUT_NAMES.sub("", names))
        if named and tag in INLINE:
            self.flush(ends=False)
        number = outer = self.inner(len(self.open))
        if tag in HOLDERS or tag == "form" or named:
            number, around = len(self.elements), self.elements[outer]
            element = Element(tag, outer, len(self.lines), doubtful=around.doubtful, article=around.article)
            if tag == "form" or named:
                element.doubtful, element.by_readers = number, bool(READER_NAMES.search(names))
            if tag in ("article", "main"):
                element.article = number
            self.elements.append(element)
        self.places[tag].append(len(self.open))
        self.open.append((tag, aside, number))
        self.hidden += aside
        self.links += tag == "a"

    def end(self, tag: str, within=frozenset()) -> None:
        """Close the innermost open ``tag`` and what is open in it, unless an element of ``within`` lies between."""
        if not self.places[tag]:
            return
        depth = self.places[tag][-1]
        if any(self.places[name] and self.places[name][-1] > depth for name in within):
            return
        number, outer = self.inner(len(self.open)), self.inner(depth)
        if tag not in INLINE or number != outer:
            self.flush(ends=any(name not in INLINE for name, _, _ in self.open[depth:]))
        while number != outer:
            self.elements[number].end = len(self.lines)
            number = self.elements[number].outer
        for name, aside, _ in self.open[depth:]:
            self.places[name].pop()
            self.hidden -= aside
            self.links -= name == "a"
        del self.open[depth:]

    def handle_endtag(self, tag):
        self.tags += 1
        self.end(tag, HOLDERS if tag in INLINE or tag in UNNESTED else frozenset())

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            if self.linked and not self.links and any(map(str.isalnum, data)):
                self.linked = False

    def close(self) -> None:
        super().close()
        self.flush()
        for element in self.elements:
            if element.end < 0:
                element.end = len(self.lines)

    def shown(self) -> dict[int, Line]:
        """The lines outside of doubtful elements, or in such that hold more text than is outside of all; by place."""
        before = [0, *accumulate(len(line.text) for line in self.lines)]
        size = {n: before[e.end] - before[e.first] for n, e in enumerate(self.elements) if n and e.doubtful == n and e.end > e.first}
        own = defaultdict(list)  # lines by the innermost doubtful element
        for i, line in enumerate(self.lines):
            own[self.elements[line.inner].doubtful].append(i)
        shown, total, first_long = set(), 0, len(self.lines)
        low, high = 0, len(self.lines)  # the lines that lie in every article that has a line shown

        def show(n: int) -> None:
            nonlocal total, first_long, low, high
            shown.add(n)
            for i in own[n]:
                total += len(self.lines[i].text)
                if len(self.lines[i].text) >= LONG:
                    first_long = min(first_long, i)
                if article := self.elements[self.lines[i].inner].article:
                    low, high = max(low, self.elements[article].first), min(high, self.elements[article].end)

        show(0)
        for n in sorted(size, key=lambda n: (-size[n], n)):  # an element comes before those in it
            element = self.elements[n]
            if size[n] <= total:
                break
            # what readers wrote follows an article, however short that is
            if element.by_readers and first_long < element.first:
                continue
            # an advert or sidebar beside an article, however long, isn't a wrapper
            if element.kind != "form" and not low <= element.first < high:
                continue
            if self.elements[element.outer].doubtful in shown:
                show(n)
        lines, tags = {}, 0
        for i, line in enumerate(self.lines):
            tags += line.tags
            if self.elements[line.inner].doubtful in shown:
                lines[i] = line._replace(tags=tags)
                tags = 0
        return lines

    def around(self, first: int, last: int) -> list[Element]:
        """The elements that hold both of these lines, outermost first."""
        number, found = self.lines[first].inner, []
        while number:
            element = self.elements[number]
            if element.end > last:
                found.append(element)
            number = element.outer
        return found[::-1]


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the cluster of high text-to-tag ratios, after Gaussian smoothing."""
    reach = int(np.ceil(3 * sigma))
    weight = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    around = np.convolve(ratios, weight)[reach : len(ratios) + reach]
    smooth = around / np.convolve(np.ones(len(ratios)), weight)[reach : len(ratios) + reach]
    return smooth >= min(smooth.std(), smooth.max())


def joined(lines: list[Line]) -> str:
    """The text of ``lines``, with a line feed between blocks."""
    parts, last = [], None
    for line in lines:
        if last is not None:
            parts.append("\n" if line.block != last.block else " " if last.spaces[1] or line.spaces[0] else "")
        parts.append(line.text)
        last = line
    return "".join(parts)


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty if the page has no text outside of menus and the like."""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.shown()
    if not lines:
        return ""
    size = np.array([len(line.text) for line in lines.values()], float)
    chosen = content_lines(size / np.maximum([line.tags for line in lines.values()], 1))
    content = [i for i, content in zip(lines, chosen) if content]
    around = page.around(content[0], content[-1])
    articles = [i for i, element in enumerate(around) if element.kind in ("article", "main")]
    depth = articles[0] if articles else len(around) - 1
    if depth < 0:
        return joined(list(lines.values()))
    inside, beside = around[depth], around[max(depth - 1, 0)]
    return joined([line for i, line in lines.items() if inside.first <= i < inside.end or not line.linked and beside.first <= i < beside.end])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) if html else "" for html in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page: ``keep`` columns, ``text`` and ``n_chars``, a row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out (a form or sidebar that holds most of the text is none), character references decoded, white space within a block
    made one space, and blocks joined by line feeds in page order.  A null or empty
    page gives an empty text.  Markup may be broken or cut off.  No shuffle.
    """
    rows = pages.select(F.struct(*keep).alias("row"), F.col(html_col).alias("html"))
    texts = rows.mapInArrow(_extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return texts.select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
