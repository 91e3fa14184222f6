"""Main text of web pages from the density of text among tags.

The standard library's streaming parser turns a page into *lines*: the text
between block-level tags, each with the number of tags met since the line
before.  A line's text-to-tag ratio is high in running text and low in menus.
Gaussian smoothing along the page lifts short lines amid long ones, and a
two-means threshold on the smoothed ratios separates content from the rest.
What the markup itself names as a menu, header, footer, sidebar, notice,
advert, form or comment does not count as content.  A form, or a word in a
class or id, may also stand on an element around the article; it is ignored
there if the element holds more dense text than the rest of the page.

The article is the innermost element that holds most of the content found (an
``article`` or ``main`` where one does), with all lines in it that the markup does not rule out, so that short paragraphs stay.
Content found elsewhere stays as well, with the other lines of its container.

Null and empty pages, and pages without running text, have the empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwise.llm.columns import add_columns

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is no part of the article.
SKIPPED = frozenset(
    "annotation aside button canvas datalist dialog footer head iframe input label menu nav noscript object option script select style "
    "svg template textarea title video audio".split())
#: Elements that may hold an article's blocks; "" is the page itself.
HOMES = frozenset(["", "body", "center", "div", "html", "section", "table", "tbody", "td", "tr"])
#: Roles and words in class or id that mark an element as no part of the article.
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notification overlay pagination popup promo promoted promotion related "
    "replies respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Those of them that also count in an id inside an article.  Others may well come from a heading there.
NAMED_INSIDE = frozenset(
    "ad ads advert adverts advertisement advertising comment comments consent disqus newsletter promo replies respond signup sponsor "
    "sponsored subscribe".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An end tag that is not written: opening one of these closes an open one of the set.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Text of an element: kept; lines of their own that are no content; or gone, as it stands amid a line.
KEPT, LINES_OUT, DROPPED = range(3)


@dataclass
class Line:
    """A block's text, the tags before it, the innermost element around it and whether it may be content.

    ``mark`` is the innermost element whose name rules the line out, or 0.
    """

    text: str
    tags: int
    element: int
    open: bool
    mark: int = 0


@dataclass
class Mark:
    """An element ruled out by its name: the next such one around it, and whether the name says nothing else."""

    outer: int
    plain: bool


class Elements:
    """A page's elements, numbered as they open: ``names`` and ``parents``.

    Those inside an element follow it without a gap, so two numbers tell
    whether one holds another.
    """

    def __init__(self) -> None:
        self.names, self.parents = [""], [0]

    def add(self, name: str, parent: int) -> int:
        self.names.append(name)
        self.parents.append(parent)
        return len(self.names) - 1

    def close(self) -> None:
        self.last = list(range(len(self.names)))
        for e in range(len(self.names) - 1, 0, -1):
            self.last[self.parents[e]] = max(self.last[self.parents[e]], self.last[e])

    def holds(self, outer: int, inner: int) -> bool:
        return outer <= inner <= self.last[outer]

    def nearest(self, chosen: Callable[[int], bool]) -> list[int]:
        """For each element the innermost chosen one among itself and those around it, or -1."""
        found = [0 if chosen(0) else -1]
        for e in range(1, len(self.names)):
            found.append(e if chosen(e) else found[self.parents[e]])
        return found


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = 0
        self.elements = Elements()
        self.marks: dict[int, Mark] = {}
        # Open elements: (tag, number, KEPT, or how its text is left out, its mark if only a name leaves it out).
        self.stack: list[tuple[str, int, int, int]] = [("", 0, KEPT, 0)]
        self.open_tags: Counter[str] = Counter()

    def _flush(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.lines.append(Line(text, self.tags, self.stack[-1][1], self.stack[-1][2] == KEPT, self.stack[-1][3]))
            self.tags = 0

    def _in_article(self) -> bool:
        return self.open_tags["article"] + self.open_tags["main"] > 0

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether an element is no part of the article, whatever it holds."""
        if tag in SKIPPED:
            return True
        if tag == "header":
            return not self._in_article()
        if tag in ("html", "body", "article", "main"):
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "role" and value in ROLES:
                return True
            if name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
        return False

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]], outer: int) -> Mark | None:
        """The mark of an element whose name rules it out."""
        if tag in ("html", "body", "article", "main", "header"):
            return None
        found = Mark(outer, False) if tag == "form" else None
        for name, value in attrs:
            if name == "id" and tag in HEADINGS:
                continue
            for part in value.split() if name in ("class", "id") and value else ():
                words = [w.lower() for w in _WORDS.findall(part)]
                listed = [w in MARKS for w in words]
                if name == "id" and self._in_article() and not all(listed) and NAMED_INSIDE.isdisjoint(words):
                    continue
                if any(listed):
                    found = Mark(outer, all(listed) or found is not None and found.plain)
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._flush()
            if any(e[0] == "p" for e in self.stack[-3:]):
                self._close({"p"})
            if tag in CLOSES:
                self._close(CLOSES[tag], tag)
        elif tag == "br":
            self.parts.append("\n")
        if tag not in VOID:
            number = self.elements.add(tag, self.stack[-1][1])
            state, mark = self.stack[-1][2:]
            if tag == "main" and mark:
                state, mark = KEPT, 0
            if state == KEPT or mark and state == LINES_OUT:
                out = LINES_OUT if tag in BLOCKS else DROPPED
                if self._left_out(tag, attrs):
                    state, mark = out, 0
                elif named := self._mark(tag, attrs, mark):
                    self.marks[number] = named
                    state, mark = out, number
            self.stack.append((tag, number, state, mark))
            self.open_tags[tag] += 1

    def _leave(self, i: int) -> None:
        """Close the open elements from the ``i``-th on."""
        self.open_tags.subtract(e[0] for e in self.stack[i:])
        del self.stack[i:]

    def _close(self, tags: set[str], within: str = "") -> None:
        """Close the innermost open element of ``tags``, unless a list, table or section opened since."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                self._leave(i)
                return
            if self.stack[i][0] in ("ul", "ol", "dl", "table", "article", "section", "div", "select"):
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._flush()
        if self.open_tags[tag]:
            self._leave(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] == tag))

    def handle_data(self, data: str) -> None:
        if self.stack[-1][2] != DROPPED:
            self.parts.append(data)

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def close(self) -> None:
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""  # the page breaks off inside a tag or comment
        super().close()
        self._flush()


def page_lines(html: str) -> tuple[list[Line], Elements]:
    """Lines of text of a page, in page order, and its elements."""
    page = _Page()
    page.feed(html)
    page.close()
    page.elements.close()
    _open_wrappers(page.lines, page.elements, page.marks)
    return page.lines, page.elements


def _open_wrappers(lines: list[Line], elements: Elements, marks: dict[int, Mark]) -> None:
    """Ignore the marks of elements that hold the article.

    Such an element has more dense text than the lines that no other mark rules
    out.  Where its name says nothing but what it is, as ``comments`` does, it
    must hold an ``article`` too, or several paragraphs that are all there is.
    """
    able = [x for x in lines if x.open or x.mark]
    if not any(x.mark for x in able):
        return
    ratios = smoothed_ratios(able)
    border = content_threshold(ratios)
    dense = [x for x, r in zip(able, ratios, strict=True) if r >= border]
    home = elements.nearest(lambda e: elements.names[e] in ("article", "main"))
    articles = elements.nearest(lambda e: elements.names[e] == "article")
    for number in sorted(marks, reverse=True):
        mark, around = marks[number], {0}
        outer = mark.outer
        while outer:
            around.add(outer)
            outer = marks[outer].outer
        inside = [x for x in dense if x.mark == number]
        outside = [x for x in dense if x.mark in around and not elements.holds(number, x.element)]
        article = any(articles[x.element] > number for x in inside)
        most = sum(len(x.text) for x in inside) > sum(len(x.text) for x in outside)
        if mark.plain:
            holds = most and (article or not outside and len(inside) >= 3)
        else:
            holds = most or article and all(home[x.element] < 0 for x in outside)
        if holds:
            for x in able:
                if x.mark == number:
                    x.mark, x.open = mark.outer, not mark.outer


def smoothed_ratios(lines: list[Line], deviation: float = 1.0) -> np.ndarray:
    """Text-to-tag ratios after Gaussian smoothing along the page."""
    ratios = np.array([len(x.text) / max(x.tags, 1) for x in lines])
    reach = int(np.ceil(3 * deviation))
    kernel = np.array([exp(-(i**2) / (2 * deviation**2)) for i in range(-reach, reach + 1)])
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach: reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach: reach + len(ratios)] / weight


def content_threshold(ratios: np.ndarray) -> float:
    """Border between the two clusters of ratios (two-means), or 0 where all are alike."""
    low, high = float(ratios.min()), float(ratios.max())
    if high < 2 * low:
        return 0.0
    for _ in range(20):
        border = (low + high) / 2
        upper = ratios > border
        new = float(ratios[~upper].mean()), float(ratios[upper].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty if there is none."""
    if not html:
        return ""
    lines, elements = page_lines(html)
    names, parents = elements.names, elements.parents
    able = [x for x in lines if x.open]
    if not able:
        return ""
    ratios = smoothed_ratios(able)
    border = content_threshold(ratios)
    chosen = [x for x, r in zip(able, ratios, strict=True) if r >= border]
    # Text and number of chosen lines within each element; elements follow those around them.
    size, count = [0] * len(names), [0] * len(names)
    for x in chosen:
        size[x.element] += len(x.text)
        count[x.element] += 1
    for e in range(len(names) - 1, 0, -1):
        size[parents[e]] += size[e]
        count[parents[e]] += count[e]
    articles = [e for e, name in enumerate(names) if name in ("article", "main") and 2 * size[e] > size[0]]
    home = max(articles or [e for e, name in enumerate(names) if name in HOMES and 5 * size[e] >= 4 * size[0] and 5 * count[e] >= 4 * count[0]])
    containers = elements.nearest(lambda e: names[e] in HOMES or names[e] in ("article", "main"))
    homes, single = {home}, set()
    for x in chosen:
        if not elements.holds(home, x.element):
            container = containers[x.element]
            if elements.holds(container, home):
                single.add(id(x))
            else:
                homes.add(container)
    kept = elements.nearest(homes.__contains__)
    return "\n".join(x.text for x in able if id(x) in single or kept[x.element] >= 0)


def extract_main_text(pages: DataFrame, html: str = "html", drop: tuple[str, ...] = ("html",)) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars``, its code points."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [main_text(h) for h in batch.column(html).to_pylist()]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return add_columns(pages, html, "text string, n_chars long", compute, drop)
