"""Main text of web pages from tag ratios.

A page is read once as a stream of parser events and cut into lines, one per
block of text.  A line's ratio is its characters per tag: high in prose, low in
menus and widgets.  Ratios are smoothed by a Gaussian so that a short paragraph
profits from its neighbours, and lines above one standard deviation form the
content cluster.  The innermost element that holds most of that cluster's text is
the core of the article.  It is widened to the article element around it or, on
pages without one, as far as no menu is added, so headlines and leads beside the
core stay.  All lines are kept except those in parts that page markup itself names
as something else (menus, forms, adverts, comments, ...).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr br".split())
# Elements that are never article text, and names in class, id or role that mark such parts.
OTHER = set("nav footer aside form script style noscript template head title iframe object svg canvas button select "
            "textarea dialog menu".split())
OTHER_NAMES = set("ad ads advert advertisement adverts advertising banner sponsor sponsored promo promotion cookie cookies "
                  "consent notice notices notification alert popup modal overlay newsletter subscribe signup login "
                  "comment comments discussion disqus replies respond sidebar menu nav navbar navigation breadcrumb "
                  "breadcrumbs footer header masthead share sharing social related recommended pagination pager "
                  "widget toolbar search complementary contentinfo".split())
# Of these, names that may as well be what a section is about; they only mark parts without prose.
TOPICS = set("social search discussion related recommended header navigation notice notices notification alert banner "
             "promotion share sharing menu consent".split())
# Topics only as part of a longer name: "notice-of-1848" may be a section's subject, "notice-box" is a notice.
PLAIN = set("notice notices notification alert banner promotion share sharing menu consent".split())
BOXES = set("box bar block wrapper wrap container content inner outer area panel section message text button buttons list item".split())
# Parts that can be longer than the article and hold article elements of their own.
REPLIES = set("comment comments disqus replies respond related recommended cookie cookies consent".split())
# "has-sidebar" describes what is around an element, not the element.
STATES = {"has", "with", "without", "no"}
WHOLE = {"html", "body", "article", "main"}
_NAME = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
# Elements nested deeper count as part of the one at this depth, as in browsers.
DEPTH = 512
# Spread of the smoothing in lines, and share of the content cluster a region must hold.
SPREAD, REGION_SHARE = 1.0, 0.8
# Prose has a line of so many characters, and at most this share of its text in links.
PROSE_LINE, PROSE_LINKS = 80, 0.2


def _other_names(tag: str, attrs) -> set[str]:
    """Words in class, id and role that mark an element as something other than article text.

    An empty word among them says that one of the names can't be a topic.
    """
    found = set()
    for key, value in attrs:
        for name in (value or "").split() if key in ("class", "id", "role") else ():
            words = [w.lower() for w in _NAME.split(name)]
            words = words[:next((i for i, w in enumerate(words) if w in STATES), None)]
            if PLAIN.intersection(words) and OTHER_NAMES.union(BOXES).issuperset(filter(None, words)):
                found.add("")
            # A role is no topic.
            found |= {f"role {w}" if key == "role" else w for w in words if w in OTHER_NAMES}
    return found - {"header"} if tag == "header" else found


class Line(NamedTuple):
    text: str
    tags: int
    path: tuple[int, ...]  # numbers of the elements around it; 0 is the page
    links: int
    linked: int            # characters in links
    headline: bool


class _Lines(HTMLParser):
    """Lines of a page outside elements that never hold article text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element number, hidden
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.tagged: Counter[str] = Counter()  # open elements by tag
        self.named: dict[int, set[str]] = {}  # elements whose names mark other parts
        self.marked: dict[int, tuple[str, tuple[int, ...]]] = {}  # article and main elements with their paths
        self.tags = self.elements = self.links = self.linked = 0
        self.in_link = False

    def _path(self) -> tuple[int, ...]:
        return tuple(number for _, number, _ in self.open[:DEPTH])

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            if not self.open[-1][2]:
                self.lines.append(Line(text, self.tags, self._path(), self.links, self.linked, self.tagged["h1"] > 0))
            self.tags = 0
        self.pieces, self.links, self.linked = [], 0, 0

    def _hides(self, tag: str, attrs) -> bool:
        # A header inside an article belongs to it; elsewhere it is the site's.
        if tag in OTHER or tag == "header" and not (self.tagged["article"] or self.tagged["main"]):
            return True
        return tag not in WHOLE and any(k == "hidden" for k, _ in attrs)

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        names = set() if tag in WHOLE or tag in VOID else _other_names(tag, attrs)
        hides = self._hides(tag, attrs)
        if tag == "a":
            self.in_link = True
        if tag in INLINE and (tag in VOID or not (hides or names)):
            if tag == "br":
                self.pieces.append(" ")
            self.links += tag == "a"
            return
        self._end_line()
        self.links += tag == "a"
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open[-1][0] == tag:
            self.tagged[self.open.pop()[0]] -= 1
        self.elements += 1
        self.tagged[tag] += 1
        self.open.append((tag, self.elements, self.open[-1][2] or hides))
        if names:
            self.named[self.elements] = names
        if tag in ("article", "main") and not self.open[-1][2]:
            self.marked[self.elements] = tag, self._path()

    def handle_endtag(self, tag):
        self.tags += 1
        if tag == "a":
            self.in_link = False
        if not self.tagged[tag]:
            return
        self._end_line()
        closed = None
        while closed != tag:
            closed = self.open.pop()[0]
            self.tagged[closed] -= 1

    def handle_data(self, data):
        self.pieces.append(data)
        if self.in_link:
            self.linked += len(data.strip())

    def unknown_decl(self, data):
        self.pieces.append(data.removeprefix("CDATA["))


def _article_lines(page: _Lines) -> list[Line]:
    """Lines outside the elements that their names mark as other parts.

    A name hides no element that holds the page's article or most of its text.
    """
    inside: dict[int, list[Line]] = {number: [] for number in page.named}
    for line in page.lines:
        for number in line.path:
            if number in inside:
                inside[number].append(line)
    total = sum(len(line.text) for line in page.lines)
    hidden = set()
    for number, names in page.named.items():
        size = sum(len(line.text) for line in inside[number])
        holds = sum(number in path for _, path in page.marked.values())
        within = holds and any(number not in path for _, path in page.marked.values())
        if names & REPLIES:
            kept = holds and not within
        else:
            kept = holds or 2 * size > total and not page.marked
        prose = (any(len(line.text) >= PROSE_LINE for line in inside[number])
                 and sum(line.linked for line in inside[number]) <= PROSE_LINKS * size)
        if not kept and not (names <= TOPICS and prose):
            hidden.add(number)
    return [line for line in page.lines if hidden.isdisjoint(line.path)]


def main_blocks(html: str | None) -> list[str]:
    """Text blocks of the article of a page, in page order."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    lines = _article_lines(parser)
    if not lines:
        return []
    ratio = np.array([len(line.text) / max(1, line.tags) for line in lines])
    reach = min(len(ratio) - 1, int(3 * SPREAD))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    own = slice(reach, reach + len(ratio))
    smooth = np.convolve(ratio, kernel)[own] / np.convolve(np.ones(len(ratio)), kernel)[own]
    content = smooth >= min(smooth.std(), smooth.max())
    held: dict[int, int] = {}
    for line, chosen in zip(lines, content):
        for element in line.path if chosen else ():
            held[element] = held.get(element, 0) + len(line.text)
    # Elements are numbered in page order, so the innermost one that holds enough has the largest number.
    core = max(element for element, size in held.items() if size >= REGION_SHARE * held[0])
    return [line.text for line in _widened(lines, core, parser.marked)]


def _widened(lines: list[Line], core: int, marked: dict[int, tuple[str, tuple[int, ...]]]) -> list[Line]:
    """Lines of the article around its core."""
    path = next(line.path for line in lines if core in line.path)
    path = path[:path.index(core) + 1]
    # An article inside another belongs to it.
    around = ([e for e in path if e in marked and marked[e][0] == "article"] or [e for e in path if e in marked])[:1]
    if around:
        return [line for line in lines if around[0] in line.path]
    kept = {i for i, line in enumerate(lines) if core in line.path}
    # Lines by the depth at which they leave the path to the core.
    leaving: dict[int, list[int]] = {}
    for i, line in enumerate(lines):
        leaving.setdefault(next((d for d, (a, b) in enumerate(zip(path, line.path)) if a != b), min(len(path), len(line.path))), []).append(i)
    for depth in range(len(path) - 2, -1, -1):
        parts: dict[object, list[int]] = {}
        for i in leaving.get(depth + 1, ()):
            parts.setdefault(lines[i].path[depth + 1] if len(lines[i].path) > depth + 1 else ("text", i), []).append(i)
        text = [part for part in parts.values() if not _is_menu([lines[i] for i in part])]
        whole = len(text) == len(parts)
        # Beside a menu only the rest of a single long paragraph, or a headline with its lead, is still the article's.
        if not whole and len(kept) > 1 and not any(lines[i].headline for part in text for i in part):
            break
        kept.update(i for part in text for i in part)
        if not whole:
            break
    return [lines[i] for i in sorted(kept)]


def _is_menu(part: list[Line]) -> bool:
    return sum(line.links for line in part) > 2 and 2 * sum(line.linked for line in part) > sum(len(line.text) for line in part)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text``: the article of each page, its blocks joined by an empty line.

    White space inside a block becomes one space.  The text is empty for null,
    empty and text-free pages.  A column already called ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = pages.select(*kept, F.lit("").alias(text_col)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(main_blocks(html)) for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, pa.string())], [*kept, text_col])
    return pages.select(*kept, F.col(html_col).cast("string")).mapInArrow(run, schema)
