"""Extracts the main text of web pages by differencing neighbouring pages.

Pages of one site share their frame: menus, notices, footers. Pages are
sorted by host and URL path, and each is paired with the neighbour on the
same host whose path agrees with its own for longest, or with both. The text lines of both
are aligned by a longest common subsequence, and lines that both have are
deleted as frame.

What the markup says is used as a check. Elements that never hold main text
(scripts, menus, forms, adverts, reader comments and so on) are left out
before. Lines inside an ``article`` or ``main`` element are safe from
deletion, because neighbouring articles may quote the same passage, and if a
page has such an element, lines outside it are no part of the result.

A block's white space becomes single spaces, a line break counting as white
space; blocks are joined by line feeds. Null and empty pages give an empty
text. A page without a usable URL belongs to the host ``""``. Repeated rows
give repeated results. Pages with the same lines are no partners, since they would
delete each other, whatever their paths; neighbouring ones share the partners
before and behind them. A page alone on its host keeps all its lines. Pages are spread by ranges of host and path, so a site of any size
is split over tasks; at the edge of a range the partner is the neighbour on
the other side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoline.llm.tables import read

MAIN = {"article", "main"}
NEVER_TEXT = set(
    "script style noscript template head nav footer aside form button select textarea svg iframe object dialog menu".split()
)
# Words in a class, id or role that mark an element as no main text.
MARKS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies menu modal nav"
    " navbar navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {
    "p": set(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
        " hr main menu nav ol p pre section table ul".split()
    ),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
}
HOLDERS = {"ul", "ol", "dl", "table"}  # what they hold ends nothing outside


class Line(NamedTuple):
    text: str
    main: bool


class _Blocks(HTMLParser):
    """Collects the text of each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.main = 0  # open elements that hold main text
        self.skipped = ""  # the element being left out
        self.inside: list[str] = []  # elements open within it

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.lines.append(Line(text, self.main > 0))

    def _left_out(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in NEVER_TEXT or (tag == "header" and not self.main):
            return True
        if tag in MAIN or tag in ("html", "body"):
            return False
        named = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role"))
        return any(name == "hidden" for name, _ in attributes) or not MARKS.isdisjoint(re.split(r"[\s_-]+", named.lower()))

    def _starts_behind(self, tag: str) -> bool:
        """Does this start tag end the element being left out?"""
        if tag in ("article", "body") and not self.main:
            return True  # a missing end tag must not swallow the page's text
        return tag in ENDED_BY.get(self.skipped, ()) and HOLDERS.isdisjoint(self.inside)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if not self._starts_behind(tag):
                if tag == self.skipped or tag not in INLINE | VOID:
                    self.inside.append(tag)
                return
            self.skipped = ""
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID and self._left_out(tag, attrs):
            self.skipped, self.inside = tag, []
        elif tag in MAIN:
            self.main += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.inside:
                while self.inside.pop() != tag:
                    pass
                return
            # The end of an element around it ends it too, if it needs no end tag.
            around = self.skipped in ENDED_BY and tag not in INLINE | {"p"}
            if not (tag == self.skipped or around or (tag in MAIN and self.main)):
                return
            self.skipped = ""
        if tag not in INLINE:
            self.end_block()
        if tag in MAIN and self.main:
            self.main -= 1

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)


def page_lines(html: str | None) -> list[Line]:
    """The text blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.lines


def _prefix_lengths(a: list[str], b: list[str]) -> list[int]:
    """Length of the longest common subsequence of ``a`` and each ``b[:j]``."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full  # bit j is 0 where the length grows at b[j]
    for line in a:
        met = row & places.get(line, 0)
        row = ((row + met) | (row - met)) & full
    lengths = [0]
    for bit in reversed(f"{row:0{len(b)}b}" if b else ""):
        lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Halves ``a`` again and again, so memory grows only with the lines.
    """
    found: set[int] = set()
    open_parts = [(0, len(a), 0, len(b))]
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        if a0 == a1 or b0 == b1:
            continue
        if a1 - a0 == 1:
            if a[a0] in b[b0:b1]:
                found.add(a0)
            continue
        middle = (a0 + a1) // 2
        head = _prefix_lengths(a[a0:middle], b[b0:b1])
        tail = _prefix_lengths(a[middle:a1][::-1], b[b0:b1][::-1])[::-1]
        cut = b0 + max(range(len(head)), key=lambda j: head[j] + tail[j])
        open_parts += [(a0, middle, b0, cut), (middle, a1, cut, b1)]
    return found


def main_text(lines: list[Line], partners: list[list[Line]]) -> str:
    """A page's lines without those that a partner has as well."""
    frame = [i for i, line in enumerate(lines) if not line.main]
    gone: set[int] = set()
    for partner in partners:
        shared = common_lines([lines[i].text for i in frame], [line.text for line in partner if not line.main])
        gone |= {frame[i] for i in shared}
    kept = [line for i, line in enumerate(lines) if i not in gone]
    if any(line.main for line in lines):
        kept = [line for line in kept if line.main]
    return "\n".join(line.text for line in kept)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[Line]


def _partners(page: _Page, *neighbours: _Page | None) -> list[list[Line]]:
    """Lines of the neighbour on the host with the nearest path, or of both."""
    near = [n for n in neighbours if n and n.host == page.host]
    shared = [len(os.path.commonprefix([n.path, page.path])) for n in near]
    return [n.lines for n, length in zip(near, shared) if length == max(shared)]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of sorted pages; those with the same lines are taken together."""

    def alike() -> Iterator[list[_Page]]:
        group: list[_Page] = []
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, host, path, html = (column[i].as_py() for column in batch.columns)
                lines = page_lines(html)
                if group and (host, lines) != (group[0].host, group[0].lines):
                    yield group
                    group = []
                group.append(_Page(page_id, url, host, path, group[0].lines if group else lines))
        yield group
        yield []

    before, pages = None, []
    for following in alike():
        after = following[0] if following else None
        for page in pages:
            text = main_text(page.lines, _partners(page, before, after))
            yield pa.RecordBatch.from_arrays(
                [pa.array([page.page_id], pa.int64()), pa.array([page.url], pa.string()), pa.array([text], pa.string())],
                ["page_id", "url", "text"],
            )
        before, pages = pages[-1] if pages else None, following


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page."""
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select(
        F.col("page_id").cast("long"), "url",
        F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^[^/]*//[^/?#]*([^?#]*)", 1).alias("path"),
        "html",
    )
    order = ["host", "path", "page_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the table folder, and its length."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
