"""Lay a web page out as plain text: all that a reader would see, in its order and rough shape.

A small tree builder supplies the end tags that HTML lets authors omit, rules of
visibility leave out what browsers don't show, and the layout keeps
paragraphs apart, marks list items and aligns the cells of tables, also of
those that span several columns or rows.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Generator
from html import unescape
from itertools import accumulate
from textwrap import wrap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitereg.llm.common import per_text
from sitereg.sources.tables import read_table

#: The most that a column is widened; longer lines with cells after them are wrapped.
CELL_WIDTH = 40
#: The farthest place at which a column begins.  Columns beyond it follow the text before them, so a line's padding has a bound.
FARTHEST_START = 1600

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head script style template noscript iframe object svg canvas audio video datalist noframes title".split())
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noframes")}
#: Blocks with an empty line around them, and those on lines of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | set("""address article aside body caption center dd details dialog div dt fieldset figcaption footer form
    header hr html legend li main menu nav option section select summary tbody td textarea tfoot th thead tr""".split())
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th"}
#: For a start tag: the open elements that it ends, and those beyond which it doesn't look.
ENDS = {tag: ({"p"}, {"table", "td", "th", "button", "caption"}) for tag in BLOCKS - {"body", "html", "option"}} | {
    "li": ({"li", "p"}, {"ul", "ol", "menu", "table"}), "dt": ({"dt", "dd", "p"}, {"dl", "table"}),
    "dd": ({"dt", "dd", "p"}, {"dl", "table"}), "option": ({"option"}, {"select"}), "td": (_CELLS, {"tr", "table"}),
    "th": (_CELLS, {"tr", "table"}), "tr": (_ROWS, {"table"}), "body": ({"head"}, set()),
} | {tag: (_ROWS | {"thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}

# a quote opens a value only directly after "="; anywhere else it is a character like others
_name, _value = r"[^\s/>][^\s/>=]*+", r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_token = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_name}(?:\s*+=\s*+{_value})?+)*+)>|<[!?/][^>]*>", re.S | re.A)
_attribute = re.compile(rf"({_name})(?:\s*+=\s*+({_value}))?+", re.A)
_declaration = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)\s*(?:!.*)?", re.I | re.S)
_number = re.compile(r"\s*([+-]?\d{1,9})", re.A)


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list
    visible: bool = True  # whether its own text shows; elements in it may decide otherwise


def attributes(markup: str) -> dict[str, str]:
    """Values by name in lower case; of attributes with the same name the first counts."""
    found: dict[str, str] = {}
    for name, value in _attribute.findall(markup):
        quoted = len(value) > 1 and value[0] in "\"'" and value[-1] == value[0]
        found.setdefault(name.lower(), unescape(value[1:-1] if quoted else value))
    return found


def shown(tag: str, given: dict[str, str], visible: bool) -> tuple[bool, bool]:
    """Whether an element takes part in the layout, and whether its own text is visible; ``visible``: its parent's is."""
    style = {m[1].lower(): m[2].lower() for m in map(_declaration.fullmatch, given.get("style", "").split(";")) if m}
    closed = given.get("hidden", "until-found").lower() != "until-found" or "popover" in given or tag == "dialog" and "open" not in given
    visible = {"visible": True, "initial": True, "hidden": False, "collapse": False}.get(style.get("visibility", ""), visible)
    return tag not in UNSEEN and style.get("display", "none" if closed else "") != "none", visible


def parse(page: str) -> Element:
    """The tree of what a page shows; text stands in it as strings.  Any markup is accepted."""
    root = Element("html", {}, [])
    stack, at = [root], 0
    depths: dict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open

    def close(place: int) -> None:
        while len(stack) > place:
            depths[stack.pop().tag].pop()

    def text(element: Element, stop: int) -> None:
        if element.visible and stop > at:
            element.children.append(unescape(page[at:stop]))

    while match := _token.search(page, at):
        text(stack[-1], match.start())
        at, (closing, name, markup) = match.end(), match.groups()
        tag = (name or "").lower()
        if closing and tag != "br":
            edge = 0 if tag in ("table", "html", "body") or not depths["table"] else depths["table"][-1]
            if depths[tag] and depths[tag][-1] >= edge:
                close(depths[tag][-1])
        elif tag and tag != "html":
            ended, beyond = ENDS.get(tag, ((), ()))
            edge = max((depths[t][-1] for t in beyond if depths[t]), default=0)
            close(min((depths[t][bisect_right(depths[t], edge)] for t in ended if depths[t] and depths[t][-1] > edge), default=len(stack)))
            given = attributes(markup) if markup else {}
            laid_out, visible = shown(tag, given, stack[-1].visible)
            element = Element(tag, given, [], visible)
            if laid_out:
                stack[-1].children.append(element)
            if tag in RAW:
                end = RAW[tag].search(page, at)
                stop = end.start() if end else len(page)
                text(element, stop)
                at = page.find(">", stop) + 1 or len(page)
            elif tag not in VOID:
                depths[tag].append(len(stack))
                stack.append(element)
    text(stack[-1], len(page))
    return root


class Lines:
    """Text lines under way: white space is collapsed, and block edges ask for a line's end or an empty line."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        self.line.append(text)

    def end(self, spaced: bool = False) -> None:
        line = " ".join("".join(self.line).split())
        self.line = []
        if line:
            self.whole([line])
        self.gap |= spaced

    def whole(self, lines: list[str]) -> None:
        """Add finished lines as they are."""
        if self.gap and self.done and lines:
            self.done.append("")
        self.gap &= not lines
        self.done += lines


#: A layout under way: it yields the layouts whose lines it needs, is sent these, and returns its own lines.
Layout = Generator["Layout", list[str], list[str]]


def _finished(layout: Layout) -> list[str]:
    """The layout's lines.  Those that wait for others are on a stack, so that pages may nest as deep as they like."""
    waiting, lines = [layout], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(lines))
            lines = None
        except StopIteration as done:
            waiting.pop()
            lines = done.value
    return lines


class Cell(NamedTuple):
    """A cell's lines, and the columns from ``first`` up to ``end`` that it takes."""

    first: int
    end: int
    lines: list[str]

    @property
    def room(self) -> int:
        """The most that its columns are widened for it."""
        return (CELL_WIDTH + 2) * (self.end - self.first) - 2


def _span(element: Element | str, name: str, most: int) -> int:
    found = None if isinstance(element, str) else _number.match(element.attributes.get(name, ""))
    return min(int(found[1]), most) if found and int(found[1]) >= 0 else 1


def _placed(rows: list[tuple[int, list[tuple[int, int, list[str]]]]]) -> list[list[Cell]]:
    """Rows of (row group, cells of (columns, rows, lines)) with their columns: each cell takes the next that no cell from above fills."""
    last = {group: n for n, (group, _) in enumerate(rows)}
    above: list[tuple[int, int, int]] = []  # columns filled from above, from the first one up to another, and through which row
    placed = []
    for n, (group, row) in enumerate(rows):
        column, filled, cells, longer = 0, iter(above), [], []
        taken = next(filled, None)
        for across, down, lines in row:
            while taken and taken[0] <= column:
                column, taken = max(column, taken[1]), next(filled, None)
            cells.append(Cell(column, column + across, lines))
            through = min(n + down - 1, last[group]) if down else last[group]
            if through > n:
                longer.append((column, column + across, through))
            column += across
        placed.append(cells)
        above = [fill for fill in above if fill[2] > n]
        if longer:
            above, fills = [], sorted(above + longer)
            for fill in fills:
                if above and above[-1][1] == fill[0] and above[-1][2] == fill[2]:
                    fill = (above.pop()[0], *fill[1:])
                above.append(fill)
    # columns in which no cell begins take no room
    used = sorted({cell.first for row in placed for cell in row})
    return [[Cell(bisect_left(used, c.first), max(bisect_left(used, c.end), bisect_left(used, c.first) + 1), c.lines) for c in row] for row in placed]


def _aligned(row: list[Cell]) -> list[Cell]:
    """A row's cells with long lines wrapped; below what can't be wrapped, such as a long word or an inner table, the later cells begin."""
    cells, top = [], 0
    for i, cell in enumerate(row):
        lines = cell.lines
        if i < len(row) - 1:
            lines = [part for line in lines for part in (
                wrap(line, cell.room, break_long_words=False, break_on_hyphens=False)
                if len(line) > cell.room and "  " not in line else [line])]
        cells.append(cell._replace(lines=[""] * top + lines if lines else lines))
        if i < len(row) - 1:
            top = max([top, *(n + 1 for n, line in enumerate(cells[-1].lines) if len(line) > cell.room)])
    return cells


def _column_starts(rows: list[list[Cell]]) -> list[int]:
    """Where each column's text begins, with room for the cells; empty columns take none, and the last cell of a row widens no more than one column."""
    widths = [0] * max((cell.end for row in rows for cell in row), default=0)
    spanning = []
    for row in rows:
        for cell in row:
            width = max((len(line) for line in cell.lines if len(line) <= cell.room), default=0)
            if cell.end - cell.first == 1:
                widths[cell.first] = max(widths[cell.first], width)
            elif cell is not row[-1]:
                spanning.append((cell.end - cell.first, cell.first, cell.end, width))
    for columns, first, end, width in sorted(spanning):
        widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (columns - 1))
    return [min(start, FARTHEST_START) for start in accumulate((width and width + 2 for width in widths), initial=0)]


def _table(element: Element) -> Layout:
    """A table's rows, each cell at its column's place."""
    rows, captions = [], []
    coming = [(0, child) for child in reversed(element.children)]
    groups = 0
    while coming:
        group, child = coming.pop()
        if isinstance(child, str):
            if child.strip():
                captions.extend((yield lay_out([child])))
        elif child.tag in ("thead", "tbody", "tfoot"):
            groups += 1
            coming.extend((groups, inner) for inner in reversed(child.children))
        elif child.tag == "tr" or child.tag in _CELLS:
            row = []
            for c in child.children if child.tag == "tr" else [child]:
                if not isinstance(c, str) or c.strip():
                    # text between a row's cells is shown as a cell
                    lines = yield lay_out(c.children if isinstance(c, Element) and c.tag in _CELLS else [c])
                    row.append((_span(c, "colspan", 1000) or 1, _span(c, "rowspan", 65534), lines))
            rows.append((group, row))
        else:
            captions.extend((yield lay_out([child])))
    placed = [_aligned(row) for row in _placed(rows)]
    starts = _column_starts(placed)
    lines = []
    for row in placed:
        for n in range(max((len(cell.lines) for cell in row), default=0)):
            parts, width = [], 0
            for cell in row:
                if n < len(cell.lines) and cell.lines[n]:
                    gap = max(starts[cell.first] - width, 2 if width else 0)
                    parts += [" " * gap, cell.lines[n]]
                    width += gap + len(cell.lines[n])
            lines.append("".join(parts).rstrip())
    return captions + lines


def lay_out(children: list) -> Layout:
    """The lines of some elements and texts."""
    lines = Lines()
    # of each element under way: its children to come, its next item's number, and whether an empty line follows (None: the line goes on)
    under_way: list[list] = [[iter(children), None, None]]
    while under_way:
        coming, number, spaced = under_way[-1]
        node = next(coming, None)
        if node is None:
            under_way.pop()
            if spaced is not None:
                lines.end(spaced)
            continue
        if isinstance(node, str):
            lines.text(node)
            continue
        tag = node.tag
        if tag in ("br", "hr"):
            lines.end()
        elif tag not in BLOCKS:
            under_way.append([iter(node.children), None, None])
        else:
            lines.end(tag in SPACED)
            if tag == "table":
                lines.whole((yield _table(node)))
            elif tag == "pre":
                text = "".join(_texts(node)).strip("\n")
                lines.whole(text.split("\n") if text else [])
            elif tag == "li":
                mark = "- " if number is None else f"{number}. "
                under_way[-1][1] = None if number is None else number + 1
                inner = yield lay_out(node.children)
                lines.whole([(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(inner)])
            else:
                first = _number.match(node.attributes.get("start", "")) if tag == "ol" else None
                under_way.append([iter(node.children), int(first[1]) if first else 1 if tag == "ol" else None, tag in SPACED])
                continue
            lines.end(tag in SPACED)
    lines.end()
    return lines.done


def _texts(element: Element) -> list[str]:
    """The visible texts in preformatted text, as they stand."""
    found, coming = [], element.children[::-1]
    while coming:
        child = coming.pop()
        if isinstance(child, str):
            found.append(child)
        elif child.tag == "br":
            found.append("\n")
        else:
            coming.extend(reversed(child.children))
    return found


def page_text(page: str) -> str:
    """All visible text of a page, laid out in lines."""
    return "\n".join(_finished(lay_out(parse(page).children)))


def visible_text(html: str | Column) -> Column:
    """``string``: the laid-out text of each page; null for a null page."""

    def batch(pages: pa.Array) -> pa.Array:
        return pa.array([None if page is None else page_text(page.decode("utf-8", "replace")) for page in pages.to_pylist()], pa.string())

    return per_text(batch, "string", html)


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its length in characters."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", visible_text("html").alias("text")).select("page_id", "text", F.length("text").cast("long").alias("n_chars"))
