"""Turn HTML pages into the text a reader sees.

A tree builder follows the markup: it closes elements whose end tags are implied,
skips what is never shown, and keeps track of open blocks, lists, preformatted
text and tables. Text is laid out as it arrives: blocks start on new lines,
paragraphs keep a blank line between them, list items get their marks, and the
cells of a table are padded to aligned columns. All visible text is kept; nothing
is judged to be boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape, unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

# A quote opens a value only right after an equals sign; anywhere else it is a plain character.
_VALUE = r"""(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s"'>][^\s>]*)"""
_NAME = r"[^\s/>][^\s/>=]*"
_ATTRIBUTE = re.compile(rf"({_NAME})(?:\s*=\s*({_VALUE})?)?")
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]|{_NAME}(?:\s*=\s*{_VALUE}?)?)*+)(?:>|\Z)",
    re.DOTALL,
)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.IGNORECASE)
_NUMBER = re.compile(r"\s*(\d{1,9})")

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW_TEXT = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements never shown.
HIDDEN = frozenset(
    "head script style title iframe noembed noframes template datalist object audio video canvas".split()
)
#: Drawings and formulas, whose empty elements can end themselves, and the parts of them never shown.
FOREIGN = frozenset({"svg", "math"})
_FOREIGN_HIDDEN = frozenset(
    "annotation annotation-xml clippath defs desc marker mask metadata mphantom pattern symbol".split()
)
_HTML_HOLDERS = frozenset({"foreignobject"})
#: Elements that start on a new line, and those with a blank line around them.
BLOCKS = frozenset(
    "address article aside body center dd details dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup hr html legend li main menu nav ol option search section summary table ul".split()
)
PARAGRAPHS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre table".split())
LISTS = frozenset("ol ul menu dir".split())
_ROW_GROUPS = frozenset("thead tbody tfoot".split())
#: An element that opens ends these open ones, unless one of the elements named second lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS | {"table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select", "table"}),
    "body": ({"head"}, set()),
} | {group: (_ROW_GROUPS | {"tr", "caption"}, {"table"}) for group in _ROW_GROUPS}
#: Elements that can stand in the head; any other ends it, unless one of the second kind lies between.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
_HEAD_HOLDERS = frozenset({"noscript", "template"})
#: Widest text that a table column makes room for, the last character padded to, and the most columns of a cell.
MAX_COLUMN = 40
MAX_PADDED = 160
MAX_SPAN = 100
_ENDS_P = (BLOCKS | PARAGRAPHS) - {"option", "legend", "html", "body"}
_P_HOLDERS = frozenset({"td", "th", "caption", "table", "button"})


def read_attributes(source: str) -> dict[str, str]:
    """Names, in lower case, and values of a start tag's attributes; of repeated names the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(source):
        if value[:1] in ('"', "'"):
            value = value[1:].removesuffix(value[0])
        found.setdefault(name.lower(), unescape(value))
    return found


def _hides(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes:
        return True
    style = {name.lower(): value.lower() for name, value in _DECLARATION.findall(attributes.get("style", ""))}
    return style.get("display") == "none" or style.get("visibility") == "hidden"


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    """Columns or rows that a cell takes up; zero rows mean all that follow."""
    given = _NUMBER.match(attributes.get(name, ""))
    if given is None:
        return 1
    return min(int(given[1]) or (most if name == "rowspan" else 1), most)


class Flow:
    """Lines of text under construction, for a page or for one table cell."""

    def __init__(self) -> None:
        """Start without text."""
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space = False
        self._gap = False
        self.mark = ""
        self.indent = 0

    def text(self, text: str) -> None:
        """Add running text; white space becomes single spaces."""
        words = _SPACE.sub(" ", text)
        body = words.strip(" ")
        if not body:
            self._space = self._space or bool(words)
            return
        self._begin(words[0] == " ")
        self._line.append(body)
        self._space = words[-1] == " "

    def verbatim(self, text: str) -> None:
        """Add preformatted text with its spaces and line ends."""
        first, *others = text.expandtabs(8).splitlines() or [""]
        if first:
            self._begin(False)
            self._line.append(first)
        for line in others:
            self.end_line(keep=True)
            if line:
                self._begin(False)
                self._line.append(line)
        if text.endswith("\n"):
            self.end_line(keep=True)

    def end_line(self, keep: bool = False) -> None:
        """Finish the current line; an empty one counts only if ``keep`` is set."""
        if self._line or keep:
            self.lines.append("".join(self._line).rstrip())
        self._line = []
        self._space = False

    def gap(self) -> None:
        """Ask for a blank line before what comes next."""
        self.end_line()
        self._gap = True

    def rows(self, lines: list[str]) -> None:
        """Add finished lines."""
        self.end_line()
        for line in lines:
            self._begin(False)
            self._line.append(line)
            self.end_line()

    def _begin(self, spaced: bool) -> None:
        if self._line:
            if spaced or self._space:
                self._line.append(" ")
            return
        if self._gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self._gap = False
        if self.indent:
            depth = min(self.indent, 20) - 1
            self._line.append("  " * depth + (self.mark or "  "))
        self.mark = ""

    def done(self) -> list[str]:
        """All lines, without blank ones at the ends."""
        self.end_line()
        lines = self.lines
        while lines and not lines[-1]:
            lines.pop()
        first = next((at for at, line in enumerate(lines) if line), 0)
        return lines[first:]


@dataclass
class Cell:
    """A finished table cell: its lines of text, and how many columns and rows it takes up."""

    lines: list[str]
    columns: int = 1
    rows: int = 1


def _with_columns(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Each cell with the number of its first column, beside cells that reach down from rows above."""
    reaching: dict[int, int] = {}
    placed = []
    for row in rows:
        column, cells = 0, []
        below = {place: left - 1 for place, left in reaching.items() if left > 1}
        for cell in row:
            while column in reaching:
                column += 1
            cells.append((column, cell))
            if cell.rows > 1:
                below |= dict.fromkeys(range(column, column + cell.columns), cell.rows - 1)
            column += cell.columns
        reaching = below
        placed.append(cells)
    return placed


def align_rows(rows: list[list[Cell]]) -> list[str]:
    """Lay out rows of cells in columns two spaces apart.

    Text longer than ``MAX_COLUMN`` runs over into the next columns without moving them, and nothing is padded
    beyond ``MAX_PADDED`` characters, so the layout stays in proportion to the text.
    """
    placed = _with_columns(rows)
    widths: dict[int, int] = {}
    for row in placed:
        for column, cell in row[:-1]:
            own = max((len(line) for line in cell.lines if len(line) <= MAX_COLUMN), default=0)
            widths[column] = max(widths.get(column, 0), own if cell.columns == 1 else 0)
    starts, at = {}, 0
    for column in range(max((row[-1][0] for row in placed if row), default=0) + 1):
        starts[column] = at
        at += widths[column] + 2 if column in widths else 0
    lines = []
    for row in placed:
        for parts in zip_longest(*(cell.lines for _, cell in row), fillvalue=""):
            line = ""
            for (column, _), part in zip(row, parts):
                if part:
                    gap = starts[column] - len(line) if starts[column] <= MAX_PADDED else 0
                    line += " " * max(gap, 2 if line else 0) + part
            if line:
                lines.append(line)
    return lines


class _Element:
    __slots__ = ("name", "hides", "flow", "rows", "number", "size")

    def __init__(self, name: str, hides: bool):
        self.name = name
        self.hides = hides
        self.flow: Flow | None = None
        self.rows: list[list[Cell]] = []
        self.number: int | None = None
        self.size = (1, 1)


class _Page:
    """The open elements of a page and the text laid out so far."""

    def __init__(self) -> None:
        self.flow = Flow()
        self.open: list[_Element] = []
        self.counts: dict[str, int] = {}
        self.hidden = 0
        self.flows: list[Flow] = []
        self.worlds: list[str] = []

    @property
    def foreign(self) -> bool:
        """Whether a drawing or formula is open, with no HTML inside it."""
        return bool(self.worlds) and self.worlds[-1] in FOREIGN

    def find(self, names: set[str] | frozenset[str], barriers: set[str] | frozenset[str]) -> int | None:
        """The innermost open element of ``names`` with no barrier inside it."""
        if not any(self.counts.get(name) for name in names):
            return None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].name in names:
                return at
            if self.open[at].name in barriers:
                return None
        return None

    def end_head(self) -> None:
        """End an open head, as what comes next cannot stand in it."""
        if (at := self.find({"head"}, _HEAD_HOLDERS)) is not None:
            self.close(at)

    def start(self, name: str, source: str) -> None:
        if name not in _IN_HEAD:
            self.end_head()
        if name in _ENDS_P and (at := self.find({"p"}, _P_HOLDERS)) is not None:
            self.close(at)
        if name in IMPLIED_ENDS:
            while (at := self.find(*IMPLIED_ENDS[name])) is not None:
                self.close(at)
        if name in VOID:
            if not self.hidden:
                self.void(name)
            return
        foreign = name in FOREIGN or self.foreign
        if foreign and source.endswith("/"):
            return
        attributes = read_attributes(source) if source else {}
        unseen = name in HIDDEN or (foreign and name in _FOREIGN_HIDDEN)
        element = _Element(name, unseen or _hides(attributes))
        self.open.append(element)
        self.counts[name] = self.counts.get(name, 0) + 1
        if name in FOREIGN or name in _HTML_HOLDERS:
            self.worlds.append(name)
        self.hidden += element.hides
        if self.hidden:
            return
        if name in ("td", "th", "caption"):
            element.flow = Flow()
            element.size = (_span(attributes, "colspan", MAX_SPAN), _span(attributes, "rowspan", 65534))
            self.flows.append(self.flow)
            self.flow = element.flow
            return
        self.edge(name)
        if name in LISTS:
            if name == "ol":
                given = _NUMBER.match(attributes.get("start", ""))
                element.number = int(given[1]) if given else 1
            self.flow.indent += 1
        elif name == "li":
            at = self.find(LISTS, {"table"})
            owner = self.open[at] if at is not None else None
            if owner is None or owner.number is None:
                self.flow.mark = "- "
            else:
                self.flow.mark = f"{owner.number}. "
                owner.number += 1

    def void(self, name: str) -> None:
        if name == "br":
            self.flow.end_line()
        elif name == "hr":
            self.flow.gap()
        elif name == "wbr":
            return

    def edge(self, name: str) -> None:
        if name in PARAGRAPHS:
            self.flow.gap()
        elif name in BLOCKS or (name == "text" and self.counts.get("svg")):
            self.flow.end_line()

    def end(self, name: str) -> None:
        if name == "p" and self.find({"p"}, _P_HOLDERS) is None:
            self.start("p", "")
        barriers = {"table"} if name != "table" else set()
        if (at := self.find({name}, barriers)) is not None:
            self.close(at)

    def close(self, at: int) -> None:
        """End the open element ``at`` and all inside it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.counts[element.name] -= 1
            if element.name in FOREIGN or element.name in _HTML_HOLDERS:
                self.worlds.pop()
            shown = not self.hidden
            self.hidden -= element.hides
            if element.flow is not None:
                self.flow = self.flows.pop()
                self.cell(element)
            elif shown and element.name == "table":
                self.flow.rows(align_rows([row for row in element.rows if row]))
                self.flow.gap()
            elif shown:
                if element.name in LISTS:
                    self.flow.indent -= 1
                self.edge(element.name)

    def cell(self, element: _Element) -> None:
        """Put a finished cell into the row of the table it is in; outside any table it is a block."""
        lines = element.flow.done()
        for owner in reversed(self.open):
            if owner.name == "tr" and owner.number is None:
                owner.number = 0
                new_row = True
                break
            if owner.name in ("tr", "table"):
                new_row = owner.name == "table"
                break
        else:
            self.flow.rows(lines)
            return
        table = next((owner for owner in reversed(self.open) if owner.name == "table"), None)
        if table is None:
            self.flow.rows(lines)
        elif new_row or not table.rows:
            table.rows.append([Cell(lines, *element.size)])
        else:
            table.rows[-1].append(Cell(lines, *element.size))

    def text(self, text: str) -> None:
        if self.open and self.open[-1].name == "head" and _SPACE.sub("", text):
            self.end_head()
        if not self.hidden and text:
            if "&" in text:
                text = unescape(text)
            if self.counts.get("pre"):
                self.flow.verbatim(text)
            else:
                self.flow.text(text)


def render_html(html: str) -> str:
    """The visible text of a page, laid out in lines. Broken markup is read as browsers read it where that is simple."""
    page = _Page()
    at = 0
    while (tag := _TAG.search(html, at)) is not None:
        page.text(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            if tag[0].startswith("<![CDATA[") and page.foreign:
                closing = html.find("]]>", tag.start())
                at = closing + 3 if closing >= 0 else len(html)
                page.text(escape(html[tag.start() + 9 : closing if closing >= 0 else at]))
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        page.start(name, tag[3])
        if name in RAW_TEXT and page.open and page.open[-1].name == name:
            closing = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
            page.text(html[at : closing.start() if closing else len(html)])
            at = closing.start() if closing else len(html)
    page.text(html[at:])
    page.close(0)
    return "\n".join(page.flow.done())


def extract_text(pages: DataFrame) -> DataFrame:
    """Render every page's whole HTML.

    ``pages`` needs ``page_id`` and ``html``; other columns are ignored. Returns
    ``page_id`` and ``text``, one row per input row. NULL stays NULL, and pages without
    visible text give an empty text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else render_html(html) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(scan, f"page_id {id_type}, text string")
