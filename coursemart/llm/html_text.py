"""Extract the visible text of a web page and render it as plain text.

Blocks start new lines, and paragraphs, headings, lists and tables are separated by a blank line.
List items get a marker and a hanging indent, preformatted text keeps its whitespace, and table
cells are padded to align in columns.
"""

import re
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from coursemart.llm.frames import limit_arrow_batch_size, to_utf8
from coursemart.llm.html_style import Cascade
from coursemart.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, Element, Page

# Elements whose content browsers do not render.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script
    style template title video""".split()
)
_PARAGRAPH_BREAK_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCKS | {"caption", "legend", "optgroup", "option", "textarea"}
_PREFORMATTED = frozenset({"pre", "textarea", "xmp"})
_INDENTED = frozenset({"blockquote", "dd"})
# Values of the CSS properties ``display``, ``visibility`` and ``white-space``.
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_BOX_DISPLAYS = frozenset("inline-block inline-flex inline-grid table-cell".split())
_IS_VISIBLE = {"visible": True, "hidden": False, "collapse": False}
_PRESERVES_WHITESPACE = {
    "pre": True,
    "pre-wrap": True,
    "normal": False,
    "nowrap": False,
}
# Roman numeral templates for 0 to 9, with placeholders for the one, five and ten symbols.
_ROMAN_DIGITS = (
    " {0} {0}{0} {0}{0}{0} {0}{1} {1} {1}{0} {1}{0}{0} {1}{0}{0}{0} {0}{2}".split(" ")
)
_ROW_GROUP_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}
_COLUMN_GAP = 2
# Cells are aligned within this many characters. Beyond that, they get no alignment padding.
_MAX_ALIGNED_WIDTH = 240

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_START = re.compile(r"\n(?=.)")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")

# A layout step is a trampolined generator: it yields child steps and resumes after each completes.
_Step = Iterator["_Step"]


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying `render_visible_text` to each full ``html`` document.

    Requires no shuffle. Null or empty HTML produces an empty string, and malformed HTML is repaired
    as in a browser. Memory use for a very long page is proportional to that page's size. Duplicate
    rows get identical text, empty input returns no rows, and an existing ``text`` column is
    overwritten.
    """

    @arrow_udf("string")
    def render_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            render_visible_text(html.as_py().decode(errors="replace"))
            for html in html_batch
        ]
        return pa.array(texts, pa.string())

    return limit_arrow_batch_size(pages_df).withColumn(
        "text", render_batch(to_utf8("html"))
    )


def render_visible_text(html: str) -> str:
    """Render the visible content of one page as plain text.

    Excludes the head, scripts and other non-rendered elements, closed dialogs and details, and
    content hidden by the ``hidden`` attribute, ``display: none`` or ``visibility: hidden``. Inline
    styles and the page's own style sheets both apply (see `Cascade`), and can also switch elements
    between block and inline layout. Styles on the root element are ignored, because pages hide it
    only until a script runs.
    """
    page = Page(html)
    _, cascade = Cascade.of(page.style_sheets).enter(page.root)
    flow = _Flow()
    stack = [_add_nodes(flow, page.root.children, _Context(cascade))]
    while stack:
        if child_step := next(stack[-1], None):
            stack.append(child_step)
        else:
            stack.pop()
    return flow.text()


@dataclass
class _Numbering:
    """Counter state of an ordered list. ``kind`` is the marker type: 1, a, A, i or I."""

    next: int
    step: int
    kind: str


class _Context(NamedTuple):
    """An element's own ``display`` value and the layout state that its children inherit."""

    cascade: Cascade
    display: str | None = None
    visible: bool = True
    preformatted: bool = False
    in_item: bool = False
    numbering: _Numbering | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _HangingIndent(NamedTuple):
    """Text whose continuation lines are indented by ``indent`` relative to the enclosing text."""

    indent: int
    parts: list


class _Flow:
    """A text buffer that defers spaces and line breaks until more text is appended."""

    def __init__(self):
        self.parts: list[str | _HangingIndent] = []
        self.owed_breaks = 0
        self._owes_space = False

    def separate(self, num_breaks: int) -> None:
        self.owed_breaks = max(self.owed_breaks, num_breaks)

    def add_words(self, text: str) -> None:
        text = _WHITE_SPACE.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        self.add_verbatim(text.strip(" "))
        self._owes_space |= text.endswith(" ")

    def add_verbatim(self, text: str) -> None:
        body = text.rstrip("\n")
        if body:
            if self.parts:
                self.parts.append("\n" * self.owed_breaks or " " * self._owes_space)
            self.parts.append(body)
            self.owed_breaks, self._owes_space = 0, False
        self.owed_breaks += len(text) - len(body)

    def add_hanging(self, marker: str, child_flow: "_Flow") -> None:
        if child_flow.parts:
            self.add_verbatim(marker)
            self.parts.append(_HangingIndent(len(marker), child_flow.parts))

    def text(self) -> str:
        """Join all parts, indenting each line only once regardless of nesting depth."""
        fragments = [""]
        stack = [(0, part) for part in reversed(self.parts)]
        while stack:
            indent, part = stack.pop()
            if isinstance(part, _HangingIndent):
                stack += [
                    (indent + part.indent, child) for child in reversed(part.parts)
                ]
            elif part:
                if fragments[-1].endswith("\n") and not part.startswith("\n"):
                    fragments.append(" " * indent)
                fragments.append(("\n" + " " * indent).join(_LINE_START.split(part)))
        return "".join(fragments)


def _build_flow(
    nodes: Iterable[Element | str], context: _Context
) -> Generator[_Step, None, _Flow]:
    flow = _Flow()
    yield _add_nodes(flow, nodes, context)
    return flow


def _add_nodes(flow: _Flow, nodes: Iterable[Element | str], context: _Context) -> _Step:
    for node in nodes:
        if isinstance(node, str):
            if context.visible:
                (flow.add_verbatim if context.preformatted else flow.add_words)(node)
        else:
            if node.strays:
                yield _add_nodes(flow, node.strays, context)
            if node_context := _enter_element(node, context):
                yield from _add_element(flow, node, node_context)


def _enter_element(element: Element, context: _Context) -> _Context | None:
    """Return the layout context for ``element``, or None if its whole subtree is hidden."""
    tag, attributes = element.tag, element.attributes
    is_closed = tag == "dialog" and "open" not in attributes
    if tag in _NON_RENDERED_TAGS or "hidden" in attributes or is_closed:
        return None
    style, cascade = context.cascade.enter(element)
    display = style.get("display")
    if display == "none":
        return None
    visible = _IS_VISIBLE.get(style.get("visibility"), context.visible)
    preformatted = context.preformatted or tag in _PREFORMATTED
    preformatted = _PRESERVES_WHITESPACE.get(style.get("white-space"), preformatted)
    return _Context(
        cascade, display, visible, preformatted, context.in_item, context.numbering
    )


def _add_element(flow: _Flow, element: Element, context: _Context) -> _Step:
    tag, children = element.tag, element.children
    if tag in LISTS:
        context = context._replace(
            numbering=_init_numbering(element, context) if tag == "ol" else None
        )
    elif tag in _PREFORMATTED and children and isinstance(children[0], str):
        children = [children[0].removeprefix("\n"), *children[1:]]
    elif tag == "details" and "open" not in element.attributes:
        children = [child for child in element.elements() if child.tag == "summary"][:1]

    num_breaks = _count_line_breaks(tag, context)
    flow.separate(num_breaks)
    if tag == "br":
        flow.owed_breaks += 1
    elif tag == "table":
        yield _add_nodes(
            flow,
            (child for child in element.elements() if child.tag == "caption"),
            context,
        )
        flow.add_verbatim(_align_rows((yield from _build_table_rows(element, context))))
    elif context.display in _BOX_DISPLAYS:
        flow.add_words(" ")
        yield _add_nodes(flow, children, context)
        flow.add_words(" ")
    elif num_breaks and tag == "li":
        marker = _next_list_marker(element, context.numbering)
        flow.add_hanging(
            marker, (yield from _build_flow(children, context._replace(in_item=True)))
        )
    elif num_breaks and tag in _INDENTED:
        flow.add_hanging("  ", (yield from _build_flow(children, context)))
    else:
        yield _add_nodes(flow, children, context)
    flow.separate(num_breaks)


def _count_line_breaks(tag: str, context: _Context) -> int:
    """Return the line breaks around an element: 0 for inline, 1 for a block, 2 for a paragraph."""
    if tag != "table" and (
        context.display == "inline" or context.display in _BOX_DISPLAYS
    ):
        return 0
    if tag in _PARAGRAPH_BREAK_TAGS and not (tag in LISTS and context.in_item):
        return 2
    return int(tag in _LINE_BREAK_TAGS or context.display in _BLOCK_DISPLAYS)


def _build_table_rows(
    table: Element, context: _Context
) -> Generator[_Step, None, list[list[_Cell]]]:
    """Build the cells of each row, skipping columns occupied by a rowspan from an earlier row."""
    rows = []
    groups = _get_visible_children(table, _ROW_GROUP_ORDER, context)
    for group, group_context in sorted(
        groups, key=lambda pair: _ROW_GROUP_ORDER[pair[0].tag]
    ):
        rowspan_ends = {}
        for row, row_context in _get_visible_children(group, {"tr"}, group_context):
            cells, column = [], 0
            for cell, cell_context in _get_visible_children(row, CELLS, row_context):
                while rowspan_ends.get(column, 0) > len(rows):
                    column += 1
                colspan = max(1, _parse_int_attribute(cell, "colspan", 1))
                for spanned_column in range(
                    column, min(column + colspan, _MAX_ALIGNED_WIDTH)
                ):
                    rowspan_ends[spanned_column] = len(rows) + _parse_int_attribute(
                        cell, "rowspan", 1
                    )
                content = yield from _build_flow(cell.children, cell_context)
                cells.append(_Cell(column, colspan, content.text().split("\n")))
                column += colspan
            rows.append(cells)
    return rows


def _get_visible_children(
    parent: Element, tags: Iterable[str], context: _Context
) -> list[tuple]:
    candidates = (
        (child, _enter_element(child, context))
        for child in parent.elements()
        if child.tag in tags
    )
    return [
        (child, child_context) for child, child_context in candidates if child_context
    ]


def _align_rows(rows: list[list[_Cell]]) -> str:
    """Render table rows as text with left-aligned columns."""
    cells = [cell for row in rows for cell in row]
    if not any(cell.column for cell in cells):
        return "\n".join("\n".join(cell.lines) for cell in cells if any(cell.lines))
    cells_by_end_column = {}
    for cell in cells:
        cells_by_end_column.setdefault(cell.column, [])
        cells_by_end_column.setdefault(cell.column + cell.span, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            offset = max(
                offset,
                offsets[cell.column]
                + max(map(_display_width, cell.lines))
                + _COLUMN_GAP,
            )
        offsets[column] = min(offset, _MAX_ALIGNED_WIDTH)

    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row if any(cell.lines)), default=0)
        parts = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                if text:
                    min_padding = _COLUMN_GAP if parts[line_index] else 0
                    padding = max(
                        offsets[cell.column] - widths[line_index], min_padding
                    )
                    parts[line_index].append(" " * padding + text)
                    widths[line_index] += padding + _display_width(text)
        lines += map("".join, parts)
    return "\n".join(lines)


def _display_width(text: str) -> int:
    """Return the width of a line in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(char) in "WF" else 1
        for char in text
        if not combining(char)
    )


def _init_numbering(ordered_list: Element, context: _Context) -> _Numbering:
    start, step = 1, 1
    if "reversed" in ordered_list.attributes:
        start = len(_get_visible_children(ordered_list, {"li"}, context))
        step = -1
    return _Numbering(
        _parse_int_attribute(ordered_list, "start", start),
        step,
        ordered_list.attributes.get("type", "1"),
    )


def _next_list_marker(item: Element, numbering: _Numbering | None) -> str:
    """Return the item's number and advance ``numbering``, or a dash for an unordered list."""
    if numbering is None:
        return "- "
    number = _parse_int_attribute(item, "value", numbering.next)
    numbering.next = number + numbering.step
    numeral = _format_numeral(number, numbering.kind.lower())
    return f"{numeral.upper() if numbering.kind.isupper() else numeral}. "


def _format_numeral(number: int, kind: str) -> str:
    """Format a number as letters or Roman numerals per ``kind``, falling back to decimal."""
    if kind == "a" and number > 0:
        quotient, remainder = divmod(number - 1, len(ascii_lowercase))
        return (_format_numeral(quotient, kind) if quotient else "") + ascii_lowercase[
            remainder
        ]
    if kind == "i" and 0 < number < 4000:
        places = zip(f"{number:04}", ("m", "cdm", "xlc", "ivx"))
        return "".join(
            _ROMAN_DIGITS[int(digit)].format(*symbols) for digit, symbols in places
        )
    return str(number)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
