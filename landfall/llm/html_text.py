"""Extract the visible text from HTML pages, preserving the rendered layout."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.corpus import map_texts
from landfall.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    MAX_DEPTH,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    Page,
)

# Cap padding widths and cell spans so whitespace cannot blow up the output size. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1000
MAX_SPAN = 64

_COLUMN_GAP = 2
_BULLET_MARKER = "- "
_PARAGRAPH_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | {"caption", "option", "textarea"}
_INDENTED_TAGS = {"blockquote", "dd"}
_ROW_GROUP_ORDER = ("thead", "tbody", "tfoot")
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]+")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, title, text`` for each ``page_id, html`` row, without a shuffle.

    ``text`` contains everything a browser would display, including menus and footers. Block elements start a new line,
    and paragraphs, headings, lists and tables are surrounded by blank lines. List items are prefixed with a dash or
    number and indented by depth, table cells are aligned in columns, and whitespace is collapsed unless preformatted.
    Scripts, comments, the head, closed ``details`` and elements hidden by attributes or simple CSS rules are excluded.

    Malformed HTML never raises. Null or empty ``html`` yields empty text, and a missing title yields a null title.
    Null ids and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        parsed_pages = map(Page, batch["text"].fill_null("").to_pylist())
        return [
            batch["page_id"],
            *zip(*((page.title, render(page)) for page in parsed_pages)),
        ]

    html_df = pages.selectExpr("bigint(page_id) AS page_id", "string(html) AS text")
    return map_texts(html_df, extract_batch, "page_id long, title string, text string")


def render(page: Page) -> str:
    layout = _Layout(page)
    layout.element(page.body, _InheritedStyle())
    return "\n".join(layout.finish())


class _ListMarkers:
    """Generates list item markers: a dash, or a number based on ``start``, ``reversed`` and ``value``."""

    def __init__(self, list_element: Element):
        is_reversed = "reversed" in list_element.attributes
        self._numbered = list_element.tag == "ol"
        self._step = -1 if is_reversed else 1
        self._next = _parse_int_attribute(
            list_element,
            "start",
            len(list_element.child_elements({"li"})) if is_reversed else 1,
        )

    def take(self, item: Element) -> str:
        if not self._numbered:
            return _BULLET_MARKER
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. "


class _InheritedStyle(NamedTuple):
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _Layout:
    """Accumulates output lines. Spaces and line breaks are deferred until the next text so they can be collapsed."""

    def __init__(self, page: Page, depth: int = 0):
        self._page, self._depth = page, depth
        self._lines: list[list[str]] = []
        self._margins: list[str] = []
        self._breaks_owed, self._space_owed = 0, False

    def finish(self) -> list[str]:
        return ["".join(line).replace("\xa0", " ").rstrip(" ") for line in self._lines]

    def element(self, element: Element, inherited: _InheritedStyle) -> None:
        tag = element.tag
        style = self._page.style_of(element)
        if style.get("display") == "none":
            return
        if style or tag in PREFORMATTED:
            inherited = _inherit_style(inherited, tag, style)
        line_breaks = _count_line_breaks(
            tag, style.get("display"), in_list=inherited.markers is not None
        )
        self._breaks_owed = max(self._breaks_owed, line_breaks) + (tag == "br")

        margin = "  " if tag in _INDENTED_TAGS else None
        if tag in LISTS:
            inherited = inherited._replace(markers=_ListMarkers(element))
        elif tag == "li":
            margin = (
                inherited.markers.take(element) if inherited.markers else _BULLET_MARKER
            )
        if margin:
            self._margins.append(margin)
        self._depth += 1
        if tag == "table":
            self._table(element, inherited)
        else:
            self._content(element, inherited)
        self._depth -= 1
        if margin:
            self._margins.pop()
        self._breaks_owed = max(self._breaks_owed, line_breaks)

    def _content(self, element: Element, inherited: _InheritedStyle) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = element.child_elements({"summary"})[:1]
        for child in _flatten_nodes(children) if self._depth > MAX_DEPTH else children:
            if isinstance(child, Element):
                self.element(child, inherited)
            elif not inherited.visible:
                self._space_owed = True
            elif inherited.preformatted:
                self._verbatim(child.split("\n"))
            else:
                self._flowing(child)

    def _flowing(self, text: str) -> None:
        if "\n" in text or "  " in text or "\t" in text or "\f" in text:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space_owed |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space_owed = text.endswith(" ")

    def _verbatim(self, lines: list[str]) -> None:
        for line_index, line in enumerate(lines):
            self._breaks_owed += line_index > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks_owed or not self._lines:
            self._lines += [[] for _ in range(self._breaks_owed - 1) if self._lines]
            self._lines.append([*self._margins, text])
            # Emit each list marker once, then indent the item's continuation lines by its width.
            self._margins = [" " * len(margin) for margin in self._margins]
        else:
            self._lines[-1].append(" " + text if self._space_owed else text)
        self._breaks_owed, self._space_owed = 0, False

    def _table(self, table: Element, inherited: _InheritedStyle) -> None:
        for caption in table.child_elements({"caption"}):
            self.element(caption, inherited)
        groups = sorted(
            table.child_elements(ROW_GROUPS),
            key=lambda group: _ROW_GROUP_ORDER.index(group.tag),
        )
        rows = []
        for group, group_style in self._displayed(groups, inherited):
            last_row_by_column: dict[int, int] = {}
            for row_index, (row, row_style) in enumerate(
                self._displayed(group.child_elements({"tr"}), group_style)
            ):
                cells, column = [], 0
                for cell, _ in self._displayed(row.child_elements(CELLS), row_style):
                    while last_row_by_column.get(column, -1) >= row_index:
                        column += 1
                    colspan, rowspan = (
                        min(max(_parse_int_attribute(cell, name), 1), MAX_SPAN)
                        for name in ("colspan", "rowspan")
                    )
                    last_row_by_column.update(
                        dict.fromkeys(
                            range(column, column + colspan), row_index + rowspan - 1
                        )
                    )
                    cell_layout = _Layout(self._page, self._depth + 2)
                    cell_layout.element(cell, row_style._replace(markers=None))
                    cells.append(_Cell(column, colspan, cell_layout.finish()))
                rows.append(cells)
        self._verbatim(_align_table_columns(rows))

    def _displayed(
        self, elements: list[Element], inherited: _InheritedStyle
    ) -> list[tuple[Element, _InheritedStyle]]:
        styled = ((element, self._page.style_of(element)) for element in elements)
        displayed = (
            (element, style)
            for element, style in styled
            if style.get("display") != "none"
        )
        return [
            (element, _inherit_style(inherited, element.tag, style))
            for element, style in displayed
        ]


def _inherit_style(
    inherited: _InheritedStyle, tag: str, style: dict[str, str]
) -> _InheritedStyle:
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), inherited.visible
    )
    white_space = style.get(
        "white-space",
        "pre" if tag in PREFORMATTED or inherited.preformatted else "normal",
    )
    return _InheritedStyle(visible, white_space.startswith("pre"), inherited.markers)


def _count_line_breaks(tag: str, display: str | None, in_list: bool) -> int:
    if display and display.startswith("inline"):
        return 0
    if tag in _PARAGRAPH_TAGS and not (in_list and tag in LISTS):
        return 2
    return int(tag in _LINE_BREAK_TAGS or display in _BLOCK_DISPLAYS)


def _parse_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _flatten_nodes(nodes: list[Element | str]) -> Iterator[Element | str]:
    """Yield text nodes and leaf elements iteratively, for markup nested too deeply to render recursively."""
    stack = nodes[::-1]
    while stack:
        node = stack.pop()
        if isinstance(node, Element) and any(
            isinstance(child, Element) for child in node.children
        ):
            stack += reversed(node.children)
        else:
            yield node


def _align_table_columns(rows: list[list[_Cell]]) -> list[str]:
    """Render table rows as lines of text with left-aligned columns."""
    cells = sorted(
        (cell for row in rows for cell in row if cell.lines),
        key=lambda cell: cell.column + cell.span,
    )
    offsets = [0]
    for cell in cells:
        offsets += [offsets[-1]] * (cell.column + cell.span + 1 - len(offsets))
        end_offset = (
            offsets[cell.column]
            + min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
        )
        offsets[-1] = min(max(offsets[-1], end_offset), MAX_TABLE_WIDTH)

    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                padding = max(
                    offsets[cell.column] - widths[line_index],
                    _COLUMN_GAP if parts[line_index] else 0,
                )
                parts[line_index].append(" " * padding + text)
                widths[line_index] += padding + _display_width(text)
        lines += map("".join, parts)
    return lines


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide East Asian characters as two columns and combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
