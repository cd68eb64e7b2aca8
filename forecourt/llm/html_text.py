"""Extract visible text from HTML, laid out as a browser would render it without style sheets."""

import re
from collections.abc import Iterator
from itertools import zip_longest
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from forecourt.llm.frames import NormalizedInput, repartition_if_small
from forecourt.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Rendering rules from the HTML standard's default style sheet.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template title video".split()
)
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | {"caption", "legend", "optgroup", "option", "tr"}
)
_BLANK_LINE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "table",
    "xmp",
}
_LIST_TAGS = frozenset(["dir", "menu", "ol", "ul"])
_PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
_INDENTED_TAGS = frozenset(["blockquote", "dd"])
_TABLE_GRID_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr"}
_VISIBILITY = {"visible": True, "hidden": False, "collapse": False}

# Wider cells don't affect column width and larger spans are clamped, so padding can't blow up the output size.
_MAX_COLUMN_WIDTH = 60
_MAX_SPAN = 32

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add `title` and `text` columns with each page's title and visible text. Boilerplate is not removed.

    Block elements start a new line, and blank lines separate paragraphs, headings, lists and tables. List items
    get a bullet or number and are indented by depth, table cells are padded into columns, and preformatted
    text keeps its whitespace. Scripts, styles, comments, templates, closed dialogs and details, and content
    hidden by a `hidden` attribute or an inline style are excluded. Style sheets aren't applied.

    Pages of any length are rendered independently without a shuffle, so duplicate rows get the same result.
    Malformed markup is repaired and never raises. A null or empty page has empty text, and a missing title is
    null. Empty input returns no rows.
    """

    @arrow_udf("title string, text string")
    def render_pages(html_batch: pa.Array) -> pa.Array:
        trees = (parse_html(html.as_py()) for html in html_batch)
        results = [(find_title(tree), render_text(tree)) for tree in trees]
        return pa.array(results, pa.struct({"title": pa.string(), "text": pa.string()}))

    normalized = NormalizedInput(pages)
    df = repartition_if_small(normalized.rows).withColumn(
        "page", render_pages(make_valid_utf8(normalized.text(html_column)))
    )
    return normalized.with_results(df, title=col("page.title"), text=col("page.text"))


def render_text(element: Element) -> str:
    return "\n".join(_FlowLayout().lines_of(element.children))


def find_title(element: Element) -> str | None:
    if element.name == "title":
        return _WHITESPACE_PATTERN.sub(" ", "".join(element.children)).strip(" ")
    children = (
        node
        for node in element.children
        if isinstance(node, Element) and node.name not in ("svg", "template")
    )
    return next(
        (title for title in map(find_title, children) if title is not None), None
    )


class _FlowLayout:
    """Builds the text lines of one layout box, such as the page, a list item or a table cell."""

    def __init__(
        self, visible: bool = True, preformatted: bool = False, in_list: bool = False
    ):
        self._visible = visible
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines: list[str] = []
        self._line: list[str] = []
        self._space_due = self._gap_due = False
        self._numbers: Iterator[int] | None = None

    def lines_of(self, nodes: list[Element | str]) -> list[str]:
        self._add_all(nodes)
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _box(self, nodes: list[Element | str], in_list: bool = False) -> list[str]:
        return _FlowLayout(self._visible, self._preformatted, in_list).lines_of(nodes)

    def _add_all(self, nodes: list[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, Element):
                self._add_element(node)
            elif self._visible:
                self._add_text(node)

    def _add_element(self, element: Element) -> None:
        tag, style = element.name, _parse_style(element)
        if _is_hidden(element, style):
            return
        parent_state = self._visible, self._preformatted, self._numbers
        self._visible = _VISIBILITY.get(style.get("visibility"), self._visible)
        if "white-space" in style or tag in _PREFORMATTED_TAGS:
            self._preformatted = style.get("white-space", "pre").startswith(
                ("pre", "break")
            )
        if tag in _LIST_TAGS:
            self._numbers = _iter_item_numbers(element) if tag == "ol" else None
        is_block = (
            not style["display"].startswith(("inline", "contents"))
            if "display" in style
            else tag in _LINE_BREAK_TAGS
        )
        needs_blank_line = (
            tag in _BLANK_LINE_TAGS or tag in _LIST_TAGS and not self._in_list
        )

        if is_block:
            self._end_line(needs_blank_line)
        self._add_content(element, is_block)
        if is_block:
            self._end_line(needs_blank_line)
        self._visible, self._preformatted, self._numbers = parent_state

    def _add_content(self, element: Element, is_block: bool) -> None:
        tag, children = element.name, element.children
        if tag == "br":
            self._break_line()
        elif tag == "table":
            self._add_table(element)
        elif tag == "li" and is_block:
            marker = f"{next(self._numbers)}. " if self._numbers else "- "
            self._add_lines(self._box(children, in_list=True), marker)
        elif tag in _INDENTED_TAGS and is_block:
            self._add_lines(self._box(children), "  ")
        elif tag == "details" and "open" not in element.attributes:
            self._add_all(list(_iter_visible_children(element, {"summary"}))[:1])
        elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
            self._add_all([children[0].removeprefix("\n"), *children[1:]])
        else:
            self._add_all(children)

    def _add_table(self, table: Element) -> None:
        """Render a table, placing captions and any content outside its cells above the rows, as browsers do."""
        groups = sorted(
            _iter_visible_children(table, ROW_GROUP_TAGS | {"tr"}),
            key=lambda g: (g.name != "thead", g.name == "tfoot"),
        )
        rows = [
            row
            for group in groups
            for row in (
                [group] if group.name == "tr" else _iter_visible_children(group, {"tr"})
            )
        ]
        for parent in [
            table,
            *[group for group in groups if group.name != "tr"],
            *rows,
        ]:
            self._add_all(
                [
                    node
                    for node in parent.children
                    if isinstance(node, str) or node.name not in _TABLE_GRID_TAGS
                ]
            )
        self._add_lines(
            _format_table(
                [
                    [
                        (cell, self._box([cell]))
                        for cell in _iter_visible_children(row, CELL_TAGS)
                    ]
                    for row in rows
                ]
            ),
            "",
        )

    def _add_text(self, text: str) -> None:
        if self._preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._write(line)
                self._break_line()
            self._write(text)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space_due |= text.startswith(" ")
            self._write(text.strip(" "))
            self._space_due |= text.endswith(" ")

    def _add_lines(self, lines: list[str], marker: str) -> None:
        self._end_line()
        for i, line in enumerate(lines):
            self._write(line and (" " * len(marker) if i else marker) + line)
            self._break_line()

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._gap_due and self._lines and self._lines[-1]:
            self._lines.append("")
        self._line.append(" " + text if self._space_due and self._line else text)
        self._space_due = self._gap_due = False

    def _break_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip(" ")
        if line or self._lines:
            self._lines.append(line)
        self._line = []

    def _end_line(self, needs_blank_line: bool = False) -> None:
        if self._line:
            self._break_line()
        self._gap_due |= needs_blank_line


def _parse_style(element: Element) -> dict[str, str]:
    return (
        dict(_CSS_DECLARATION_PATTERN.findall(element.attributes["style"].lower()))
        if "style" in element.attributes
        else {}
    )


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    hidden = (
        "hidden" in element.attributes
        or element.name == "dialog"
        and "open" not in element.attributes
    )
    return (
        element.name in _HIDDEN_TAGS
        or style.get("display", "none" if hidden else "") == "none"
    )


def _iter_visible_children(parent: Element, tags) -> Iterator[Element]:
    matches = (
        child
        for child in parent.children
        if isinstance(child, Element) and child.name in tags
    )
    return (child for child in matches if not _is_hidden(child, _parse_style(child)))


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*+(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _iter_item_numbers(ordered_list: Element) -> Iterator[int]:
    items = list(_iter_visible_children(ordered_list, {"li"}))
    step = -1 if "reversed" in ordered_list.attributes else 1
    number = (
        _get_int_attribute(ordered_list, "start", 1 if step > 0 else len(items)) - step
    )
    for item in items:
        yield (number := _get_int_attribute(item, "value", number + step))
    while True:
        yield (number := number + step)


def _format_table(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    """Format rows of (cell, rendered lines) pairs as aligned text lines. A spanning cell goes in its first column."""
    grid, widths, rowspan_ends = [], {}, {}
    for row_idx, row in enumerate(rows):
        row_cells, column = {}, 0
        for cell, lines in row:
            while rowspan_ends.get(column, 0) > row_idx:
                column += 1
            colspan, rowspan = (
                min(max(_get_int_attribute(cell, attribute, 1), 1), _MAX_SPAN)
                for attribute in ("colspan", "rowspan")
            )
            rowspan_ends.update(
                dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
            )
            if lines:
                row_cells[column] = lines
                line_widths = [
                    width
                    for width in map(_display_width, lines)
                    if width <= _MAX_COLUMN_WIDTH
                ]
                widths[column] = max([widths.get(column, 0), *line_widths])
            column += colspan
        grid.append(row_cells)

    offsets, offset = {}, 0
    for column in sorted(widths):
        offsets[column], offset = offset, offset + widths[column] + 2
    return [
        _format_row_line(cell_texts, [offsets[c] for c in row_cells])
        for row_cells in grid
        for cell_texts in zip_longest(*row_cells.values())
    ]


def _format_row_line(cell_texts: tuple[str | None, ...], offsets: list[int]) -> str:
    line, pos = [], 0
    for cell_text, offset in zip(cell_texts, offsets):
        if cell_text:
            padding = min(
                max(offset - pos, 2 if line else 0), _MAX_SPAN * _MAX_COLUMN_WIDTH
            )
            line.append(" " * padding + cell_text)
            pos += padding + _display_width(cell_text)
    return "".join(line)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    return (
        len(text)
        if text.isascii()
        else sum(0 if combining(c) else 1 + (east_asian_width(c) in "WF") for c in text)
    )
