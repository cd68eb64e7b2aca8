"""Parsing and rendering of XML in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    from_xml,
    lit,
    map_filter,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from forecourt.functions.base import ColumnOrName, to_column, let, make_struct
from forecourt.functions.lists import null_to_empty_array
from forecourt.functions.text import null_to_empty, empty_to_null

_TEXT_CONTENT = "#text"
_FILLER_FIELD = "_filler"
_CORRUPT_RECORD_COLUMN = "_malformed"
_READ_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": _TEXT_CONTENT,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark stops parsing at the root's closing tag, so check that only comments and similar markup follow it.
_MISC_PATTERN = r"(?:[\s\x{FEFF}]++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
_SINGLE_ROOT_PATTERN = (
    rf"(?s)\A{_MISC_PATTERN}<([^\s/>]++)(?>[^>]*/>|.*?</\1\s*>){_MISC_PATTERN}\z"
)
# A nested element may share the root's name. In that case use the last closing tag, unless the root closes earlier.
_ENDS_WITH_ROOT_PATTERN = (
    rf"(?s)\A{_MISC_PATTERN}<([^\s/>]++).*</\1\s*>{_MISC_PATTERN}\z"
)
_MARKUP_PATTERN = (
    r"""(?s)<(?:!--.*?--|!\[CDATA\[.*?]]|\?.*?\?|(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
)

_ILLEGAL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_NEEDS_ESCAPING = r"[\x00-\x1F&<>\x{FFFE}\x{FFFF}]"
# Line breaks are also escaped so each document stays on one line and parsers preserve carriage returns.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}


def parse_xml(text: ColumnOrName, schema: str) -> Column:
    """Parse a document's root element into a struct, returning null if the XML is malformed.

    `schema` lists the root's children without namespace prefixes; attribute names start with '_'.
    """
    text = to_column(text)
    parsed = from_xml(text, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _READ_OPTIONS)
    validated = let(
        parsed,
        lambda root: when(
            root[_CORRUPT_RECORD_COLUMN].isNull(),
            root.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )
    return when(
        text.rlike(_SINGLE_ROOT_PATTERN)
        | text.rlike(_ENDS_WITH_ROOT_PATTERN) & _has_one_root(text),
        validated,
    )


def parse_children(text: ColumnOrName, tag: str) -> Column:
    """Parse each `tag` element under the root into a map of child name to content.

    Return null if the XML is malformed. Spark can't parse an element that starts with text
    as a map, so failed documents are retried with a placeholder child inserted before that text.
    """
    schema = f"`{tag}` array<map<string,string>>"
    opening_tag_pattern = rf"<(?:[^\s:<>/]+:)?\Q{tag}\E(?:\s[^>]*)?(?<!/)>"
    root = coalesce(
        parse_xml(text, schema),
        parse_xml(
            regexp_replace(text, opening_tag_pattern, f"$0<{_FILLER_FIELD}/>"), schema
        ),
    )

    def drop_internal_fields(children: Column) -> Column:
        return map_filter(
            children, lambda name, _: ~name.isin(_TEXT_CONTENT, _FILLER_FIELD)
        )

    return let(
        root,
        lambda parsed: when(
            parsed.isNotNull(),
            transform(null_to_empty_array(parsed[tag]), drop_internal_fields),
        ),
    )


def render_element(tag: str, *children: Column) -> Column:
    """Wrap already rendered children in an element, skipping nulls."""
    return concat_ws("", lit(f"<{tag}>"), *children, lit(f"</{tag.split()[0]}>"))


def render_value_element(
    tag: str, value: ColumnOrName, required: bool = False
) -> Column:
    """Render an element with escaped text content. Return null for an empty value unless `required` is set."""
    text = null_to_empty(value) if required else empty_to_null(value)
    escaped = regexp_replace(text, _ILLEGAL_CHARACTERS, "")
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    content = when(text.rlike(_NEEDS_ESCAPING), escaped).otherwise(text)
    return concat(lit(f"<{tag}>"), content, lit(f"</{tag.split()[0]}>"))


def _has_one_root(text: Column) -> Column:
    def update_state(state: Column, tag: Column) -> Column:
        depth_delta = (
            when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        )
        return make_struct(
            depth=state["depth"] + depth_delta,
            outermost=state["outermost"] + (state["depth"] <= 0).cast("int"),
        )

    tags = F.filter(
        regexp_extract_all(text, lit(_MARKUP_PATTERN), 0),
        lambda markup: ~markup.rlike(r"\A<[!?]"),
    )
    return (
        aggregate(tags, make_struct(depth=lit(0), outermost=lit(0)), update_state)[
            "outermost"
        ]
        == 1
    )
