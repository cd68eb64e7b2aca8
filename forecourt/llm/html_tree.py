"""Parse arbitrary HTML into an element tree, inferring omitted end tags as browsers do.

Implements the rules of the HTML standard that affect visible text or block boundaries. Parsing time is
linear in the page length, even for malformed markup.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
CELL_TAGS = _names("td th")
ROW_GROUP_TAGS = _names("thead tbody tfoot")
BLOCK_TAGS = HEADING_TAGS | _names(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer
    form header hgroup hr li listing main menu nav ol p pre search section summary table ul xmp"""
)
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _names(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FORMATTING_TAGS = _names("a b big code em font i nobr s small strike strong tt u")
_WRAPPER_TAGS = _names("html head body")
_FOREIGN_TAGS = _names("svg math")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _names("tr caption colgroup")
_TABLE_SCOPE = _names("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _names("applet button caption marquee object")
_ITEM_SCOPE = (_SCOPE | BLOCK_TAGS) - _names("address div p")

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "li": ({"li"}, _ITEM_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, _SCOPE | {"select"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE | {"ruby"})),
}
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<end>/)?(?P<name>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?P<whole>>)?
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"(?<=&#)0*+(\d{0,8})\d*+(?<=\d{9})", re.ASCII)


@dataclass(slots=True)
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page into a tree rooted at a single `body` element."""
    builder = _TreeBuilder()
    for token_type, value, raw_attributes in _tokenize(
        html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    ):
        if token_type == "text":
            builder.add(value)
        elif token_type == "end":
            builder.end(value)
        else:
            builder.start(value, raw_attributes)
    return builder.open[0]


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (type, text or tag name, raw start tag attributes) tokens, where type is "text", "start" or "end"."""
    pos = foreign_depth = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield "text", _decode_entities(html[pos : match.start()]), ""
        pos = match.end()
        if not match["whole"]:
            continue
        tag = match["name"].lower()
        yield "end" if match["end"] else "start", tag, match["attributes"]
        if match["end"]:
            foreign_depth = max(foreign_depth - (tag in _FOREIGN_TAGS), 0)
        elif (foreign_depth or tag in _FOREIGN_TAGS) and match["attributes"].endswith(
            "/"
        ):
            yield "end", tag, ""
        elif tag in _FOREIGN_TAGS:
            foreign_depth += 1
        elif tag in _RAW_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
                .search(html, pos)
                .start()
            )
            yield "text", (
                _decode_entities(html[pos:end])
                if tag in ("textarea", "title")
                else html[pos:end]
            ), ""
            pos = end
    if pos < len(html):
        yield "text", _decode_entities(html[pos:]), ""


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python won't parse thousands of digits, and eight already exceed any code point.
    return unescape(
        _OVERLONG_CHARREF_PATTERN.sub(r"0\1", text) if "&#" in text else text
    )


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body")]
        self._too_deep = Counter()

    def add(self, node: Element | str) -> None:
        self.open[-1].children.append(node)

    def start(self, tag: str, raw_attributes: str) -> None:
        matches = (
            reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
            if raw_attributes
            else []
        )
        attributes = {
            key.lower(): _decode_entities("".join(value)) for key, *value in matches
        }
        if (
            tag in _WRAPPER_TAGS
            or tag in _TABLE_PART_TAGS
            and not self._make_room_in_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        if tag in HEADING_TAGS and self.open[-1].name in HEADING_TAGS:
            self.open.pop()
        self.add(element := Element(tag, attributes))
        if tag in _VOID_TAGS:
            return
        if len(self.open) < _MAX_DEPTH or tag in _RAW_TEXT_TAGS:
            self.open.append(element)
        else:
            self._too_deep[tag] += 1

    def end(self, tag: str) -> None:
        if self._too_deep[tag]:
            self._too_deep[tag] -= 1
        elif tag in _WRAPPER_TAGS:
            return
        elif tag == self.open[-1].name:
            self._close({tag}, ())
        elif tag == "br" or tag == "p" and not self._find({"p"}, _SCOPE):
            self.add(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close({tag}, () if tag == "template" else _TABLE_SCOPE)
        elif tag in BLOCK_TAGS or tag in _SCOPE:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE | {"ol", "ul"} if tag == "li" else _SCOPE,
            )
        elif (
            not self._close({tag}, _SCOPE | BLOCK_TAGS)
            and tag in _FORMATTING_TAGS
            and (depth := self._find({tag}, _SCOPE))
        ):
            # Misnested tags: closing a formatting element from inside a nested block leaves that block open.
            del self.open[depth]

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements that can't contain this tag and open a row if a cell needs one. Return False outside a table."""
        parent_tags = {
            "table",
            *(ROW_GROUP_TAGS if tag in CELL_TAGS or tag == "tr" else ()),
            *(["tr"] if tag in CELL_TAGS else ()),
        }
        if depth := self._find(parent_tags, {"template"}):
            del self.open[depth + 1 :]
            if tag in CELL_TAGS and self.open[-1].name != "tr":
                self.start("tr", "")
        return depth > 0 or self._too_deep["table"] > 0

    def _find(self, tags, scope) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if none is found before a `scope` boundary."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in tags:
                return depth
            if self.open[depth].name in scope:
                break
        return 0

    def _close(self, tags, scope) -> bool:
        if depth := self._find(tags, scope):
            del self.open[depth:]
            self._too_deep.clear()
        return depth > 0
