"""Parse real-world HTML into an element tree, inferring omitted tags.

Implements the main tree construction rules of the HTML standard. Parsing accepts any input and runs
in linear time, except that closing a misnested formatting tag costs one step for each block still
open inside it.
"""

import re
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})
LISTS = frozenset({"ul", "ol", "menu", "dir"})
# Block-level elements, which implicitly close an open paragraph.
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr li main nav p pre search section summary table
    xmp""".split()
    )
)

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HEAD_TAGS = frozenset(
    "base link meta noframes noscript script style template title".split()
)
_FOREIGN = frozenset({"svg", "math"})
_FORMATTING = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = ROW_GROUPS | CELLS | {"tr", "caption", "colgroup", "col"}

# Scope boundaries: a search for an open element stops at these tags.
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELLS | {"caption", "object"}
# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    "a": ({"a"}, _SCOPE | BLOCKS),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"optgroup"}, _SCOPE),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
}
# The intermediate elements required between a table and its rows or cells.
_IMPLIED_TABLE_PARENTS = {
    "tr": ("tbody",),
    "td": ("tbody", "tr"),
    "th": ("tbody", "tr"),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element with its tag, attributes and children (elements and text nodes)."""

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children: list[Element | str] = []
        self.strays: list[Element | str] = []

    def elements(self) -> Iterator["Element"]:
        """Iterate over child elements, skipping text nodes."""
        return (child for child in self.children if not isinstance(child, str))


class Page:
    """A parsed page, with its element tree in ``root`` and its CSS source in ``style_sheets``.

    Content inside a table but outside its cells is stored in the table's ``strays``. Browsers
    render such content before the table (foster parenting). Nesting depth is unlimited.
    """

    def __init__(self, html: str):
        self.root = Element("html")
        self.style_sheets: list[str] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = {}
        html = re.sub(r"\r\n?", "\n", html.removeprefix("\ufeff").replace("\0", ""))
        position = 0
        while markup := _MARKUP.search(html, position):
            self._text(_decode_entities(html[position : markup.start()]))
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
                if self._open[-1].tag in _RAW_TEXT:
                    position = self._raw_text(html, position)
        self._text(_decode_entities(html[position:]))

    def _text(self, text: str) -> None:
        if text.strip():
            self._leave_head()
        if text:
            self._attach(text)

    def _raw_text(self, html: str, start: int) -> int:
        element = self._open[-1]
        end_tag_match = re.compile(rf"(?ai)</{element.tag}[\s/>]").search(html, start)
        end = end_tag_match.start() if end_tag_match else len(html)
        text = html[start:end]
        element.children.append(
            _decode_entities(text) if element.tag == "textarea" else text
        )
        if element.tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.style_sheets.append(text)
        return end

    def _start(self, tag: str, raw_attributes: str) -> None:
        matches = reversed(_ATTRIBUTE.findall(raw_attributes))
        element = Element(
            tag,
            {
                name.lower(): _decode_entities("".join(value))
                for name, *value in matches
            },
        )
        if tag == "html":
            for name, value in element.attributes.items():
                self.root.attributes.setdefault(name, value)
            return
        if tag not in _HEAD_TAGS:
            self._leave_head()
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._close({"table"}, _TABLE_SCOPE)
        if tag in _TABLE_PARTS and not self._make_way_in_table(tag):
            return

        self._attach(element)
        self._push(element)
        if tag in _VOID or (
            raw_attributes.endswith("/") and self._find(_FOREIGN, _SCOPE)
        ):
            self._pop()

    def _end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE)):
            self._start(tag, "")
        if tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _FORMATTING:
            self._end_formatting(tag)
        elif tag not in ("body", "html"):
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element, reparenting any blocks still open inside it.

        Each block's existing children are wrapped in a clone of the formatting element.
        """
        depth = self._find({tag}, _SCOPE)
        if not depth:
            return
        closed_elements = self._open[depth:]
        self._close_from(depth)
        for parent, element in pairwise(closed_elements):
            if element.tag in BLOCKS:
                parent.children.pop()
                formatting_clone = Element(tag, closed_elements[0].attributes)
                block_clone = Element(element.tag, element.attributes)
                formatting_clone.children, block_clone.children = element.children, [
                    formatting_clone
                ]
                self._attach(block_clone)
                self._push(block_clone)

    def _make_way_in_table(self, tag: str) -> bool:
        """Close elements and insert implied parents for ``tag``; return False outside a table."""
        depth = self._find({"table"}, _TABLE_SCOPE)
        if not depth:
            return False
        for parent_tag in _IMPLIED_TABLE_PARENTS.get(tag, ()):
            depth += 1
            allowed_tags = ROW_GROUPS if parent_tag == "tbody" else {parent_tag}
            if depth == len(self._open) or self._open[depth].tag not in allowed_tags:
                self._close_from(depth)
                self._push(Element(parent_tag))
                self._open[depth - 1].children.append(self._open[depth])
        self._close_from(depth + 1)
        return True

    def _attach(self, node: Element | str) -> None:
        parent = self._open[-1]
        if parent.tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PARTS
        ):
            self._open[self._find({"table"}, _TABLE_SCOPE)].strays.append(node)
        else:
            parent.children.append(node)

    def _leave_head(self) -> None:
        if self._open[-1].tag == "head":
            self._pop()

    def _close(self, tags: set[str], scope: set[str]) -> None:
        if depth := self._find(tags, scope):
            self._close_from(depth)

    def _find(self, tags: set[str], scope: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._open))
        self._open.append(element)

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._pop()


def _decode_entities(text: str) -> str:
    """Decode HTML character references, replacing invalid code points with U+FFFD."""
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
