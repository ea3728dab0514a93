"""Resolve the CSS cascade for each element from a page's own style rules.

Selectors made of tags, classes and ids, with descendant or child combinators, are stored in a trie.
Tree traversal tracks the trie nodes matched by ancestors, so each element is tested only against
rules that can still match it. Conditional rules, such as those under ``@media`` or with a
pseudo-class, are ignored.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

from coursemart.llm.html_tree import Element

_DESCENDANT, _CHILD = " ", ">"
_INLINE_RANK = (1,)

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(f"{_COMPOUND}(?:[ >]{_COMPOUND})*+")
_SELECTOR_PART = re.compile(r"[.#]?[\w-]+|.")


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort by ascending cascade precedence."""

    important: bool
    rank: tuple[int, ...]
    place: int
    name: str
    value: str


class _SelectorPrefix:
    """A selector trie node. If ``lasts`` is true, it stays active for all descendants."""

    def __init__(self, lasts: bool):
        self.lasts = lasts
        self.next: dict[str, _SelectorPrefix] = {}
        self.settings: dict[str, _Declaration] = {}


class Cascade(NamedTuple):
    """The selector matching state at one position in a page's element tree."""

    waiting: tuple[_SelectorPrefix, ...]

    @classmethod
    def of(cls, style_sheets: Iterable[str]) -> Self:
        """Build the initial cascade from style sheets, before entering the root element."""
        root = _SelectorPrefix(lasts=True)
        for order, (selectors, block) in enumerate(_parse_rules(style_sheets)):
            if declarations := _resolve_declarations(_parse_declarations(block, ())):
                for parts in filter(None, map(_parse_selector, selectors.split(","))):
                    prefix, rank = root, (0, *_compute_specificity(parts), order)
                    for part in parts:
                        prefix = prefix.next.setdefault(
                            part, _SelectorPrefix(part == _DESCENDANT)
                        )
                    ranked = (
                        decl._replace(rank=rank) for decl in declarations.values()
                    )
                    prefix.settings = _resolve_declarations(
                        [*prefix.settings.values(), *ranked]
                    )
        return cls((root,) if root.next else ())

    def enter(self, element: Element) -> tuple[dict[str, str], Self]:
        """Return the cascaded property values of ``element`` and the cascade for its children."""
        attributes = element.attributes
        child_cascade = self
        declarations = (
            _parse_declarations(attributes["style"], _INLINE_RANK)
            if "style" in attributes
            else []
        )
        if self.waiting:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            simple_selectors = {
                "*",
                element.tag,
                f"#{attributes.get('id', '')}",
                *classes,
            }
            active = [node for node in self.waiting if node.lasts]
            stack = list(self.waiting)
            while stack:
                prefix = stack.pop()
                declarations += prefix.settings.values()
                stack += map(prefix.next.get, prefix.next.keys() & simple_selectors)
                active += filter(None, map(prefix.next.get, (_DESCENDANT, _CHILD)))
            child_cascade = self._replace(waiting=tuple(dict.fromkeys(active)))
        return {decl.name: decl.value for decl in sorted(declarations)}, child_cascade


def _parse_rules(style_sheets: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each top-level rule."""
    for sheet in style_sheets:
        tokens = re.split("([{}])", _COMMENT.sub("", sheet))
        selector_stack = []
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                selector_stack.append(text.rpartition(";")[2])
            elif selector_stack:
                selectors = selector_stack.pop()
                if not selector_stack:
                    yield selectors, text


def _parse_selector(selector: str) -> list[str]:
    """Split a selector into tags, classes, ids and combinators; return ``[]`` if unsupported."""
    normalized = re.sub(" ?> ?", _CHILD, _DESCENDANT.join(selector.split()))
    parts = (
        _SELECTOR_PART.findall(normalized) if _SELECTOR.fullmatch(normalized) else []
    )
    return [part if part[0] in ".#" else part.lower() for part in parts]


def _compute_specificity(parts: list[str]) -> tuple[int, int, int]:
    first_chars = [part[0] for part in parts]
    return (
        first_chars.count("#"),
        first_chars.count("."),
        sum(map(str.isalpha, first_chars)),
    )


def _parse_declarations(block: str, rank: tuple[int, ...]) -> list[_Declaration]:
    matches = enumerate(_DECLARATION.findall(block.lower()))
    return [
        _Declaration(bool(important), rank, i, name, value)
        for i, (name, value, important) in matches
    ]


def _resolve_declarations(
    declarations: Iterable[_Declaration],
) -> dict[str, _Declaration]:
    return {decl.name: decl for decl in sorted(declarations)}
