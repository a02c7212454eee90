"""A lenient HTML parser that converts a page into a tree of text blocks."""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import TypeVar

Tree = TypeVar("Tree")

# Maximum number of stack frames that alignment and matching use per level of nesting.
CALLS_PER_LEVEL = 8

TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
        (?:[^<>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/<>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

# HTML elements grouped by layout role. All others are treated as inline.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre dt dd li caption figcaption summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside blockquote button center details dialog div dl fieldset figure footer form "
    "header hgroup main menu nav ol section select table td th tr ul address".split()
)
BREAK_TAGS = frozenset("br hr".split())

# Maps a start tag to the open elements it implicitly closes at the top of the stack.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "button": set(),
    "select": set(),
}


@dataclass(slots=True)
class Text:
    """The text between two block tags. ``linked`` is the number of its characters inside links."""

    text: str
    linked: int


@dataclass(slots=True)
class Block:
    """A block element. ``names`` holds its classes, id and role, lowercased with digits removed."""

    tag: str
    names: str = ""
    children: list[Block | Text] = field(default_factory=list)


def parse(page: str) -> Block:
    """Parse ``page`` to any depth, inferring missing end tags and ignoring unmatched ones."""
    stack = [Block("page")]
    text_buffer: list[str] = []
    # An unclosed link ends with the block it started in, whose depth is ``link_depth``.
    link_chars = link_depth = position = max_depth = 0

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            stack[-1].children.append(Text(text, min(link_chars, len(text))))
        text_buffer.clear()
        link_chars = 0

    for token in TOKEN_PATTERN.finditer(page):
        if token.start() > position:
            text_buffer.append(html.unescape(page[position : token.start()]))
            link_chars += len(text_buffer[-1]) if link_depth else 0
        position = token.end()
        tag, is_end_tag = (token[3] or "").lower(), bool(token[2])
        if tag == "a":
            link_depth = (
                len(stack) if not is_end_tag and "href" in token[4].lower() else 0
            )
        elif tag in BREAK_TAGS:
            text_buffer.append(" ")
        elif tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            flush_text()
            if is_end_tag:
                _close_tag(stack, tag)
            else:
                _close_implied_tags(stack, tag)
            link_depth = link_depth if link_depth <= len(stack) else 0
            if not is_end_tag:
                stack[-1].children.append(block := Block(tag, _extract_names(token[4])))
                stack.append(block)
                max_depth = max(max_depth, len(stack))
    text_buffer.append(html.unescape(page[position:]))
    flush_text()
    ensure_recursion_limit(max_depth)
    return stack[0]


def walk(tree: Tree) -> Iterator[Tree]:
    """Yield ``tree`` and all its descendants in document order (pre-order)."""
    stack = [tree]
    while stack:
        yield (node := stack.pop())
        stack += reversed(getattr(node, "children", ()))


def ensure_recursion_limit(depth: int) -> None:
    """Raise the recursion limit if needed to process a tree of the given ``depth``.

    This is safe because Python-to-Python calls do not consume the native stack.
    """
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 500 + CALLS_PER_LEVEL * depth))


def _close_implied_tags(stack: list[Block], start_tag: str) -> None:
    tags_to_close = IMPLIED_END_TAGS.get(start_tag, {"p"})
    while stack[-1].tag in tags_to_close:
        stack.pop()


def _close_tag(stack: list[Block], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return


def _extract_names(raw_attributes: str) -> str:
    if not raw_attributes:
        return ""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    values = [attributes.get(name, "") for name in ("class", "id", "role")]
    if "hidden" in attributes or DISPLAY_NONE_PATTERN.search(
        attributes.get("style", "")
    ):
        values.append("hidden")
    normalised = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(values)).lower()
    return " ".join(sorted(set(re.sub(r"\d+", "", normalised).split())))
