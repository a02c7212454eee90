"""Union-free regular expressions for the pages of one site (RoadRunner; Crescenzi et al., 2001).

Each page starts as a wrapper that matches only that page. Aligning two wrappers produces one that
matches the pages of both by resolving each mismatch: differing texts become a data slot, an element
whose occurrence count differs becomes a repeated group, and any other unmatched element becomes
optional. Because tags nest, the token streams are aligned one sibling list at a time.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby, takewhile

import xxhash

from eventlake.llm.markup import (
    PARAGRAPH_TAGS,
    Block,
    Text,
    ensure_recursion_limit,
    walk,
)

TEXT_LABEL = "#text"
GROUP_LABEL = "#group"

# A site may generate new class names for every page. To bound the wrapper's size, once a sibling
# list has this many distinct labels, new labels share one slot per tag. This only affects which
# text lengths are averaged: every element is still read and classified by its own name.
MOST_LABELS = 64

# A text counts as shared once it has been identical in this many distinct articles.
MIN_REPEATS = 3


@dataclass(slots=True)
class Node:
    """An element, text or repeated group, with statistics aggregated over its occurrences.

    ``constant`` is the checksum of a text that never varied, or None for a data slot. ``chars`` and
    ``linked`` count a text's total characters and those inside links. ``articles`` holds just
    enough fingerprints of the articles containing a constant to determine whether it is shared.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    articles: tuple[int, ...] = ()

    def fixed_text(self) -> int | None:
        """Return the text checksum if the element's only child is a constant text, else None."""
        return self.children[0].constant if len(self.children) == 1 else None


def expand_groups(siblings: list[Node]) -> list[tuple[Node, bool]]:
    """Flatten the groups in ``siblings`` and return ``(node, is_repeated)`` pairs."""
    return [
        (member, node.label == GROUP_LABEL)
        for node in siblings
        for member in (node.children if node.label == GROUP_LABEL else [node])
    ]


def checksum(text: Text) -> int:
    return zlib.crc32(text.text.encode(errors="replace"))


def get_label(dom_node: Block | Text) -> str:
    """Return the label that nodes are aligned on. An unnamed container uses its first child."""
    if isinstance(dom_node, Text):
        return TEXT_LABEL
    if dom_node.names or dom_node.tag in PARAGRAPH_TAGS or not dom_node.children:
        return f"{dom_node.tag} {dom_node.names}".rstrip()
    first_child = dom_node.children[0]
    return f"{dom_node.tag} >{TEXT_LABEL if isinstance(first_child, Text) else first_child.tag}"


def get_tag(label: str) -> str:
    return label.partition(" ")[0]


def build_wrapper(page: Block, fingerprint: int | None = None) -> Node:
    """Build the wrapper for a single page, optionally with a precomputed article fingerprint."""
    fingerprints = (article_fingerprint(page) if fingerprint is None else fingerprint,)

    def build_node(dom_node: Block | Text) -> Node:
        if isinstance(dom_node, Text):
            return Node(
                TEXT_LABEL,
                [],
                False,
                1,
                len(dom_node.text),
                dom_node.linked,
                checksum(dom_node),
                fingerprints,
            )
        return Node(
            get_label(dom_node), [build_node(child) for child in dom_node.children]
        )

    return build_node(page)


def article_fingerprint(page: Block) -> int:
    """Hash the titles and longest text, so that duplicates match even if ads or dates differ."""
    blocks = _collect_blocks(page)
    candidates = [
        block for tag in ("article", "main") for block in blocks if block.tag == tag
    ]
    titled_block = next(
        (
            b
            for b in candidates
            if any(nested.tag == "h1" for nested in _collect_blocks(b))
        ),
        None,
    )
    if titled_block or len(candidates) == 1:
        blocks = _collect_blocks(titled_block or candidates[0])
    texts = [
        (b.tag, child.text)
        for b in blocks
        for child in b.children
        if isinstance(child, Text)
    ]
    titles = [text for tag, text in texts if tag in ("h1", "h2")]
    longest = max((text for _, text in texts), key=len, default="")
    return (
        xxhash.xxh3_64_intdigest("\n".join([*titles, longest]).encode(errors="replace"))
        >> 1
    )


def _collect_blocks(block: Block) -> list[Block]:
    return [dom_node for dom_node in walk(block) if isinstance(dom_node, Block)]


def align(wrapper: Node, other: Node) -> Node:
    """Generalise ``wrapper`` to also match the pages of ``other``. Both inputs are mutated."""
    wrapper.seen += other.seen
    wrapper.chars += other.chars
    wrapper.linked += other.linked
    wrapper.optional |= other.optional
    if wrapper.constant != other.constant:
        wrapper.constant = None
    if wrapper.label == TEXT_LABEL and wrapper.constant is None:
        wrapper.articles = ()
    elif other.articles and len(wrapper.articles) < MIN_REPEATS:
        wrapper.articles = tuple(sorted({*wrapper.articles, *other.articles}))
    if wrapper.label == GROUP_LABEL:
        wrapper.children = _merge_group_members([wrapper, other])
    elif wrapper.children or other.children:
        wrapper.children = _align_siblings(wrapper.children, other.children)
    return wrapper


def expression(node: Node) -> str:
    """Render the wrapper as a regular expression over tags, with #PCDATA for a data slot."""
    inner = "".join([expression(child) for child in node.children])
    if node.label == GROUP_LABEL:
        return f"({inner}){'*' if node.optional else '+'}"
    if node.label == TEXT_LABEL:
        pattern = "#PCDATA" if node.constant is None else "#CONSTANT"
    else:
        pattern = f"<{get_tag(node.label)}>{inner}</{get_tag(node.label)}>"
    return f"({pattern})?" if node.optional else pattern


def serialize_wrapper(wrapper: Node) -> str:
    """Serialize the wrapper as a flat JSON list of nodes, with children before their parent."""
    rows = [
        (
            n.label,
            len(n.children),
            n.optional,
            n.seen,
            n.chars,
            n.linked,
            n.constant,
            n.articles,
        )
        for n in walk(wrapper)
    ]
    return json.dumps(rows[::-1], separators=",:")


def loads(serialized: str) -> Node:
    stack: list[tuple[Node, int]] = []
    for label, n_children, *rest, articles in json.loads(serialized):
        children = [stack.pop() for _ in range(n_children)]
        node = Node(label, [child for child, _ in children], *rest, tuple(articles))
        stack.append((node, 1 + max((height for _, height in children), default=0)))
    ((wrapper, height),) = stack
    ensure_recursion_limit(height)
    return wrapper


def _align_siblings(left: list[Node], right: list[Node]) -> list[Node]:
    """Align siblings, matching the fixed prefix and suffix first to keep them out of groups."""
    prefix_len = _count_fixed_prefix(left, right)
    suffix_len = _count_fixed_prefix(left[prefix_len:][::-1], right[prefix_len:][::-1])
    (left_prefix, left_middle, left_suffix), (
        right_prefix,
        right_middle,
        right_suffix,
    ) = (
        (
            side[:prefix_len],
            side[prefix_len : len(side) - suffix_len],
            side[len(side) - suffix_len :],
        )
        for side in (left, right)
    )
    return [
        *[align(a, b) for a, b in zip(left_prefix, right_prefix)],
        *_align_variable_nodes(left_middle, right_middle),
        *[align(a, b) for a, b in zip(left_suffix, right_suffix)],
    ]


def _count_fixed_prefix(left: list[Node], right: list[Node]) -> int:
    def is_fixed(pair: tuple[Node, Node]) -> bool:
        left_key, right_key = ((node.label, node.fixed_text()) for node in pair)
        return left_key == right_key and left_key[1] is not None

    return len(list(takewhile(is_fixed, zip(left, right))))


def _align_variable_nodes(left: list[Node], right: list[Node]) -> list[Node]:
    if _get_labels(left) != _get_labels(right):
        if (
            len(known_labels := {node.label for node, _ in expand_groups(left)})
            >= MOST_LABELS
        ):
            for node, _ in expand_groups(right):
                node.label = (
                    node.label if node.label in known_labels else get_tag(node.label)
                )
        repeating_labels = _find_repeating_labels(
            expand_groups(left), expand_groups(right)
        )
        left, right = _collapse_repeating_runs(
            left, repeating_labels
        ), _collapse_repeating_runs(right, repeating_labels)
    if _get_labels(left) == _get_labels(right):
        return [align(a, b) for a, b in zip(left, right)]

    aligned = []
    matcher = SequenceMatcher(
        None, _get_labels(left), _get_labels(right), autojunk=False
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        if opcode == "equal":
            pairs = zip(left[left_start:left_end], right[right_start:right_end])
            aligned += [align(a, b) for a, b in pairs]
        else:
            for unmatched in left[left_start:left_end] + right[right_start:right_end]:
                unmatched.optional = True
                aligned.append(unmatched)
    return aligned


def _get_labels(nodes: list[Node]) -> list[str]:
    return [node.label for node in nodes]


def _find_repeating_labels(
    left: list[tuple[Node, bool]], right: list[tuple[Node, bool]]
) -> set[str]:
    left_counts, right_counts = (
        Counter(node.label for node, _ in side) for side in (left, right)
    )
    mismatched = {
        label
        for label, max_count in (left_counts | right_counts).items()
        if max_count > 1 and left_counts[label] != right_counts[label]
    }
    return mismatched | {
        node.label for node, is_repeated in left + right if is_repeated
    }


def _collapse_repeating_runs(
    siblings: list[Node], repeating_labels: set[str]
) -> list[Node]:
    """Collapse each consecutive run of groups and nodes with repeating labels into one group."""
    collapsed = []
    for is_repeated, run in groupby(
        siblings,
        lambda node: node.label == GROUP_LABEL or node.label in repeating_labels,
    ):
        run = list(run)
        if is_repeated:
            collapsed.append(
                Node(
                    GROUP_LABEL,
                    _merge_group_members(run),
                    all(node.optional for node in run),
                )
            )
        else:
            collapsed += run
    return collapsed


def _merge_group_members(run: list[Node]) -> list[Node]:
    """Merge nodes by label. If several remain, each is optional as the expression has no union."""
    members: dict[str, Node] = {}
    for node in run:
        for member in node.children if node.label == GROUP_LABEL else [node]:
            existing = members.get(member.label)
            members[member.label] = (
                member if existing is None else align(existing, member)
            )
    for member in members.values():
        member.optional = len(members) > 1
    return list(members.values())
