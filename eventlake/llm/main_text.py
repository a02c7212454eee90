"""Main content extraction from a single page using its site's induced wrapper.

The wrapper records which positions hold text that varies across pages, and how much. The article is
the smallest subtree that contains most of that text. Static notices, link lists and elements that
the markup identifies as boilerplate are excluded.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Set
from dataclasses import dataclass
from itertools import takewhile

from eventlake.llm.markup import PARAGRAPH_TAGS, Block, Text, walk
from eventlake.llm.wrappers import (
    MIN_REPEATS,
    Node,
    checksum,
    get_label,
    expand_groups,
    get_tag,
)

# Tags, and tokens in class names, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select fieldset".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer hidden masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Boilerplate tokens that can also name a topic, followed by layout tokens that never do.
AMBIGUOUS_NAMES = frozenset(
    "banner complementary consent cookie cookies menu modal navigation notice related share "
    "social".split()
)
LAYOUT_NAMES = frozenset(
    "area articles bar block box buttons container content icons items links list panel posts "
    "section stories text tools wrapper".split()
)
# Modifier classes such as "with-sidebar" or "tag-social" do not identify an element's role.
MODIFIER_NAME_PATTERN = re.compile(
    r"(?:has|with|no|tag|category)[_-].*|.*[_-](?:enabled|disabled|allowed)"
)
ARTICLE_TAGS = frozenset({"article", "main"})
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}

# Minimum shared-text ratio of a near-duplicate article. The second applies if its title is unique.
NEAR_DUPLICATE_RATIO = 0.5
RETITLED_DUPLICATE_RATIO = 0.8

MAIN_CONTENT_RATIO = 0.6
LINK_DENSITY_THRESHOLD = 0.5

# Prefer a container with a title and paragraphs unless another outweighs it by this factor.
TITLE_WEIGHT_FACTOR = 4

# Repeated multi-field containers (records), such as comments and teasers, are down-weighted.
RECORD_TAGS = frozenset({"article", "div", "li"})
RECORD_WEIGHT = 0.1

# A wrapper node and whether it repeats.
WrapperPosition = tuple[Node, bool]


@dataclass(slots=True)
class ContentNode:
    """A block or text node, weighted by ``mass``: the expected variable text length at its position.

    ``fixed`` is the length of its text shared by multiple articles, including any excluded text.
    """

    tag: str
    mass: float
    text: str = ""
    children: tuple[ContentNode, ...] = ()
    names: str = ""
    repeats: bool = False
    is_record: bool = False
    fixed: float = 0
    inner_tags: Set[str] = frozenset()

    def texts(self) -> list[str]:
        return [node.text for node in walk(self) if node.text]

    def titles(self) -> list[ContentNode]:
        return (
            [node for node in walk(self) if node.tag == "h1"] if self.has("h1") else []
        )

    def has(self, *tags: str) -> bool:
        return self.tag in tags or not self.inner_tags.isdisjoint(tags)


def extract_article_text(
    page: Block, wrapper: Node, template: Collection[int] = ()
) -> str:
    """Return the article's text blocks in document order, joined by spaces.

    ``template`` holds the checksums of the texts that appear with most of the site's articles.
    """
    content_tree = _match_block(page, wrapper, template, frozenset())
    article_parts = _find_article_parts(content_tree)
    if content_tree.fixed >= sum(part.mass for part in article_parts):
        # If a site's pages are duplicates or near-duplicates, the shared text is the article.
        full_parts = _find_article_parts(_match_block(page, wrapper, None, frozenset()))
        if not content_tree.mass or _is_near_duplicate(full_parts, article_parts):
            article_parts = full_parts
    return " ".join(text for part in article_parts for text in part.texts())


def _is_near_duplicate(
    full_parts: list[ContentNode], variable_parts: list[ContentNode]
) -> bool:
    """Check whether ``full_parts``, the article including shared text, is mostly shared text."""
    titles = [title for part in variable_parts for title in part.titles() if title.mass]
    titles = titles or [
        part for part in variable_parts[:1] if part.tag == "h2" and part.mass
    ]
    texts = {text for part in full_parts for text in part.texts()}
    min_ratio = RETITLED_DUPLICATE_RATIO if titles else NEAR_DUPLICATE_RATIO
    is_mostly_shared = sum(part.fixed for part in full_parts) >= min_ratio * sum(
        part.mass for part in full_parts
    )
    return is_mostly_shared and all(
        text in texts for title in titles for text in title.texts()
    )


def _match_block(
    block: Block,
    wrapper_node: Node,
    template: Collection[int] | None,
    enclosing_tags: frozenset[str],
) -> ContentNode:
    """Strip boilerplate from ``block`` and weight its children by their ``wrapper_node`` positions.

    ``enclosing_tags`` holds the tags of its ancestors. If ``template`` is ``None``, shared text is
    weighted like any other text.
    """
    positions_by_label = defaultdict(list)
    for position in expand_groups(wrapper_node.children):
        positions_by_label[position[0].label].append(position)
    repeating_by_label = {
        label: [position for position in positions if position[1]]
        for label, positions in positions_by_label.items()
    }
    enclosing_tags |= {block.tag}
    in_article = not enclosing_tags.isdisjoint(ARTICLE_TAGS)
    label_counts, parts, pending_heading, total_shared_length = Counter(), [], [], 0
    for child in block.children:
        label = get_label(child)
        label = label if label in positions_by_label else get_tag(label)
        positions = positions_by_label.get(label) or [(Node(label), False)]
        position, repeats = _find_child_position(
            positions, repeating_by_label.get(label), child, label_counts[label]
        )
        label_counts[label] += 1
        heading, pending_heading = pending_heading, []
        if isinstance(child, Text):
            mass = _expected_text_length(
                child,
                position,
                may_link=_is_link_allowed(block, position, enclosing_tags),
            )
            shared_length = mass if len(position.articles) >= MIN_REPEATS else 0
            total_shared_length += shared_length
            is_template = shared_length and template and position.constant in template
            if mass and not is_template or block.tag == "h1" and in_article:
                # Text shared by only some articles is kept, but adds no weight when locating the article.
                weight = mass if template is None else mass - shared_length
                parts.append(ContentNode("", weight, child.text, fixed=shared_length))
        elif not (
            maybe_boilerplate := _is_boilerplate(child, in_article)
        ) or _has_topical_name(child, enclosing_tags):
            part = _match_block(child, position, template, enclosing_tags)
            if maybe_boilerplate and not any(
                node.tag == "p" and node.mass for node in part.children
            ):
                continue
            total_shared_length += part.fixed
            part.repeats = repeats
            part.is_record = repeats and _looks_like_record(child, enclosing_tags)
            if part.children:
                # Keep a template heading if prose directly follows it.
                parts += [*heading, part] if part.tag in PROSE_TAGS else [part]
            elif child.tag in SUBHEADINGS:
                pending_heading = _keep_unlinked_heading(child)
    mass = sum(part.mass * (RECORD_WEIGHT if part.is_record else 1) for part in parts)
    tags = {tag for part in parts for tag in (part.tag, *part.inner_tags)}
    return ContentNode(
        block.tag,
        mass,
        "",
        tuple(parts),
        block.names,
        fixed=total_shared_length,
        inner_tags=tags,
    )


def _is_link_allowed(
    block: Block, wrapper_node: Node, enclosing_tags: frozenset[str]
) -> bool:
    """Allow link text in titles and in an article's blockquotes and variable paragraphs."""
    is_prose = (
        "blockquote" in enclosing_tags
        or block.tag == "p"
        and wrapper_node.constant is None
    )
    return (
        block.tag == "h1"
        or "article" in enclosing_tags
        and "li" not in enclosing_tags
        and is_prose
    )


def _looks_like_record(block: Block, enclosing_tags: frozenset[str]) -> bool:
    """Check whether ``block`` looks like a comment or teaser.

    Blocks that start with a subheading, and prose-only blocks in an article, are sections instead.
    """
    if block.tag not in RECORD_TAGS or len(block.children) < 2:
        return False
    tags = [getattr(child, "tag", None) for child in block.children]
    has_subheading = tags[0] in ("h2", "h3") and _keep_unlinked_heading(
        block.children[0]
    )
    is_prose = (
        "article" in enclosing_tags
        and block.tag != "article"
        and PROSE_TAGS.issuperset(tags)
    )
    return not (has_subheading or is_prose)


def _keep_unlinked_heading(heading: Block) -> list[ContentNode]:
    """Return ``heading`` as a zero-weight node, or an empty list if it has no unlinked text."""
    texts = [
        child
        for child in heading.children
        if isinstance(child, Text) and not child.linked
    ]
    text_nodes = tuple(ContentNode("", 0, text.text) for text in texts)
    return [ContentNode(heading.tag, 0, children=text_nodes)] if text_nodes else []


def _find_child_position(
    positions: list[WrapperPosition],
    repeating: list[WrapperPosition] | None,
    child: Block | Text,
    index: int,
) -> WrapperPosition:
    """Return the wrapper position of the ``index``-th child with a given label.

    If the label also has a repeating position, static text is matched by checksum instead of order.
    """
    if not repeating or len(positions) == 1:
        return positions[min(index, len(positions) - 1)]
    contents = child.children if isinstance(child, Block) else []
    text_hash = (
        checksum(contents[0])
        if len(contents) == 1 and isinstance(contents[0], Text)
        else None
    )
    return next(
        (
            position
            for position in positions
            if text_hash and position[0].fixed_text() == text_hash
        ),
        repeating[0],
    )


def _expected_text_length(text: Text, wrapper_node: Node, may_link: bool) -> float:
    """Return the mean text length at this position, or 0 for a disallowed link where links are usual."""
    chars, link_chars = (
        (wrapper_node.chars, wrapper_node.linked)
        if wrapper_node.chars
        else (len(text.text), text.linked)
    )
    is_link = (
        min(link_chars / chars, text.linked / len(text.text)) > LINK_DENSITY_THRESHOLD
    )
    return 0 if is_link and not may_link else chars / wrapper_node.seen


def _is_boilerplate(block: Block, in_article: bool) -> bool:
    tokens = _tokenize_names(block)
    is_header = not in_article and (block.tag == "header" or "header" in tokens)
    if not (is_header or block.tag in BOILERPLATE_TAGS or tokens & BOILERPLATE_NAMES):
        return False
    # Keep blocks that contain the article: a layout may be named after its sidebar, and a form may
    # wrap the whole page. A site header often has a title and a tagline, so it needs more paragraphs.
    tag_counts = Counter(node.tag for node in walk(block) if isinstance(node, Block))
    has_body = tag_counts["article"] or tag_counts["p"] > (1 if is_header else 0)
    return not (tag_counts["main"] or tag_counts["h1"] and has_body)


def _tokenize_names(block: Block) -> set[str]:
    names = [
        name
        for name in block.names.split()
        if not MODIFIER_NAME_PATTERN.fullmatch(name)
    ]
    return {token for name in names for token in re.split(r"[_-]+", name) if token}


def _has_topical_name(block: Block, enclosing_tags: frozenset[str]) -> bool:
    """Check whether a name like "social-history" may be an article topic rather than boilerplate.

    Such a block is kept only if the wrapper shows that it has paragraphs that vary across pages.
    """
    tokens = _tokenize_names(block)
    if "article" not in enclosing_tags or block.tag in BOILERPLATE_TAGS:
        return False
    return (
        tokens & BOILERPLATE_NAMES <= AMBIGUOUS_NAMES
        and not tokens <= BOILERPLATE_NAMES | LAYOUT_NAMES
    )


def _find_article_parts(node: ContentNode) -> list[ContentNode]:
    """Descend to the innermost article container and return its content with any preceding titles."""
    leading_titles = []
    while node.tag != "article" and (body := _find_article_container(node)):
        preceding = list(takewhile(lambda child: child is not body, node.children))
        titles = (
            []
            if body.has("h1")
            else [title for child in preceding for title in child.titles()]
        )
        if (
            not titles
            and not body.has("h1")
            and body.children[0].tag in PROSE_TAGS - SUBHEADINGS
        ):
            titles = [child for child in preceding[-1:] if child.tag == "h2"]
        leading_titles = leading_titles + titles
        node = body
    return leading_titles + _drop_trailing_records(node)


def _find_article_container(node: ContentNode) -> ContentNode | None:
    """Return the child container of ``node`` that holds the whole article, if any."""
    candidates = [child for child in node.children if _is_container(child)]
    semantic_candidates = [child for child in candidates if child.has(*ARTICLE_TAGS)]
    if not candidates:
        return None
    best = max(
        semantic_candidates or candidates,
        key=lambda child: (not child.is_record, child.mass),
    )

    title_tag = "h1" if node.has("h1") else "h2"
    titled = [
        child
        for child in semantic_candidates or candidates
        if child.has(title_tag) and child.has("p")
    ]
    has_explicit_markup = bool(semantic_candidates) and title_tag == "h1"
    if len(titled) == 1 and (
        has_explicit_markup or TITLE_WEIGHT_FACTOR * titled[0].mass >= best.mass
    ):
        return titled[0]
    if semantic_candidates and best.mass >= (1 - MAIN_CONTENT_RATIO) * node.mass:
        return best
    has_direct_paragraphs = title_tag == "h1" and any(
        child.tag == "p" for child in node.children
    )
    is_dominant = best.mass >= MAIN_CONTENT_RATIO * node.mass and not best.repeats
    return (
        best
        if is_dominant
        and not has_direct_paragraphs
        and not _has_continuation(best, candidates)
        else None
    )


def _has_continuation(body: ContentNode, candidates: list[ContentNode]) -> bool:
    """Check whether ``body`` continues in a sibling with the same names, e.g. after an advert."""
    same_named = [
        candidate
        for candidate in candidates
        if body.names and candidate.names == body.names
    ]
    return len(same_named) > 1 and all(
        child.tag in PROSE_TAGS for node in same_named for child in node.children
    )


def _is_container(node: ContentNode) -> bool:
    is_layout_table = node.tag == "table" and node.has("p", "h1")
    return bool(node.children) and (node.tag not in PROSE_TAGS or is_layout_table)


def _drop_trailing_records(node: ContentNode) -> list[ContentNode]:
    """Return the children of ``node`` without any trailing record lists after its paragraphs."""

    def is_record_list(child: ContentNode) -> bool:
        return _is_container(child) and any(
            item.is_record for item in (child, *child.children)
        )

    children = list(node.children)
    if any(child.tag == "p" for child in children):
        while is_record_list(children[-1]):
            children.pop()
    return children
