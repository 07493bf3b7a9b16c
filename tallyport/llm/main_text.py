"""Extract a page's main text using the wrapper induced for its site.

Text that repeats on every page of a site is treated as template text. The article is located where
the slots contain the most non-template, non-link text, averaged across the site. This finds a short
article even when it appears next to a long notice or comment thread.
"""

import math
from collections.abc import Iterator, Set
from dataclasses import dataclass

from tallyport.llm import wrappers
from tallyport.llm.markup import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    LAYOUT_TAGS,
    PROSE_TAGS,
    TextBlock,
    tag_of,
)
from tallyport.llm.wrappers import GROUP, LINKS, MAX_WITNESSES, RUN, TEXT, Node

# Score multiplier applied for each of these tags that a part contains.
_TAG_WEIGHTS = {"main": 1000, "article": 6, "h1": 8, "h2": 2}
# Weight multiplier that penalizes repeated records, such as comments or teasers.
_RECORD_WEIGHT = 0.1

_BODY_TEXT_TAGS = PROSE_TAGS | {TEXT}
_SECTION_TAGS = PROSE_TAGS - {"h4", "h5", "h6", "address"} | {"table"}
_ROW_AND_CELL_TAGS = frozenset({"tr", "td", "th"})
# Pseudo-tag for an article list that also has plain items, so its links are not dropped as a menu.
_PROSE_LIST_TAG = "#list"


@dataclass(slots=True, eq=False)
class _Part:
    """An element or text node of the page. ``weight`` estimates how much content it contains."""

    label: str
    children: list["_Part"]
    blocks: list[TextBlock]
    weight: float
    tags: set[str]
    repeated: bool = False
    has_records: bool = False

    @property
    def tag(self) -> str:
        return tag_of(self.label)

    def all_blocks(self) -> list[TextBlock]:
        return self.blocks or [
            block for child in self.children for block in child.all_blocks()
        ]


def _match_children_to_wrapper(
    node: Node, wrapper: Node | None
) -> Iterator[tuple[Node, Node | None]]:
    """Yield each child of a page node with its matching wrapper node, or None if unmatched."""
    wrapper_children = wrapper.children if wrapper else []
    for child, match in wrappers.align(node.children, wrapper_children):
        if child is not None:
            repeated_matches = (
                c for c in wrapper_children if c.repeated and c.label == child.label
            )
            yield child, match or next(repeated_matches, None)


def _extract_text_part(
    node: Node, wrapper: Node | None, ancestors: tuple[str, ...]
) -> list[_Part]:
    """Convert a text node to at most one part, dropping template text and navigation links.

    Plain prose can repeat across pages by chance, so more articles are required to classify it as
    template text. Inside ``<article>``, it is always kept.
    """
    parent, tag = ancestors[-1], tag_of(ancestors[-1])
    is_article_prose = parent in PROSE_TAGS and "article" in map(tag_of, ancestors)
    allows_links = (
        tag in HEADING_TAGS | _ROW_AND_CELL_TAGS
        or parent == "p"
        or _PROSE_LIST_TAG in ancestors
    )
    if node.label == LINKS and not allows_links:
        return []
    slot = wrapper.text if wrapper else wrappers.build_slot(node.text)
    min_witnesses = MAX_WITNESSES if slot.varies else 3 if parent in PROSE_TAGS else 2
    blocks, weight = node.text, (slot.chars + 1) / slot.pages
    if slot.constants and len(slot.witnesses) >= min_witnesses and not is_article_prose:
        template_hashes = set(slot.constants)
        content_blocks = [
            block
            for block in blocks
            if wrappers.hash_text(block.text) not in template_hashes
        ]
        weight -= sum(len(block.text) for block in blocks) - sum(
            len(block.text) for block in content_blocks
        )
        # Subheadings and column headers belong to the article even if they repeat on every page.
        blocks = (
            blocks
            if parent in (HEADING_TAGS - {"h1"}) or tag == "th"
            else content_blocks
        )
    return (
        [_Part(node.label, [], blocks, max(weight, 0.01), {node.label})]
        if blocks
        else []
    )


def _extract_parts(
    node: Node, wrapper: Node | None, ancestors: tuple[str, ...] = ()
) -> list[_Part]:
    """Convert a node to weighted parts, flattening groups. Return an empty list if nothing remains."""
    if node.text is not None:
        return _extract_text_part(node, wrapper, ancestors)
    if node.label.endswith(BOILERPLATE_MARKER) and not _wraps_article(node):
        return []
    is_group = node.label in (GROUP, RUN)
    repeated = node.repeated or bool(wrapper and wrapper.repeated)
    label = node.label
    path = (
        ancestors
        if is_group
        else (*ancestors, _PROSE_LIST_TAG if _is_prose_list(node, ancestors) else label)
    )
    children = [
        part
        for pair in _match_children_to_wrapper(node, wrapper)
        for part in _extract_parts(*pair, path)
    ]
    if is_group or not children:
        return children
    part = _Part(
        label, children, [], sum(child.weight for child in children), {tag_of(label)}
    )
    part.tags.update(*(child.tags for child in children))
    if repeated and "h1" not in part.tags and _is_record(node):
        part.weight *= _RECORD_WEIGHT
        part.tags -= _TAG_WEIGHTS.keys()
        part.has_records = True
    part.repeated = repeated
    part.has_records |= any(child.has_records for child in children)
    return [part]


def _is_prose_list(node: Node, ancestors: tuple[str, ...]) -> bool:
    """Return whether an element is a list inside ``<article>`` whose blocks are at most half links."""
    if tag_of(node.label) not in ("ul", "ol") or "article" not in map(
        tag_of, ancestors
    ):
        return False
    text_nodes = [descendant for descendant in node.walk() if descendant.text]
    return sum(len(t.text) * (-1 if t.label == LINKS else 1) for t in text_nodes) >= 0


def _field_tags(node: Node) -> list[str]:
    """Return the tags of an element's direct children, including text nodes."""
    return [
        tag_of(field.label)
        for child in node.children
        for field in (child.children if child.label == RUN else [child])
    ]


def _is_record(node: Node) -> bool:
    """Return whether an element has multiple fields, such as author and text, and is not a section."""
    fields = _field_tags(node)
    is_section = tag_of(node.label) in _ROW_AND_CELL_TAGS | {
        "section"
    } or _SECTION_TAGS.issuperset(fields)
    return len(fields) > 1 and not is_section


def _wraps_article(node: Node) -> bool:
    """Return whether an element marked as boilerplate, such as a layout container, wraps the article."""
    tags = {tag_of(descendant.label) for descendant in node.walk()}
    is_layout = tag_of(node.label) in LAYOUT_TAGS
    has_columns = "sidebar" in node.label and {"article", "aside"} <= set(
        _field_tags(node)
    )
    has_article_text = {"h1", "p"} <= tags and "head" not in node.label
    return "main" in tags or is_layout and (has_article_text or has_columns)


def _content_score(part: _Part) -> float:
    """Score a part as an article candidate. A lone heading, such as the site name, gets no boost."""
    if (
        part.tags <= HEADING_TAGS | {"div", "header", TEXT, LINKS}
        and len(part.all_blocks()) == 1
    ):
        return part.weight
    return part.weight * math.prod(_TAG_WEIGHTS.get(tag, 1) for tag in part.tags)


def _is_body_fragment(parent: _Part, part: _Part) -> bool:
    """Return whether a part is only a fragment of its parent's body text."""
    if part.blocks or part.tag in _BODY_TEXT_TAGS and "article" not in part.tags:
        return True
    if part.tags & {"h1", "main"}:
        return False
    sibling_tags = {child.tag for child in parent.children}
    is_data_table = (
        part.tag == "table" and "p" in sibling_tags and not part.tags & {"p", "div"}
    )
    continues_text = sibling_tags >= {"h1", "p"} and not part.tags & {"h2", "article"}
    has_duplicate_label = [child.label for child in parent.children].count(
        part.label
    ) > 1
    has_specific_label = part.label not in ("div", "tr", "td", "table", "article")
    return (
        is_data_table
        or continues_text
        or part.repeated
        or has_duplicate_label
        and has_specific_label
    )


def _find_body_path(root: _Part) -> list[_Part]:
    """Return the path from the root to the article body, following the highest-scoring children."""
    path = [root]
    while path[-1].tag != "article":
        best_child = max(path[-1].children, key=_content_score)
        if _is_body_fragment(path[-1], best_child):
            break
        path.append(best_child)
    return path


def _collect_blocks(part: _Part, tags: Set[str]) -> list[TextBlock]:
    if part.tag in tags:
        return part.all_blocks()
    return [block for child in part.children for block in _collect_blocks(child, tags)]


def _is_record_list(part: _Part) -> bool:
    """Return whether a part is a record list or the leftover heading of a dropped one."""
    has_only_headings = len(_collect_blocks(part, HEADING_TAGS)) == len(
        part.all_blocks()
    )
    return has_only_headings or part.has_records and part.tag != "table"


def _extract_body_blocks(body: _Part) -> list[TextBlock]:
    """Return body blocks in order, without trailing record lists or a flat page's surrounding content."""
    parts = body.children
    if prose_indices := [
        i for i, part in enumerate(parts) if part.tag in _BODY_TEXT_TAGS
    ]:
        if body.tag == "body" and max(parts, key=_content_score).tag in _BODY_TEXT_TAGS:
            parts = parts[prose_indices[0] : prose_indices[-1] + 1]
        else:
            parts = [
                p
                for i, p in enumerate(parts)
                if i <= prose_indices[-1] or not _is_record_list(p)
            ]
    return sorted(block for part in parts for block in part.all_blocks())


def _extract_lead_blocks(path: list[_Part], has_title: bool) -> list[TextBlock]:
    """Return the headline before the body, plus the blocks between them if it is in a sibling part."""
    for depth in reversed(range(len(path) - 1)):
        preceding = path[depth].children[: path[depth].children.index(path[depth + 1])]
        if h1_indices := [i for i, part in enumerate(preceding) if "h1" in part.tags]:
            if depth and depth == len(path) - 2:
                return sorted(
                    block
                    for part in preceding[h1_indices[-1] :]
                    for block in part.all_blocks()
                )
            return (
                []
                if has_title
                else sorted(_collect_blocks(preceding[h1_indices[-1]], {"h1"}))
            )
    return []


def extract_main_text(page: str, wrapper: Node | None = None) -> str:
    """Return the text blocks of a page's article in document order, separated by blank lines."""
    if not (parts := _extract_parts(wrappers.parse_page(page), wrapper)):
        return ""
    path = _find_body_path(parts[0])
    blocks = _extract_body_blocks(path[-1])
    if "h1" not in path[-1].tags:
        blocks = (
            _extract_lead_blocks(
                path, has_title=blocks[0] in _collect_blocks(path[-1], HEADING_TAGS)
            )
            + blocks
        )
    return "\n\n".join(block.text for block in blocks)
