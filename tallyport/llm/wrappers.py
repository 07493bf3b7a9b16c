"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

Each page starts as an expression that matches only itself. Aligning two expressions generalises
their mismatches: differing texts become a slot, an extra element similar to its neighbour marks
that neighbour as repeated, and any other extra element becomes optional. See Crescenzi, Mecca and
Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web Sites" (2001). Wrappers can
be merged with each other as well as with pages, so one site can be processed by many tasks.
"""

import json
import zlib
from dataclasses import dataclass, field
from itertools import groupby

from tallyport.llm.markup import (
    BOILERPLATE_MARKER,
    PROSE_TAGS,
    TextBlock,
    tag_of,
    tokenize,
)

TEXT, LINKS, GROUP, RUN = "#text", "#links", "#group", "#prose"

# Larger wrappers have their rarest nodes pruned. Pages with those nodes are evaluated individually.
MAX_NODES = 2000
MAX_WITNESSES = 5

_LONGEST_PERIOD = 4
_MAX_ALIGNMENT_CELLS = 40_000


def hash_text(text: str) -> int:
    """Return the CRC32 hash that identifies a text in a wrapper."""
    return zlib.crc32(text.encode())


@dataclass(slots=True)
class Slot:
    """Text statistics for one template position, aggregated over the pages of a site.

    Attributes:
        chars: Total number of non-link characters across all ``pages``.
        constants: Hashes of the texts that appear at this position on all of those pages.
        varies: Whether the text at this position differs between pages.
        witnesses: Hashes of a few distinct articles, so duplicate pages add no evidence.
    """

    pages: int
    chars: int
    constants: list[int]
    varies: bool
    witnesses: list[int]

    def __add__(self, other: "Slot") -> "Slot":
        return Slot(
            self.pages + other.pages,
            self.chars + other.chars,
            sorted(set(self.constants).intersection(other.constants)),
            self.varies or other.varies or self.constants != other.constants,
            sorted({*self.witnesses, *other.witnesses})[:MAX_WITNESSES],
        )


@dataclass(slots=True)
class Node:
    """An element, a sibling group, or a text leaf holding page blocks or a wrapper ``Slot``."""

    label: str
    children: list["Node"] = field(default_factory=list)
    text: list[TextBlock] | Slot | None = None
    optional: bool = False
    repeated: bool = False
    seen: int = 1

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def __str__(self) -> str:
        """Format the subtree in regular expression notation."""
        body = " ".join(map(str, self.children))
        if self.text is not None:
            body = (
                "#const"
                if isinstance(self.text, Slot) and not self.text.varies
                else self.label
            )
        elif self.label not in (GROUP, RUN):
            body = f"<{self.label}> {body} </{tag_of(self.label)}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def parse_page(html: str) -> Node:
    """Parse a page into an expression tree, collapsing repeats and dropping empty elements."""
    stack = [Node("body")]
    for token in tokenize(html):
        if token is None:
            node = stack.pop()
            if node.children:
                node.children = _collapse_siblings(node.children)
                stack[-1].children.append(node)
        elif isinstance(token, str):
            stack.append(Node(token))
        else:
            label = LINKS if 2 * token.link_chars > len(token.text) else TEXT
            stack[-1].children.append(Node(label, text=[token]))
    return Node("body", _collapse_siblings(stack[0].children))


def _collapse_siblings(siblings: list[Node]) -> list[Node]:
    """Collapse runs of prose into ``(p? h2? ...)+`` and other repeating siblings into groups."""
    if len(siblings) == 1 and siblings[0].text:
        return siblings
    collapsed = []
    for is_prose, run in groupby(siblings, _is_prose):
        if not is_prose:
            collapsed += run
            continue
        by_label: dict[str, Node] = {}
        for node in run:
            node.optional = True
            by_label[node.label] = (
                unify(by_label[node.label], node) if node.label in by_label else node
            )
        collapsed.append(
            Node(RUN, [by_label[label] for label in sorted(by_label)], repeated=True)
        )
    return _collapse_tandem_repeats(collapsed) if len(collapsed) > 2 else collapsed


def _is_prose(node: Node) -> bool:
    tag = tag_of(node.label)
    return node.text is not None or tag in PROSE_TAGS and tag != "h1"


def _collapse_tandem_repeats(siblings: list[Node]) -> list[Node]:
    """Collapse 3+ consecutive same-shape siblings, or 2+ such sequences, into a repeated node."""
    if len({node.label for node in siblings}) == len(siblings):
        return siblings
    shapes = [(node.label, _descendant_labels(node)) for node in siblings]
    collapsed, start = [], 0
    while start < len(siblings):
        for period in range(1, _LONGEST_PERIOD + 1):
            end = start + period
            while shapes[end : end + period] == shapes[start : start + period]:
                end += period
            if end - start >= max(3, 2 * period):
                repeat_unit = siblings[start : start + period]
                for i in range(start + period, end):
                    unify(repeat_unit[(i - start) % period], siblings[i])
                collapsed.append(
                    Node(GROUP, repeat_unit) if period > 1 else repeat_unit[0]
                )
                collapsed[-1].repeated = True
                break
        else:
            collapsed.append(siblings[start])
            end = start + 1
        start = end
    return collapsed


def _descendant_labels(node: Node) -> set[str]:
    return {descendant.label for descendant in node.walk()[1:]}


def _smoothed_jaccard(left: set[str], right: set[str]) -> float:
    return (len(left & right) + 0.1) / (len(left | right) + 0.1)


def align(left: list[Node], right: list[Node]) -> list[tuple[Node | None, Node | None]]:
    """Pair siblings with equal labels, preserving order and maximising total similarity.

    Unmatched nodes are paired with None. Very long lists are split in half and aligned recursively.
    """
    labels = [node.label for node in left]
    if labels == [node.label for node in right] and len(set(labels)) == len(labels):
        return list(zip(left, right))
    if len(left) * len(right) > _MAX_ALIGNMENT_CELLS:
        i, j = len(left) // 2, len(right) // 2
        return align(left[:i], right[:j]) + align(left[i:], right[j:])
    right_label_sets = [_descendant_labels(node) for node in right]
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        left_label_set = _descendant_labels(left[i])
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if labels[i] == right[j].label:
                match_score = (
                    0.01 + _smoothed_jaccard(left_label_set, right_label_sets[j]) ** 2
                )
                scores[i][j] = max(scores[i][j], scores[i + 1][j + 1] + match_score)
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        left_only = scores[i][j] == scores[i + 1][j]
        right_only = not left_only and scores[i][j] == scores[i][j + 1]
        pairs.append((None if right_only else left[i], None if left_only else right[j]))
        i, j = i + (not right_only), j + (not left_only)
    return [
        *pairs,
        *((node, None) for node in left[i:]),
        *((None, node) for node in right[j:]),
    ]


def are_similar(left: Node, right: Node) -> bool:
    """Return whether two siblings could be instances of the same repeated element."""
    return (
        left.label == right.label
        and _smoothed_jaccard(_descendant_labels(left), _descendant_labels(right)) > 0.8
    )


def unify(left: Node, right: Node) -> Node:
    """Generalise ``left`` in place to also match ``right``, which must not be reused afterwards."""
    left.optional |= right.optional
    left.repeated |= right.repeated
    left.seen += right.seen
    if left.text is not None:
        left.text += right.text
        return left
    children, prev_unmatched = [], False
    for left_child, right_child in align(left.children, right.children):
        is_unmatched = left_child is None or right_child is None
        node = (
            (left_child or right_child)
            if is_unmatched
            else unify(left_child, right_child)
        )
        node.optional |= is_unmatched
        if (
            children
            and (is_unmatched or prev_unmatched)
            and are_similar(children[-1], node)
        ):
            optional = children[-1].optional and node.optional
            unify(children[-1], node)
            children[-1].optional, children[-1].repeated = optional, True
        else:
            children.append(node)
        prev_unmatched = is_unmatched
    left.children = children
    return left


def build_slot(blocks: list[TextBlock], article_hash: int = 0) -> Slot:
    """Build a slot from the text blocks at one position of a single page."""
    hashes = sorted({hash_text(block.text) for block in blocks})
    chars = sum(len(block.text) - block.link_chars for block in blocks)
    return Slot(1, chars, hashes, False, [article_hash])


def wrapper_of(html: str) -> Node:
    """Build a wrapper from a single page."""
    root = parse_page(html)
    nodes, texts, headlines = [root], [""], []
    for node in nodes:
        nodes += [
            child
            for child in node.children
            if not child.label.endswith(BOILERPLATE_MARKER)
        ]
        texts += [block.text for block in node.text or ()]
        if tag_of(node.label) == "h1":
            headlines += [
                block.text for subnode in node.walk() for block in subnode.text or ()
            ]
    article_hash = hash_text("".join([*headlines, max(texts, key=len)]))
    for node in root.walk():
        if node.text is not None:
            node.text = build_slot(node.text, article_hash)
    return root


def prune(root: Node) -> Node:
    """Prune a wrapper in place to at most ``MAX_NODES`` nodes, keeping the most frequent ones."""
    nodes = root.walk()
    if len(nodes) > MAX_NODES:
        frequency_cutoff = sorted((node.seen for node in nodes), reverse=True)[
            MAX_NODES
        ]
        for node in nodes:
            node.children = [
                child for child in node.children if child.seen > frequency_cutoff
            ]
    return root


def dumps(root: Node) -> str:
    """Serialise a wrapper to JSON, encoding nodes and slots as lists of field values."""

    def get_field_values(value: Node | Slot) -> list:
        return [getattr(value, name) for name in value.__slots__]

    return json.dumps(root, default=get_field_values, separators=(",", ":"))


def loads(text: str) -> Node:
    """Deserialise a wrapper from the JSON produced by ``dumps``."""

    def build_node(label: str, children: list, slot: list | None, *rest) -> Node:
        return Node(
            label,
            [build_node(*child) for child in children],
            slot and Slot(*slot),
            *rest,
        )

    return build_node(*json.loads(text))
