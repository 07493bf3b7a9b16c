"""Tokenize possibly malformed HTML into a well-nested stream of block tags and text blocks."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# An element whose depth and height both reach this limit is emitted only if its signature is new.
MAX_DEPTH = 60
# Label suffix for elements whose own markup identifies them as boilerplate.
BOILERPLATE_MARKER = "!"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up body text.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption address".split()
)
# Containers that may wrap the article regardless of their name, and descendant tags that suggest so.
LAYOUT_TAGS = frozenset("div form section article".split())
_ARTICLE_HINT_TAGS = frozenset("main article aside h1 p".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "div section article main center details summary hgroup fieldset table caption tr td th".split()
    )
)
# Elements whose content is not displayed as page text, and void elements, which have no content.
_IGNORED_TAGS = frozenset(
    "button select label svg template object canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th", "caption"},
}

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|adverts?|advertis\w+|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?"
    r"|newsletter|subscribe|signup|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|pagination"
    r"|pager|sidebar|widgets?|complementary|related|recommended|share|sharing|social|masthead"
    r"|topbar|footer|contentinfo|comments?|replies|reply|discussion)\b"
)
# Qualifiers such as "has-sidebar" or "tag-social" describe an element without identifying its role.
_QUALIFIER_PATTERN = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category) \w+|comments (?:open|closed)"
    r"|content sidebar (?:left|right|wrap))"
)
# Boilerplate ARIA roles. As a class or id, the same words could also refer to article content.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog dialog menubar search status toolbar".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
_HEADER_NAME_PATTERN = re.compile(r"\bheader\b")
_ARTICLE_NAME_PATTERN = re.compile(r"\b(?:article|main|post|entry|story)\b")

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>])"
    r"""(?:[^<>]*+(?<=["'\s]/)>|.*?(?:</\1\s*>|\Z))"""
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_DECIMAL_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TextBlock(NamedTuple):
    """The text between block tags, with its position on the page and its link character count."""

    position: int
    text: str
    link_chars: int


def tag_of(label: str) -> str:
    """Return the tag name at the start of a label."""
    return label.partition(" ")[0]


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop words, and whether it is hidden or a control."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    is_control = values.get("role", "").lower() in _BOILERPLATE_ROLES
    return (
        " ".join(_NAME_PART_PATTERN.findall(raw_names)).lower(),
        is_hidden or is_control,
    )


def _unescape_html(raw: str) -> str:
    return (
        html.unescape(_DECIMAL_CHARREF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
    )


class _TagStack(list[str]):
    """A stack of tags with O(1) membership checks."""

    def __init__(self):
        self._counts: Counter[str] = Counter()

    def __contains__(self, tag: str) -> bool:
        return self._counts.get(tag, 0) > 0

    def append(self, tag: str) -> None:
        self._counts[tag] += 1
        super().append(tag)

    def pop(self) -> str:
        self._counts[self[-1]] -= 1
        return super().pop()


class _ParserState:
    """Tracks open elements and buffered text while parsing a page."""

    def __init__(self):
        self.tokens: list[str | TextBlock | None] = []
        self.depth = 0
        self._tags = _TagStack()
        self._in_article = [False]
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._skipped = _TagStack()

    def text(self, raw: str) -> None:
        if not self._skipped:
            self._pieces.append(_unescape_html(raw))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0
            self._after_break &= raw.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if self._skipped:
            if tag == self._skipped[0] or tag in _BLOCK_TAGS:
                self._skipped.append(tag)
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith("/")
            and self._is_aside(tag, attributes)
        ):
            self._skipped.append(tag)

    def end(self, tag: str) -> None:
        if self._skipped and tag in self._skipped:
            while self._skipped.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_text()
            self._in_link = False
            while self._skipped:
                self._skipped.pop()
            matching_tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            if any(name in self._tags for name in matching_tags):
                for depth, name in enumerate(reversed(self._tags), 1):
                    if name in matching_tags:
                        return self._close(depth)

    def finish(self) -> None:
        self._end_text()
        self._close(len(self._tags))

    @staticmethod
    def _is_aside(tag: str, attributes: str) -> bool:
        """Return whether an inline element should be excluded from the surrounding text."""
        if (
            tag in _IGNORED_TAGS
            or not attributes
            or tag in ("html", "body", "tbody", "thead")
        ):
            return tag in _IGNORED_TAGS
        names, is_boilerplate = _parse_attributes(attributes)
        return (
            is_boilerplate
            or _BOILERPLATE_NAME_PATTERN.search(names.replace("comment", ""))
            is not None
        )

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        while self._tags and (
            self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(1)
        label = self._label(tag, attributes)
        self._tags.append(tag)
        self._in_article.append(
            self._in_article[-1] or _ARTICLE_NAME_PATTERN.search(label) is not None
        )
        self.tokens.append(label)
        self.depth = max(self.depth, len(self._tags))

    def _label(self, tag: str, attributes: str) -> str:
        if not attributes and tag not in _BOILERPLATE_TAGS:
            return tag
        names, is_boilerplate = _parse_attributes(attributes)
        label = f"{tag} {names}".strip()
        if _HEADER_NAME_PATTERN.search(label):
            # Keep an article's own header because it contains the headline.
            is_boilerplate |= not (
                self._in_article[-1] or _ARTICLE_NAME_PATTERN.search(names)
            )
        else:
            is_boilerplate |= tag in _BOILERPLATE_TAGS
        if tag not in HEADING_TAGS:
            is_boilerplate |= (
                _BOILERPLATE_NAME_PATTERN.search(_QUALIFIER_PATTERN.sub("", names))
                is not None
            )
        return f"{label} {BOILERPLATE_MARKER}" if is_boilerplate else label

    def _close(self, count: int) -> None:
        for _ in range(count):
            self._tags.pop()
            self._in_article.pop()
            self.tokens.append(None)

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.tokens.append(
                TextBlock(len(self.tokens), text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _find_deep_elements(tokens: list[str | TextBlock | None]) -> dict[int, tuple]:
    """Map the position of each element with a height of at least ``MAX_DEPTH`` to its signature.

    The signature is the tag or, for boilerplate, the features that determine whether the element
    wraps the article.
    """
    signatures, stack = {}, [(0, 0, frozenset())]
    for position, token in enumerate(tokens):
        if isinstance(token, str):
            stack.append((position, 0, _ARTICLE_HINT_TAGS & {tag_of(token)}))
        elif token is None:
            (start, height, hints), (parent_start, parent_height, parent_hints) = (
                stack.pop(),
                stack.pop(),
            )
            stack.append(
                (parent_start, max(parent_height, height + 1), parent_hints | hints)
            )
            if height >= MAX_DEPTH:
                label, tag = tokens[start], tag_of(tokens[start])
                boilerplate_signature = tag in LAYOUT_TAGS, "head" in label, hints
                signatures[start] = (
                    boilerplate_signature
                    if label.endswith(BOILERPLATE_MARKER)
                    else (tag,)
                )
    return signatures


def _limit_depth(
    tokens: list[str | TextBlock | None],
) -> Iterator[str | TextBlock | None]:
    """Limit nesting depth by unwrapping deeply nested elements that repeat an ancestor's signature."""
    signatures = _find_deep_elements(tokens)
    open_signatures = set()
    stack = []
    for position, token in enumerate(tokens):
        should_emit = True
        if isinstance(token, str):
            signature = signatures.get(position) if len(stack) >= MAX_DEPTH else None
            should_emit = signature is None or signature not in open_signatures
            open_signatures.add(signature)
            stack.append((signature, should_emit))
        elif token is None:
            signature, should_emit = stack.pop()
            if should_emit:
                open_signatures.discard(signature)
        if should_emit:
            yield token


def tokenize(page: str) -> Iterator[str | TextBlock | None]:
    """Emit a label at each block element's start, None at its end, and the text blocks in between.

    A label is the tag followed by the words of its class, id, role and itemprop, without digits.
    Inline tags are unwrapped, and scripts, styles and comments are dropped. Missing end tags are
    inserted and unmatched ones ignored. Character references are decoded and whitespace is
    collapsed. A single ``<br>`` becomes a space, and two in a row end the text block.
    """
    parser = _ParserState()
    parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.text(text)
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(parts[-1])
    parser.finish()
    return (
        _limit_depth(parser.tokens)
        if parser.depth > 2 * MAX_DEPTH
        else iter(parser.tokens)
    )
