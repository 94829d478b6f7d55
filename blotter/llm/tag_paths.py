"""Parse an HTML page into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Inline elements, and void elements (no content and no end tag).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark math nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Block elements used for prose structure rather than page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd table thead tbody tfoot tr td th caption figure figcaption "
    "hgroup details summary address".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Elements whose content is not rendered as body text.
UNSEEN = frozenset(
    "script style title template noscript iframe object svg canvas audio video select textarea "
    "button label".split()
)

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager toolbar header masthead footer foot "
    "contentinfo copyright legal sidebar side aside complementary widget related recommended "
    "trending teaser share sharing social comment comments reply replies discussion cookie cookies "
    "consent gdpr notice alert dialog popup modal newsletter subscribe signup login search".split()
)
ARTICLE_WORDS = frozenset("article story entry post content main".split())
STATE_WORDS = frozenset("has with without no is tag category".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class TagPath:
    """Block elements that share a path of tags and classes, with aggregate text statistics."""

    tag: str
    parent: "TagPath | None"
    marked_as_furniture: bool = False
    marked_as_article: bool = False
    holds_headline: bool = False
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    classes: tuple[str, ...] = ()
    marks: tuple[bool, bool] = (False, False)
    holds_headline: bool = False
    is_leaf: bool = True


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    linked: int


class _OpenElement(NamedTuple):
    """An open tag and its nearest block element (itself or an ancestor)."""

    tag: str
    block: _Element
    is_block: bool
    unseen: bool


def parse_page(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return tag paths (parents first) and non-empty blocks in order. Tolerates malformed HTML."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()

    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.is_leaf = False
        element.parent.holds_headline |= element.holds_headline or element.tag == "h1"
    # Without classes, only structure distinguishes the article's container from the others.
    element_paths = {root: TagPath(root.tag, None)}
    unique_paths = {}
    for e in elements:
        fields = (e.tag, element_paths[e.parent], *e.marks, e.holds_headline)
        element_paths[e] = unique_paths.setdefault(
            (*fields, e.classes, e.is_leaf), TagPath(*fields)
        )
    blocks = [
        TextBlock(element_paths[element], text, link_chars)
        for element, text, link_chars in parser.blocks
    ]
    return [element_paths[root], *unique_paths.values()], blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("body", None)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._stack = [_OpenElement("body", self.elements[0], True, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        in_hidden_inline = self._stack[-1].unseen and not self._stack[-1].is_block
        is_block = tag not in INLINE_TAGS and tag not in UNSEEN and not in_hidden_inline
        if is_block:
            self.end_block()
            while (open_tag := self._stack[-1].block.tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)

        parent, attributes = self._stack[-1], dict(attrs)
        flags = _classify_element(tag, attributes)
        block = parent.block
        is_hidden = parent.unseen or tag in UNSEEN or _is_hidden(attributes)
        if is_block:
            classes = (
                ()
                if tag in PROSE_TAGS
                else tuple(_WORD_PATTERN.findall(attributes.get("class") or ""))
            )
            block = _Element(tag, parent.block, classes, flags)
            self.elements.append(block)
        elif not (self._open_tags["pre"] or self._open_tags["code"]):
            # Hide inline boilerplate, which has no tag path. In code, a "comment" class is content.
            is_hidden |= flags[0]
        self._stack.append(_OpenElement(tag, block, is_block, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in ("p", "br") else "")
            return
        while True:
            if self._stack[-1].is_block:
                self.end_block()
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![`` sections as comments, as browsers do. The base class fails on most of them."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                (self._stack[-1].block, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0


def _classify_element(tag: str, attributes: dict[str, str | None]) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on an element's tag and attributes."""
    labels = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words: set[str] = set()
    for label in labels.split():
        parts = [part.lower() for part in _WORD_PATTERN.findall(label)]
        # Skip labels like "has-sidebar", which describe the element's context rather than its role.
        if STATE_WORDS.isdisjoint(parts[:-1]):
            words.update(parts)
    is_boilerplate = tag in BOILERPLATE_TAGS or (
        tag not in HEADING_TAGS and not BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        is_boilerplate,
        not is_boilerplate
        and (tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(words)),
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_style)
    )
