"""Parse an HTML page into a tree of layout elements and the text blocks they contain."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Element classification based on markup. A class name or id only suggests boilerplate (SUSPECT),
# whereas a tag or ARIA role explicitly identifies it (FURNITURE).
UNMARKED, CONTENT, SUSPECT, FURNITURE = range(4)

# Tag groups, in order: void elements (no end tag), elements without readable text, containers that
# can hold a whole article, layout elements, and text elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main nav section td".split()
)
_LAYOUT_TAGS = _CONTAINER_TAGS - {"td"} | set(
    "details dl fieldset figure menu ol table ul".split()
)
_FLOW_TAGS = set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary td th "
    "tr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and roles for main content and for boilerplate, followed by common boilerplate class names.
_CONTENT_ROLES = {"article", "main"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog aside banner complementary contentinfo dialog footer form header menu nav "
    "navigation search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Class and id tokens that describe an element's position or shape rather than its purpose.
_NEUTRAL_NAMES = set(
    "area article bar block bottom box button buttons container content entry form icons inner "
    "item left link links list main media outer page panel post posts reader right section site "
    "slot thread top unit user widget wrap wrapper".split()
)
# Modifier classes such as `has-sidebar` or `tag-cookies` describe an element but don't identify it.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    """A layout tree node, identified within its parent by `label` and `ordinal`."""

    parent: int
    label: str
    ordinal: int = 1
    marking: int = UNMARKED
    in_content: bool = False
    # Whether this is only an article fragment: nested in <article>, or a paragraph or list.
    in_article: bool = False
    has_title: bool = False
    # Whether this contains a main heading or the first element marked as content.
    has_start: bool = False
    has_heading: bool = False
    # Child labels in document order, with consecutive duplicates collapsed.
    style: list[str] = field(default_factory=list)
    labels_seen: Counter = field(default_factory=Counter)


class TextBlock(NamedTuple):
    """A text block with its element index and its character count excluding navigation links."""

    element: int
    text: str
    plain: int


class _OpenTag(NamedTuple):
    tag: str
    element: int
    # Stack index of the innermost open block-level tag.
    block: int
    unread: bool


class PageTree(HTMLParser):
    """Parse a page into `elements` (parents before children) and `blocks` (in reading order).

    Tolerates malformed HTML: unmatched end tags are ignored, and unclosed elements are closed
    with their parent.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements, self.blocks = [Element(-1, "")], []
        self._open = [_OpenTag("", 0, 0, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0
        self._n_contents = 0
        self.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("�", html))
        self.close()
        while len(self._open) > 1:
            self.handle_endtag(self._open[-1].tag)
        self._end_block()
        self._review_markings()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which this parser does not need."""
        return end

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            # Links inside <article> or <h1> count as content; all others count as navigation.
            if self._open_tags["a"] and not (
                self._open_tags["article"] or self._open_tags["h1"]
            ):
                self._linked += len(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _FLOW_TAGS or tag in _LAYOUT_TAGS
        if tag == "br":
            self.handle_data(" ")
        elif is_block:
            self._end_implied(tag)
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        _, element_idx, block_idx, skipped = self._open[-1]
        skipped = (
            skipped
            or tag in _SKIPPED_TAGS
            or bool(attributes and self._is_hidden(attributes))
        )
        if is_block and not skipped:
            element_idx = self._enter(element_idx, tag, attributes)
        self._open.append(
            _OpenTag(
                tag, element_idx, len(self._open) if is_block else block_idx, skipped
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        while True:
            closed = self._open[-1]
            if (
                closed.block == len(self._open) - 1
                or closed.element != self._open[-2].element
            ):
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if closed.tag == tag:
                return

    @staticmethod
    def _is_hidden(attributes: dict[str, str]) -> bool:
        return (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while (
            inner_tag := self._open[self._open[-1].block].tag
        ) == "p" or inner_tag in tags_to_close:
            self.handle_endtag(inner_tag)
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces and not self._open[-1].unread:
            if text := " ".join("".join(self._pieces).split()):
                non_link_chars = max(len(text) - self._linked, 0)
                self.blocks.append(
                    TextBlock(self._open[-1].element, text, non_link_chars)
                )
            self._pieces, self._linked = [], 0

    def _marking(
        self, tag: str, role: str, name_tokens: list[set[str]], in_content: bool
    ) -> int:
        """Classify a new block by its tag, its role and the tokens of each class name and id.

        A name like `share-bar` suggests boilerplate anywhere. A partial match like `market-share`
        only does so on a <div> outside an article.
        """
        if {tag, role} & _CONTENT_ROLES:
            return CONTENT
        # A header inside the main content holds the title, so it is not boilerplate.
        allowed = {"header"} if in_content else set()
        if ({tag, role} & _BOILERPLATE_ROLES) - allowed:
            return FURNITURE
        is_layout_div = tag == "div" and not self._open_tags["article"]
        matches = (
            tokens - _NEUTRAL_NAMES
            for tokens in name_tokens
            if (tokens & _BOILERPLATE_NAMES) - allowed
        )
        is_suspect = any(
            is_layout_div or tokens <= _BOILERPLATE_NAMES for tokens in matches
        )
        return SUSPECT if is_suspect else UNMARKED

    def _enter(self, parent_idx: int, tag: str, attributes: dict[str, str]) -> int:
        """Open a block and return the index of the element for its text: the parent or a new one."""
        parent = self.elements[parent_idx]
        # Ignore heading ids, which repeat the heading text rather than identify a page region.
        raw_names = f"{attributes.get('class', '')} {'' if tag in _HEADING_TAGS else attributes.get('id', '')}"
        name_tokens = [
            {token.lower() for token in _NAME_PART_PATTERN.findall(name)}
            for name in _MODIFIER_CLASS_PATTERN.sub("", raw_names).split()
        ]
        marking = self._marking(
            tag, attributes.get("role", "").lower(), name_tokens, parent.in_content
        )
        label = ".".join([tag, *sorted(set().union(*name_tokens))])
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        self._n_contents += marking == CONTENT
        parent.has_title |= tag == "h1"
        parent.has_heading |= tag in _HEADING_TAGS
        parent.has_start |= tag in ("h1", "main") or (
            marking == CONTENT and self._n_contents == 1
        )
        if tag in _FLOW_TAGS and marking == UNMARKED and "class" not in attributes:
            return parent_idx
        self._end_block()
        parent.labels_seen[label] += 1
        self.elements.append(
            Element(
                parent_idx,
                label,
                parent.labels_seen[label],
                marking,
                in_content=parent.in_content or marking == CONTENT,
                in_article=bool(self._open_tags["article"])
                or tag not in _CONTAINER_TAGS,
            )
        )
        return len(self.elements) - 1

    def inherited_markings(self) -> list[int]:
        """Return, for each element, the highest marking among itself and its ancestors."""
        markings = []
        for element in self.elements:
            markings.append(
                max(element.marking, markings[element.parent] if markings else 0)
            )
        return markings

    def _review_markings(self) -> None:
        """Clear boilerplate markings on elements containing the article start and most of the text.

        Any heading counts as the start if no branch is marked as content and no unmarked branch
        has a heading. A SUSPECT element without a heading cannot be an article, so it is
        reclassified as boilerplate (FURNITURE).
        """
        marked_elements = zip(self.elements, self.inherited_markings())
        has_candidate = any(
            mark == CONTENT or not mark and node.has_heading
            for node, mark in marked_elements
        )
        text_lengths = [0] * len(self.elements)
        for block in self.blocks:
            text_lengths[block.element] += block.plain
        total_length = sum(text_lengths)
        for idx in range(len(self.elements) - 1, 0, -1):
            element = self.elements[idx]
            parent = self.elements[self.elements[idx].parent]
            contains_start = element.has_start or (
                element.has_heading and not has_candidate
            )
            if (
                element.marking >= SUSPECT
                and contains_start
                and 2 * text_lengths[idx] > total_length
            ):
                element.marking = UNMARKED
            elif element.marking == SUSPECT and not element.has_heading:
                element.marking = FURNITURE
            text_lengths[element.parent] += text_lengths[idx]
            parent.has_start |= element.has_start
            parent.has_heading |= element.has_heading
