"""Split an HTML page into text blocks, each with its position in the DOM tree. All visible text is kept."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they are handled.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
LAYOUT_TAGS = frozenset("article body main section td".split())

# Open elements that each start tag implicitly closes, in addition to ``<p>``.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Number of enclosing block-level elements tracked for each text block.
MAX_ANCESTORS = 4

HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Numeric character references can exceed Python's digit limit for integer parsing. A reference that is still
# that long after stripping leading zeros is not a valid code point.
LEADING_ZEROS = re.compile(r"&#0+(?=[0-9])")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """A block-level element.

    ``parent`` is the index of its parent, ``anchor`` is its id, and ``naming`` joins its id, role, class and itemprop.
    """

    parent: int
    tag: str
    anchor: str = ""
    role: str = ""
    naming: str = ""


class _OpenElement(NamedTuple):
    """An element on the parser stack. ``lineage`` holds the indices of its nearest block elements, innermost first."""

    tag: str
    block_tag: str
    lineage: tuple[int, ...]
    linked: bool = False
    unread: bool = False
    inline_naming: str = ""


class Block(NamedTuple):
    """A run of text between two block boundaries, with character references decoded and whitespace collapsed.

    ``named`` holds (names, character count) pairs for text in inline elements with an id, role, class or itemprop.
    """

    text: str
    link_share: float
    tag: str
    lineage: tuple[int, ...]
    named: tuple[tuple[str, int], ...]

    @property
    def element(self) -> int:
        """The index of the enclosing block-level element."""
        return self.lineage[0]

    @property
    def is_headline(self) -> bool:
        """Whether the block is an ``<h1>`` with no link text."""
        return self.tag == "h1" and not self.link_share

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)

    @property
    def containers(self) -> tuple[int, ...]:
        """The indices of the elements that contain the block and its siblings, innermost first."""
        return self.lineage[:-1] if self.tag in LAYOUT_TAGS else self.lineage[1:]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into block-level elements (root first) and text blocks. Unclosed and stray tags are tolerated."""
    parser = _BlockParser()
    parser.feed(
        OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", LEADING_ZEROS.sub("&#", html)
        )
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element(0, "")], []
        self._open = [_OpenElement("", "", tuple(range(0, -MAX_ANCESTORS, -1)))]
        self._open_tags = Counter()
        self._parts = []
        self._named = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._is_boundary(tag):
            self.end_block()
            while tag not in VOID_TAGS and (open_tag := self._open[-1].block_tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)
        if tag in VOID_TAGS:
            return
        self._open_tags[tag] += 1
        self._open.append(self._child(self._open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if self._is_boundary(tag):
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            if element.linked:
                self._link_chars += len(" ".join(data.split()))
            if element.inline_naming:
                self._named.append((element.inline_naming, len(" ".join(data.split()))))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...`` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    element.block_tag,
                    element.lineage,
                    tuple(self._named),
                )
            )
        self._parts, self._named, self._link_chars = [], [], 0

    def _is_boundary(self, tag: str) -> bool:
        return (
            tag not in INLINE_TAGS
            and tag not in SKIPPED_TAGS
            and not self._open[-1].unread
        )

    def _child(
        self, parent: _OpenElement, tag: str, attributes: dict[str, str | None]
    ) -> _OpenElement:
        is_skipped = parent.unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        element_id, role, *other_names = (
            attributes.get(name) or "" for name in ("id", "role", "class", "itemprop")
        )
        names = " ".join([element_id, role, *other_names]).strip()
        if tag in INLINE_TAGS:
            in_link = parent.linked or "href" in attributes
            return _OpenElement(
                tag,
                parent.block_tag,
                parent.lineage,
                in_link,
                is_skipped,
                names or parent.inline_naming,
            )
        self.elements.append(Element(parent.lineage[0], tag, element_id, role, names))
        return _OpenElement(
            tag,
            tag,
            (len(self.elements) - 1, *parent.lineage[:-1]),
            parent.linked,
            is_skipped,
        )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE.search(style))
