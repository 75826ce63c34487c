"""Classify a page's blocks by combining markup hints with evidence from their text.

Tags and names such as ``footer`` or ``comments`` are only boilerplate hints, and each carries a finite penalty. Sites
also use such names on article wrappers, so the main content is located first, using non-link text, the headline and
the hints together. Hints on the elements that contain it are then discounted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from tillhouse.llm.html_blocks import HEADING_TAGS, Block, Element

# Regions that the enclosing markup can declare for a block. ``MAIN`` is the wider area around an article.
BOILERPLATE = "boilerplate"
UNMARKED = "unmarked"
MAIN = "main"
ARTICLE = "article"

# Boilerplate tags, and the subset that is rarely misused to wrap an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NON_WRAPPER_TAGS = BOILERPLATE_TAGS - {"form", "header"}

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# Classes such as ``has-sidebar`` or ``tag-cookies`` describe a layout or a topic, not the element.
INCIDENTAL_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Matches a long boilerplate keyword at the start of a compound name such as ``commentlist``.
COMPOUND_PREFIX_PATTERN = re.compile(
    rf"\b({'|'.join(sorted(word for word in BOILERPLATE_WORDS if len(word) > 5))})(?=[a-z]{{4}})"
)

# Adjustments to a container's score (log of its non-link text length) when locating the main content. An unmarked
# container with boilerplate hints must score at least ``HINTED_STORY``.
HEADLINE_BONUS = 2.0
MARKED_BONUS = 3.0
HINT_PENALTY = 3.0
HINTED_STORY = 3.0

# Boilerplate score, from 0 to 1, for a name that is more likely a section title, such as ``related-work``.
CHAPTER_PENALTY = 0.2


class BlockClassification(NamedTuple):
    """A block's region as ``declared`` by the markup, and its boilerplate score (``doubt``) from 0 to 1."""

    declared: str
    doubt: float

    @property
    def region(self) -> str:
        """The declared region, or ``BOILERPLATE`` if the block is more likely boilerplate."""
        return BOILERPLATE if self.doubt > 0.5 else self.declared


def classify_blocks(
    elements: list[Element], blocks: list[Block]
) -> list[BlockClassification]:
    """Return the declared region and boilerplate score of each block on a page."""
    page = _Page(elements, blocks)
    scores = page.inherited(page.doubts())
    return [
        BlockClassification(
            page.declared[b.element],
            max(scores[b.element], _inline_boilerplate_ratio(b) ** 2),
        )
        for b in blocks
    ]


class _Page:
    """Each element's ``declared`` region, boilerplate hint and text statistics, stored by element index."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self._elements, self._blocks = elements, blocks
        self._prose = [0.0] * len(elements)
        self._has_headline = [False] * len(elements)
        titles = {}
        for block in blocks:
            self._has_headline[block.element] |= block.is_headline
            if block.tag in HEADING_TAGS:
                for container in (block.element, elements[block.element].parent):
                    titles.setdefault(container, _tokenize_name(block.text))
            else:
                self._prose[block.element] += block.prose
        for idx in range(len(elements) - 1, 0, -1):
            self._prose[elements[idx].parent] += self._prose[idx]
            self._has_headline[elements[idx].parent] |= self._has_headline[idx]

        self.declared, self._hints = [UNMARKED], [0.0]
        for idx, element in enumerate(elements[1:], 1):
            parent_region = self.declared[element.parent]
            self.declared.append(_classify_element(element) or parent_region)
            self._hints.append(
                _boilerplate_score(element, parent_region, titles.get(idx))
            )

    def inherited(self, values: list[float]) -> list[float]:
        """Return the maximum value over each element and its ancestors."""
        max_values = list(values)
        for idx, element in enumerate(self._elements):
            max_values[idx] = max(values[idx], max_values[element.parent])
        return max_values

    def doubts(self) -> list[float]:
        """Return each element's own boilerplate score, adjusted for the location of the main content."""
        scores, path = list(self._hints), self._path_to_story()
        if not path:
            return scores
        marked = [idx for idx in path if _classify_element(self._elements[idx])]
        root = next(
            filter(self._has_headline.__getitem__, marked), [*marked, path[0]][0]
        )
        in_content = self.inherited([idx == root for idx in range(len(scores))])
        for idx in path:
            scores[idx] = 0.0

        # If every content paragraph is under a boilerplate hint, treat the part with most of the text as the body.
        inherited_scores = self.inherited(scores)
        if (
            not any(
                b.tag == "p"
                and in_content[b.element]
                and not inherited_scores[b.element]
                for b in self._blocks
            )
            and marked
        ):
            scores = [
                0.0 if in_content[i] and 2 * self._prose[i] > self._prose[root] else s
                for i, s in enumerate(scores)
            ]

        # Other articles are usually replies or teasers, but nested ones are content if the root has little text itself.
        on_path = set(path)
        articles = [
            i
            for i, element in enumerate(self._elements)
            if element.tag == "article" and i != root
        ]
        nested_chars = [self._prose[idx] for idx in articles if in_content[idx]]
        own_chars = max(0.0, self._prose[root] - sum(nested_chars))
        max_nested = max(nested_chars, default=0)
        for idx in articles:
            if idx not in on_path:
                outside_score = (
                    1
                    if self._has_headline[root]
                    else 1 - self._prose[idx] / (self._prose[root] + 1)
                )
                scores[idx] = max(
                    scores[idx],
                    (
                        min(1, own_chars / (2 * max_nested + 1))
                        if in_content[idx]
                        else outside_score
                    ),
                )
        return scores

    def _path_to_story(self) -> list[int]:
        """Return the likeliest main content container and its ancestors, or an empty list if all is boilerplate."""
        weighted_hints = [
            hint * (1 + (element.tag in NON_WRAPPER_TAGS))
            for hint, element in zip(self._hints, self._elements)
        ]
        penalties, prose_chars, headline_containers = (
            self.inherited(weighted_hints),
            Counter(),
            set(),
        )
        for block in self._blocks:
            container = max(0, block.containers[0])
            prose_chars[container, penalties[block.element]] += block.prose
            headline_containers |= {container} if block.is_headline else set()

        def score_container(container: int, penalty: float) -> float:
            is_marked = self.declared[container] != UNMARKED
            score = math.log1p(prose_chars[container, penalty]) - HINT_PENALTY * penalty
            score += (
                HEADLINE_BONUS * (container in headline_containers)
                + MARKED_BONUS * is_marked
            )
            return score if is_marked or not penalty or score >= HINTED_STORY else 0

        best = max(
            prose_chars, key=lambda candidate: score_container(*candidate), default=None
        )
        path = [best[0]] if best and score_container(*best) > 0 else []
        while path and path[-1]:
            path.append(self._elements[path[-1]].parent)
        return path


def _classify_element(element: Element) -> str | None:
    if element.tag == "main" or element.role == "main":
        return MAIN
    has_article_name = any(
        ARTICLE_WORDS & set(name) and BOILERPLATE_WORDS.isdisjoint(name)
        for name in _names(element.naming)
    )
    return (
        ARTICLE
        if element.tag == "article"
        or has_article_name
        and element.tag not in ("html", "body")
        else None
    )


def _boilerplate_score(
    element: Element, parent_region: str, title: tuple[str, ...] | None
) -> float:
    """Score how strongly an element's tag and names indicate boilerplate. Headers inside an article are exempt."""
    exempt = {"header"} if parent_region == ARTICLE else set()
    if element.tag in ("html", "body"):
        return 0.0
    if element.tag in BOILERPLATE_TAGS and element.tag not in exempt:
        return 1.0
    section_names = {
        title,
        _tokenize_name(element.anchor) if element.tag == "section" else None,
    }
    matched_names = (
        name
        for name in _names(element.naming)
        if BOILERPLATE_WORDS.intersection(name) - exempt
    )
    section_flags = (
        name in section_names and name[-1] not in (*BOILERPLATE_WORDS, element.tag)
        for name in matched_names
    )
    return max(
        (CHAPTER_PENALTY if is_section else 1.0 for is_section in section_flags),
        default=0.0,
    )


def _inline_boilerplate_ratio(block: Block) -> float:
    """Return the fraction of a block's text inside inline elements with a boilerplate name."""
    boilerplate_sizes = (
        size
        for names, size in block.named
        if any(map(BOILERPLATE_WORDS.intersection, _names(names)))
    )
    return min(1.0, sum(boilerplate_sizes) / len(block.text))


def _names(raw_names: str) -> list[tuple[str, ...]]:
    return (
        [_tokenize_name(name) for name in INCIDENTAL_CLASS.sub("", raw_names).split()]
        if raw_names
        else []
    )


def _tokenize_name(name: str) -> tuple[str, ...]:
    return tuple(
        COMPOUND_PREFIX_PATTERN.sub(
            r"\1 ", " ".join(NAME_WORD.findall(name)).lower()
        ).split()
    )
