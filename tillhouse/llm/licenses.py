"""Single-pass license detection whose cost is independent of the number of licenses.

All phrases and templates are indexed in one word-level suffix automaton. Streaming a text through it yields the
longest match ending at each word. A phrase is reported wherever it is a suffix of that match. Long matches are also
aligned to the templates that contain them, then chained in both text and template order. This detects a license even
if names, dates or entire clauses have been changed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_union, greatest, size, sort_array

from tillhouse.llm.batches import make_batch_udf
from tillhouse.llm.columns import empty_if_null, with_fields
from tillhouse.llm.license_texts import PHRASES, TEMPLATES
from tillhouse.llm.suffix_automaton import ROOT, SuffixAutomaton

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

# Texts are tokenized in chunks of roughly this many bytes.
CHUNK_PATTERN = re.compile(rb".{1,65536}[^ ]*", re.DOTALL)

# The automaton is serialized with every task and takes on the order of a hundred bytes per word.
MAX_LICENSE_WORDS = 1_000_000

FINDINGS_SCHEMA = """
    n_words bigint,
    mentions array<struct<label: string, phrase: string, first_word: bigint>>,
    spans array<struct<label: string, first_word: bigint, end_word: bigint, covered: bigint, coverage: double>>"""


class Match(NamedTuple):
    """An exact match of the text's word range ``[start, end)``. Adding ``shift`` gives its position in the template."""

    end: int
    start: int
    shift: int


class Span(NamedTuple):
    """A word range ``[first_word, end_word)`` of a text that matches ``covered`` words of a template."""

    label: str
    first_word: int
    end_word: int
    covered: int
    coverage: float


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 40,
    min_coverage: float = 0.4,
) -> DataFrame:
    """Annotate each row with the licenses detected in its full ``text``, in a single scan with no shuffle.

    ``phrases`` maps phrases that must match word for word to their labels. ``templates`` maps labels to license
    texts that may match approximately. A word is a run of ASCII alphanumeric or non-ASCII characters. Matching is
    case-insensitive for A-Z, and word positions are zero-based. Adds these columns:

    - ``n_words``: the word count.
    - ``mentions``: ``label``, ``phrase`` and ``first_word`` of every phrase occurrence, including overlapping ones.
    - ``spans``: ranges ``[first_word, end_word)`` in which matches of at least ``min_match`` words, at most
      ``max_gap`` apart, reach a template ``coverage`` of at least ``min_coverage``. Spans that mostly overlap are
      resolved by most words ``covered``, then highest coverage, then label order.
    - ``labels``: the sorted, distinct labels of all mentions and spans.
    - ``score``: 1 if there is a mention, otherwise the highest coverage, or 0 if there are no spans.

    Null texts are treated as empty and have no findings. Very long texts are streamed in chunks. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with these names are overwritten.
    """
    if min_match < 1 or max_gap < 0 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs a word, a gap cannot be negative, and coverage is a share above 0"
        )
    scanner = LicenseScanner(phrases, templates, min_match, max_gap, min_coverage)

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(scanner.scan, texts.to_pylist())))

    def add_summary_fields(findings: Column) -> Column:
        labels = sort_array(
            array_union(findings["mentions"]["label"], findings["spans"]["label"])
        )
        mention_score = (size(findings["mentions"]) > 0).cast("double")
        score = greatest(mention_score, array_max(findings["spans"]["coverage"]))
        return findings.withField("labels", labels).withField("score", score)

    return with_fields(
        documents,
        make_batch_udf(lambda: scan_batch, FINDINGS_SCHEMA)(
            empty_if_null("text").cast("binary")
        ),
        add_summary_fields,
    )


class LicenseScanner:
    """Matches license phrases and templates using a suffix automaton with precomputed matches for each state."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        sequences = [
            text.encode().translate(WORD_NORMALIZATION_TABLE).split()
            for text in (*phrases, *templates.values())
        ]
        if not all(sequences) or sum(map(len, sequences)) > MAX_LICENSE_WORDS:
            raise ValueError(
                f"every phrase and template needs a word, and all together at most {MAX_LICENSE_WORDS}"
            )
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min([min_match, *map(len, sequences)])
        self._sizes = dict(zip(templates, map(len, sequences[len(phrases) :])))
        self._automaton = automaton = SuffixAutomaton(sequences)

        # For each state, store the phrases that are suffixes of it and its seed (the state of its last ``min_match`` words).
        self._phrases = [()] * len(automaton.depths)
        self._seeds = [ROOT] * len(automaton.depths)
        for (phrase, label), prefixes in zip(phrases.items(), automaton.prefixes):
            self._phrases[prefixes[-1]] += ((label, phrase, len(prefixes)),)
        for state in automaton.shortest_first():
            link = automaton.links[state]
            self._phrases[state] += self._phrases[link]
            self._seeds[state] = (
                self._seeds[link] if automaton.depths[link] >= min_match else state
            )
        self._places = defaultdict(list)
        for label, prefixes in zip(templates, automaton.prefixes[len(phrases) :]):
            for template_pos in range(min_match - 1, len(prefixes)):
                self._places[self._seeds[prefixes[template_pos]]].append(
                    (label, template_pos)
                )

    def scan(self, text: bytes) -> tuple[int, list[tuple[str, str, int]], list[Span]]:
        """Return the word count, phrase mentions and template spans of a text."""
        n_words, mentions, matches_by_label = self.matches(text)
        spans = (
            span
            for label, matches in matches_by_label.items()
            for span in self._chains(label, matches)
        )
        return (
            n_words,
            mentions,
            _drop_overlapping_spans(
                [span for span in spans if span.coverage >= self._min_coverage]
            ),
        )

    def matches(
        self, text: bytes
    ) -> tuple[int, list[tuple[str, str, int]], dict[str, list[Match]]]:
        """Return the word count, mentions and each template's maximal matches of ``min_match`` or more words, sorted by end."""
        word_counts = []
        mentions = []
        matches_by_diagonal = defaultdict(list)

        def tokenize_chunk(chunk: re.Match) -> list[bytes]:
            word_counts.append(len(words := chunk[0].split()))
            return words

        word_stream = chain.from_iterable(
            map(
                tokenize_chunk,
                CHUNK_PATTERN.finditer(text.translate(WORD_NORMALIZATION_TABLE)),
            )
        )
        for text_pos, state, match_length in self._automaton.matching_statistics(
            word_stream, self._shortest
        ):
            end = text_pos + 1
            for label, phrase, phrase_length in self._phrases[state]:
                if phrase_length <= match_length:
                    mentions.append((label, phrase, end - phrase_length))
            for label, template_pos in (
                self._places.get(self._seeds[state], ())
                if match_length >= self._min_match
                else ()
            ):
                diagonal = matches_by_diagonal[label, template_pos - text_pos]
                start = (
                    diagonal.pop().start
                    if diagonal and diagonal[-1].end == text_pos
                    else end - self._min_match
                )
                diagonal.append(Match(end, start, template_pos - text_pos))
        matches_by_label = defaultdict(list)
        for (label, _), diagonal in matches_by_diagonal.items():
            matches_by_label[label] += diagonal
        return (
            sum(word_counts),
            mentions,
            {label: sorted(matches) for label, matches in matches_by_label.items()},
        )

    def _chains(self, label: str, matches: list[Match]) -> Iterator[Span]:
        """Yield the span with the highest template coverage for each match that starts a chain.

        Adjacent matches in a chain may overlap, in which case their shared words are counted once.
        """
        chains, best_by_head = [], {}
        for index, match in enumerate(matches):
            match_length = match.end - match.start
            best_chain = match_length, index
            for prev_index in range(
                bisect_left(
                    matches, match.start - self._max_gap, key=attrgetter("end")
                ),
                index,
            ):
                text_gap = match.start - matches[prev_index].end
                template_gap = text_gap + match.shift - matches[prev_index].shift
                gain = match_length + min(0, text_gap, template_gap)
                if gain > 0 and template_gap <= self._max_gap:
                    covered, head = chains[prev_index]
                    best_chain = max(best_chain, (covered + gain, head))
            chains.append(best_chain)
            covered, head = best_chain
            best_by_head[head] = max(
                best_by_head.get(head, (0, 0)), (covered, match.end)
            )
        for head, (covered, end) in best_by_head.items():
            yield Span(
                label, matches[head].start, end, covered, covered / self._sizes[label]
            )


def _drop_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Drop spans that share at least half their words with a higher-ranked span, and return the rest in text order."""
    selected, start_key = [], attrgetter("first_word")
    max_length = max((span.end_word - span.first_word for span in spans), default=0)
    for span in sorted(spans, key=lambda span: (-span.covered, -span.coverage, span)):
        start, end = span.first_word, span.end_word
        neighbors = selected[
            bisect_left(selected, start - max_length, key=start_key) : bisect_left(
                selected, end, key=start_key
            )
        ]
        if all(
            2 * (min(end, other.end_word) - max(start, other.first_word)) < end - start
            for other in neighbors
        ):
            insort(selected, span, key=start_key)
    return selected
