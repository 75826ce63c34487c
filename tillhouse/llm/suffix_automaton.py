"""Suffix automaton: the minimal automaton accepting all substrings of several token sequences (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A generalised suffix automaton, with at most two states per token.

    A state represents the substrings that share the same end positions. They are the suffixes of its longest
    substring, which has ``depths[state]`` tokens, that are longer than the depth of its suffix link ``links[state]``.

    Attributes:
        prefixes: For each sequence, the state of each non-empty prefix, shortest first.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.depths = [0]
        self.prefixes = []
        for sequence in sequences:
            state = ROOT
            self.prefixes.append(
                [state := self._extend(state, token) for token in sequence]
            )

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(position, state, length)`` for the longest indexed substring ending at each position.

        Positions without a match of at least ``min_length`` tokens are skipped. Streams the tokens in linear time.
        """
        transitions = self.moves
        links = self.links
        depths = self.depths
        vocabulary = transitions[ROOT]
        state = ROOT
        length = 0
        for position, token in enumerate(tokens):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = links[state]
                length = depths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield position, state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by depth, so each comes after the target of its suffix link."""
        return sorted(range(1, len(self.depths)), key=self.depths.__getitem__)

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._new_state({}, ROOT, self.depths[last] + 1)
        state = last
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        successor = self.moves[state][token]
        depth = self.depths[state] + 1
        if self.depths[successor] == depth:
            return successor
        self.links[successor] = clone = self._new_state(
            dict(self.moves[successor]), self.links[successor], depth
        )
        while state >= ROOT and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, transitions: dict[Hashable, int], link: int, depth: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.depths) - 1
