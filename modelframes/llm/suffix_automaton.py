"""A generalized suffix automaton for matching substrings of a set of sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents substrings with the same end positions: the longest, of ``lengths[state]`` symbols, and its
    suffixes longer than the longest substring of the suffix link ``links[state]``. Uses at most two states per symbol.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(
        self, symbols: Sequence[Hashable], min_length: int
    ) -> list[tuple[int, int, int]]:
        """Find the longest indexed substring that ends at each position in ``symbols``.

        Returns ``(end, length, state)`` for each such match of at least ``min_length`` symbols. Runs in linear time.
        """
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        alphabet = transitions[ROOT]
        results = []
        state = length = 0
        for end, symbol in enumerate(symbols, 1):
            if symbol not in alphabet:
                state = length = 0
                continue
            while symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][symbol]
            length += 1
            if length >= min_length:
                results.append((end, length, state))
        return results

    def parents_first(self) -> list[int]:
        """Return the non-root states in topological order, each after the target of its suffix link."""
        return sorted(range(1, len(self.links)), key=self.lengths.__getitem__)

    def _add_state(
        self, length: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.links) - 1

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.moves[last]:
            return self._exact_successor(last, symbol)
        new_state = self._add_state(self.lengths[last] + 1, ROOT, {})
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state][symbol] == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone
