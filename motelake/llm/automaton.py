"""Suffix automaton: the minimal automaton whose paths are exactly the substrings of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Suffix automaton built online (Blumer et al., 1985), adding at most two states per symbol.

    State 0 is the initial state. Each state represents the substrings that share a set of end positions. ``length``
    is the length of the longest one, ``link`` is the suffix link (the state of their longest suffix that also ends at
    other positions), and ``edges`` maps each next symbol to a state.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.edges[last]:
            return self._exact_successor(last, symbol)
        new_state = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.edges[last]:
            self.edges[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor whose longest substring is that of ``state`` plus ``symbol``, cloning if needed."""
        successor = self.edges[state][symbol]
        if self.length[successor] == self.length[state] + 1:
            return successor
        clone = self._new_state(
            self.length[state] + 1, self.link[successor], dict(self.edges[successor])
        )
        self.link[successor] = clone
        while state >= 0 and self.edges[state].get(symbol) == successor:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _new_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1
