"""A lexicon that recognizes misspellings: a Levenshtein automaton intersected with a trie.

Each state of the product automaton is the set of trie nodes reachable from the input so far, each
with its minimum edit distance. States and transitions are built lazily and cached, so matching
costs one lookup per character, and most words reach the dead state after three or four.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

type Reach = frozenset[tuple[int, float]]

# Edit cost of masking a letter, i.e. replacing it with a digit or symbol.
MASK_EDIT_COST = 0.5

_MAX_CACHED_TRANSITIONS = 300_000
_DEAD, _START = 0, 1


def allowed_edits(term: str) -> float:
    """Return the maximum edit distance for a term: one from five letters, two from ten.

    Three- and four-letter terms allow only a masked letter, as a full edit would match other words.
    Shorter terms must match exactly.
    """
    return max(min(len(term) // 5, 2), MASK_EDIT_COST * (len(term) > 2))


class FuzzyLexicon:
    """Matches a word to the closest term within that term's `allowed_edits`."""

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._budget = [0]
        self._term_at: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._forget_states()

    def match(self, word: str) -> tuple[float, str] | None:
        """Return the edit distance and closest term, or None. Ties are broken lexicographically."""
        if self._move_count > _MAX_CACHED_TRANSITIONS:
            self._forget_states()
        transitions, state = self._moves, _START
        for char in word:
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = transitions[state][char] = self._step(state, char)
            if next_state == _DEAD:
                return None
            state = next_state
        return self._accepted[state]

    def _insert(self, term: str) -> None:
        path = [0]
        for char in term:
            child = self._children[path[-1]].setdefault(char, len(self._children))
            if child == len(self._children):
                self._children.append({})
                self._budget.append(0)
            path.append(child)
        self._term_at[path[-1]] = term
        for node in path:
            self._budget[node] = max(self._budget[node], allowed_edits(term))

    def _forget_states(self) -> None:
        self._numbers: dict[Reach, int] = {}
        self._reaches: list[Reach] = []
        self._moves: list[dict[str, int]] = []
        self._accepted: list[tuple[float, str] | None] = []
        self._move_count = 0
        self._state([])
        self._state([(0, 0)])

    def _step(self, state: int, char: str) -> int:
        """Compute the next state, treating `char` as an insertion, a match or a substitution."""
        self._move_count += 1
        frontier = []
        substitution_cost = 1 if char.isalpha() else MASK_EDIT_COST
        for node, edits in self._reaches[state]:
            frontier.append((node, edits + 1))
            children = self._children[node].items()
            frontier += [
                (child, edits + substitution_cost * (expected != char))
                for expected, child in children
            ]
        return self._state(frontier)

    def _state(self, frontier: list[tuple[int, float]]) -> int:
        """Get or create the state id for `frontier` and the nodes reachable from it by deletion."""
        min_edits: dict[int, float] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= self._budget[node] and edits < min_edits.get(node, math.inf):
                min_edits[node] = edits
                if edits + 1 <= self._budget[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        closure = frozenset(min_edits.items())
        if closure not in self._numbers:
            candidates = [
                (edits, self._term_at[node])
                for node, edits in closure
                if node in self._term_at
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= allowed_edits(term)
            ]
            self._numbers[closure] = len(self._reaches)
            self._reaches.append(closure)
            self._moves.append({})
            self._accepted.append(min(matches, default=None))
        return self._numbers[closure]
