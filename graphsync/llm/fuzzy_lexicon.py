"""Fuzzy lexicon matching using Levenshtein automata intersected with a trie.

Matching a word tracks the set of reachable (trie node, edit count) pairs, which simulates the
Levenshtein automata of all terms at once and shares their common prefixes. Each set is cached as a
DFA state when first reached, so later words cost one lookup per character, and most words are
rejected within their first few characters.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Suffix that marks a term as a stem, which matches any word with that prefix.
STEM = "*"
# Wildcard in an input word that matches any single character at no edit cost.
MASK_CHAR = "*"
# Leetspeak substitutions, applied at no edit cost.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
# Minimum term length for fuzzy matching.
MIN_FUZZY_LENGTH = 5
# The state cache is cleared, and rebuilt lazily, once it holds more than this many transitions.
MAX_MOVES = 200_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms allow no edits, to avoid false positives."""
    return (
        0
        if len(term.removesuffix(STEM)) < MIN_FUZZY_LENGTH
        else 1 if term.endswith(STEM) or len(term) < 9 else 2
    )


class Match(NamedTuple):
    edits: int
    term: str


@dataclass(eq=False, slots=True)
class TrieNode:
    """A node in the term trie.

    ``budget`` is the maximum edit distance allowed by any term in this subtree. ``repeats`` is the
    character, if any, that may be repeated here at no edit cost.
    """

    children: dict[str, int] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    budget: int = 0
    repeats: str = ""


@dataclass(eq=False, slots=True)
class AutomatonState:
    """A DFA state. Each position is (trie node index, edit count, pending character of an incomplete transposition)."""

    positions: frozenset[tuple[int, int, str]]
    match: Match | None
    moves: dict[str, AutomatonState | None] = field(default_factory=dict)


class Lexicon:
    """Fuzzy matcher for lowercase ``terms``, with an allowlist of ``innocent`` words that never match.

    An edit is an insertion, deletion, substitution or adjacent transposition. The first character must
    match, and a stem's last character must be present. With ``stretched``, terms too short for fuzzy
    matching also match with repeated characters.
    """

    def __init__(
        self,
        terms: Iterable[str],
        innocent: Collection[str] = (),
        stretched: bool = False,
    ):
        self.innocent = frozenset(innocent)
        self.trie = [TrieNode()]
        for term in terms:
            node = self.trie[0]
            for char in term.removesuffix(STEM).translate(LEETSPEAK_TABLE):
                if char not in node.children:
                    node.children[char] = len(self.trie)
                    self.trie.append(TrieNode())
                node = self.trie[node.children[char]]
                node.budget = max(node.budget, allowed_edits(term))
                if stretched and not allowed_edits(term):
                    node.repeats = char
            node.terms.append(term)
        self._forget()

    def match(self, word: str) -> Match | None:
        """Return the closest match for a lowercase word by edit distance, or None. Ties are broken alphabetically."""
        if self._n_moves > MAX_MOVES:
            self._forget()
        state = self._start
        for char in word:
            if char not in state.moves:
                self._n_moves += 1
                state.moves[char] = self._state(
                    self._read(state, char.translate(LEETSPEAK_TABLE))
                )
            if (state := state.moves[char]) is None:
                return None
        is_multiplication = MASK_CHAR in word and not any(map(str.isalpha, word))
        return None if is_multiplication or word in self.innocent else state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, AutomatonState] = {}
        self._n_moves = 0
        self._start = self._state([(0, 0, "")])

    def _read(self, state: AutomatonState, char: str) -> Iterator[tuple[int, int, str]]:
        for node_idx, edits, pending_char in state.positions:
            node = self.trie[node_idx]
            if pending_char == STEM:
                yield node_idx, edits, STEM
            elif pending_char and char in (pending_char, MASK_CHAR):
                yield from self._arrive(node_idx, edits)
            if pending_char:
                continue
            if char == MASK_CHAR:
                for child_idx in node.children.values():
                    yield from self._arrive(child_idx, edits)
            elif char in node.children:
                yield from self._arrive(node.children[char], edits)
            if char == node.repeats:
                yield node_idx, edits, ""
            if edits < node.budget:
                yield node_idx, edits + 1, ""
                for expected_char, child_idx in node.children.items():
                    yield child_idx, edits + 1, ""
                    if char in self.trie[child_idx].children:
                        yield self.trie[child_idx].children[
                            char
                        ], edits + 1, expected_char

    def _arrive(self, node_idx: int, edits: int) -> Iterator[tuple[int, int, str]]:
        """Yield the positions after consuming a node's character. If that completes a stem, any suffix may follow."""
        yield node_idx, edits, ""
        if any(
            term.endswith(STEM) and edits <= allowed_edits(term)
            for term in self.trie[node_idx].terms
        ):
            yield node_idx, edits, STEM

    def _state(
        self, seed_positions: Iterable[tuple[int, int, str]]
    ) -> AutomatonState | None:
        """Get or create the state for the positions' closure under deletions. Return None if no term is reachable."""
        positions, stack = set(), list(seed_positions)
        while stack:
            node_idx, edits, pending_char = position = stack.pop()
            if edits <= self.trie[node_idx].budget and position not in positions:
                positions.add(position)
                if not pending_char and edits < self.trie[node_idx].budget:
                    stack += [
                        (child_idx, edits + 1, "")
                        for child_idx in self.trie[node_idx].children.values()
                    ]
        if not positions:
            return None
        if (key := frozenset(positions)) not in self._states:
            matches = [
                Match(edits, term)
                for node_idx, edits, pending_char in positions
                for term in self.trie[node_idx].terms
                if edits <= allowed_edits(term)
                and pending_char == (STEM if term.endswith(STEM) else "")
            ]
            self._states[key] = AutomatonState(key, min(matches, default=None))
        return self._states[key]
