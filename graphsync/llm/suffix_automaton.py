"""A generalized suffix automaton (Blumer et al., 1987) that indexes all word-level substrings of a template set."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state holds substrings with the same end positions and links to their longest suffix in another state."""

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for template_index, words in enumerate(templates):
            state = ROOT
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, (template_index, end)))

        # The endpos set of each state, as (template index, end position) pairs.
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, occurrence in prefixes:
            while state != ROOT:
                self.places[state].append(occurrence)
                state = self.link[state]

    def matching_statistics(
        self, words: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each word, skipping words with no match."""
        transitions = self.moves
        alphabet = self.moves[ROOT]
        state = length = prev_end = 0
        for end, word in [
            (end, word) for end, word in enumerate(words, 1) if word in alphabet
        ]:
            if end != prev_end + 1:
                state = length = 0
            while word not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            state = transitions[state][word]
            length = length + 1
            prev_end = end
            yield end, length, state

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self.moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        while last_state >= 0 and word not in self.moves[last_state]:
            self.moves[last_state][word] = new_state
            last_state = self.link[last_state]
        if last_state >= 0:
            self.link[new_state] = self._exact_target(last_state, word)
        return new_state

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
