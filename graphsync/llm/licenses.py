"""Detect licence notices, including ones that are reflowed, filled in or partly reworded.

Each text is scanned once with a suffix automaton built from all templates, which gives the longest
template match ending at each word. Long matches that appear in order in both the text and a template
are chained, and a chain that covers enough of its template is reported as a span of that licence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from graphsync.llm.columns import apply_text_udf, split_plain_words, with_struct_fields
from graphsync.llm.license_texts import PHRASES, TEMPLATES
from graphsync.llm.suffix_automaton import SuffixAutomaton

FINDINGS_SCHEMA = """
    n_words bigint,
    phrases array<struct<label: string, start: bigint>>,
    spans array<struct<label: string, start: bigint, stop: bigint, template_start: bigint, template_stop: bigint,
                       coverage: double>>
"""


class MatchChain(NamedTuple):
    """One or more ordered matches, with their word ranges in the text and template and the matched word count."""

    start: int
    stop: int
    template_start: int
    template_stop: int
    covered: int


class LicenseScanner:
    """Fuzzy matcher for licence templates.

    A match needs ``min_match`` words, or the whole template if that is shorter. Matches are chained
    across gaps of up to ``max_gap`` words.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        min_match: int = 5,
        max_gap: int = 20,
        min_coverage: float = 0.6,
    ):
        patterns = [
            split_plain_words(text.encode()) for _, text in (*phrases, *templates)
        ]
        self.labels = [label for label, _ in (*phrases, *templates)]
        self.sizes = [len(words) for words in patterns]
        self.n_phrases = len(phrases)
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.automaton = SuffixAutomaton(patterns)
        self.shortest = max(min([min_match, *self.sizes]), 1)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, phrase matches and licence spans of a text, as defined by FINDINGS_SCHEMA."""
        words = split_plain_words(text)
        phrases, matches = [], defaultdict(dict)
        for stop, length, state in self.automaton.matching_statistics(words):
            for template_id, match in self._matches(stop, length, state):
                # Key by start offsets so that an extended match overwrites its shorter prefix.
                matches[template_id][match.start, match.template_start] = match
                if (
                    template_id < self.n_phrases
                    and match.covered == self.sizes[template_id]
                ):
                    phrases.append((self.labels[template_id], match.start))
        spans = [
            (
                self.labels[template_id],
                *chain[:4],
                chain.covered / self.sizes[template_id],
            )
            for template_id, template_matches in matches.items()
            for chain in self._chains(
                list(template_matches.values()),
                self.min_coverage * self.sizes[template_id],
            )
        ]
        return (
            len(words),
            sorted(phrases, key=lambda phrase: phrase[1]),
            sorted(spans, key=lambda span: span[1:3]),
        )

    def _matches(
        self, stop: int, length: int, state: int
    ) -> Iterator[tuple[int, MatchChain]]:
        """Yield the longest match ending at ``stop`` per template position, following suffix links to shorter ones."""
        seen = set()
        while length >= self.shortest:
            for template_id, end in self.automaton.places[state]:
                if (template_id, end) not in seen and length >= min(
                    self.min_match, self.sizes[template_id]
                ):
                    seen.add((template_id, end))
                    yield template_id, MatchChain(
                        stop - length, stop, end - length, end, length
                    )
            state = self.automaton.link[state]
            length = self.automaton.longest[state]

    def _chains(
        self, matches: list[MatchChain], min_covered: float
    ) -> list[MatchChain]:
        """Find the best chain ending at each match by dynamic programming, then resolve overlaps by coverage."""
        chains: list[MatchChain] = []
        for match in sorted(matches, key=lambda match: match.stop):
            best, min_stop = match, match.start - self.max_gap
            for chain in takewhile(
                lambda chain, min_stop=min_stop: chain.stop >= min_stop,
                reversed(chains),
            ):
                gain = min(
                    match.covered,
                    match.stop - chain.stop,
                    match.template_stop - chain.template_stop,
                )
                can_extend = (
                    gain > 0
                    and match.template_start - chain.template_stop <= self.max_gap
                )
                if can_extend and chain.covered + gain > best.covered:
                    new_stops = {
                        "stop": match.stop,
                        "template_stop": match.template_stop,
                    }
                    best = chain._replace(**new_stops, covered=chain.covered + gain)
            chains.append(best)

        selected, used_positions = [], set()
        for chain in sorted(chains, key=lambda chain: -chain.covered):
            if chain.covered >= min_covered and used_positions.isdisjoint(
                range(chain.start, chain.stop)
            ):
                used_positions.update(range(chain.start, chain.stop))
                selected.append(chain)
        return selected


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``phrases`` (every phrase occurrence) and ``spans`` (matched licence text) to each row.

    Positions are zero-based offsets in plain words, and a span's ``coverage`` is the fraction of its
    template that matched. A null or empty text has no words and no findings. Each row is scanned in
    full and independently, so duplicate rows are preserved and empty input yields an empty result. The
    new columns overwrite existing columns of the same name, and all others pass through.
    """
    return with_struct_fields(
        documents,
        apply_text_udf((scanner or LicenseScanner()).scan, FINDINGS_SCHEMA, text),
    )
