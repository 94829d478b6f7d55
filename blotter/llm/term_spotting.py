"""Fuzzy-match lexicon terms in a text and weight each match by its context."""

import re
from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from blotter.llm.fuzzy_lexicon import FuzzyLexicon

# Letters and digits, allowing single symbols substituted for letters inside a word.
WORD_PATTERN = re.compile(r"(\w++(?:[*@$!]\w++)*+)")

# Text between quotation marks within a line, or an email-style quoted line.
QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|^>.*', re.MULTILINE
)

# Minimum term lengths for allowing an edit distance of one and two, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 10)

# Non-matching words are cached until their total length reaches this many characters.
MAX_CACHED_CHARS = 2**20


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for a term's weight, based on the ``window`` words on each side of it."""

    window: int = 5
    quoted: float = 0.2
    reported: float = 0.3
    aimed: float = 2.0
    # Cue words for reported speech and for direct address.
    reporting_words: frozenset[str] = frozenset(
        "said says wrote writes called calling described labelled quoted quote reported word words "
        "term slur insult means".split()
    )
    addressing_words: frozenset[str] = frozenset(
        "you your yours yourself youre ur".split()
    )

    def factor(self, context_words: list[str], is_quoted: bool) -> float:
        """Return the multiplier: below 1 for quoted or reported terms, above 1 for direct address."""
        is_reported = not self.reporting_words.isdisjoint(context_words)
        if is_quoted or is_reported:
            return (self.quoted if is_quoted else 1) * (
                self.reported if is_reported else 1
            )
        return 1.0 if self.addressing_words.isdisjoint(context_words) else self.aimed


class TermMatch(NamedTuple):
    term: str
    distance: int
    start: int
    end: int
    context: float


def folded(text: str) -> str:
    """Lowercase text, preserving offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()


class TermMatcher:
    def __init__(self, terms: Iterable[str], context: ContextWeights):
        self._lexicon = FuzzyLexicon(
            {term: bisect_right(EDIT_LENGTH_THRESHOLDS, len(term)) for term in terms}
        )
        self._context = context
        self._harmless: set[str] = set()
        self._room = MAX_CACHED_CHARS

    def hits(self, text: str) -> list[TermMatch]:
        """Return all exact and fuzzy term matches in the full text, in order of appearance."""
        segments = WORD_PATTERN.split(folded(text))
        words = segments[1::2]
        matches_by_word = self._matches(words)
        if not matches_by_word:
            return []
        quote_bounds = [
            pos for quote in QUOTATION_PATTERN.finditer(text) for pos in quote.span()
        ]
        matches, start, segment_index = [], 0, 0
        for i in (i for i, word in enumerate(words) if word in matches_by_word):
            start += sum(map(len, segments[segment_index : 2 * i + 1]))
            segment_index = 2 * i + 1
            context_words = words[
                max(i - self._context.window, 0) : i + self._context.window + 1
            ]
            factor = self._context.factor(
                context_words, bisect_right(quote_bounds, start) % 2 == 1
            )
            distance, term = matches_by_word[words[i]]
            matches.append(
                TermMatch(term, distance, start, start + len(words[i]), factor)
            )
        return matches

    def _matches(self, words: list[str]) -> dict[str, tuple[int, str]]:
        uncached_words = set(words) - self._harmless
        find_nearest = self._lexicon.nearest
        matches_by_word = {
            word: match for word in uncached_words if (match := find_nearest(word))
        }
        if self._room > 0:
            unmatched_words = uncached_words.difference(matches_by_word)
            self._harmless |= unmatched_words
            self._room -= sum(map(len, unmatched_words))
        return matches_by_word
