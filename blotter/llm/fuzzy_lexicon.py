"""Fuzzy lexicon lookup that tolerates a few character substitutions, deletions or insertions."""

from collections.abc import Mapping

_DEAD_STATE = 0


class FuzzyLexicon:
    """The intersection of a Levenshtein automaton with a lexicon trie.

    A state is a set of trie nodes, each with the minimum edits needed to reach it. States and
    transitions are built lazily and cached, so matching a word soon costs one dictionary lookup
    per character. The number of states is bounded by the lexicon, not by the input words.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._children: list[dict[str, int]] = [{}]
        self._terms: dict[int, tuple[str, int]] = {}
        self._reach = [max(allowed_edits.values(), default=0)]
        for term, max_edits in allowed_edits.items():
            self._insert(term, max_edits)
        self._states: dict[frozenset, int] = {}
        self._positions: list[dict[int, int]] = []
        self._moves: list[dict[str, int]] = []
        self._accepted: list[tuple[int, str] | None] = []
        self._state_of({})
        self._start = self._state_of({0: 0})

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the closest term within its edit limit, or None.

        Ties are broken lexicographically.
        """
        state, transitions = self._start, self._moves
        for character in word:
            next_state = transitions[state].get(character)
            if next_state is None:
                next_state = transitions[state][character] = self._step(
                    state, character
                )
            if next_state == _DEAD_STATE:
                return None
            state = next_state
        return self._accepted[state]

    def _insert(self, term: str, max_edits: int) -> None:
        node = 0
        for character in term:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
                self._reach.append(0)
            node = self._children[node][character]
            self._reach[node] = max(self._reach[node], max_edits)
        self._terms[node] = (term, max_edits)

    def _step(self, state: int, character: str) -> int:
        """Return the state after consuming a character as an insertion, match or substitution."""
        costs: dict[int, int] = {}
        for node, edits in self._positions[state].items():
            self._offer(costs, node, edits + 1)
            for expected, child in self._children[node].items():
                self._offer(costs, child, edits + (expected != character))
        return self._state_of(costs)

    def _offer(self, costs: dict[int, int], node: int, edits: int) -> bool:
        is_better = edits < costs.get(node, self._reach[node] + 1)
        if is_better:
            costs[node] = edits
        return is_better

    def _state_of(self, costs: dict[int, int]) -> int:
        """Get or create the state for these nodes and their epsilon closure over deletions."""
        pending = list(costs)
        while pending:
            node = pending.pop()
            children = self._children[node].values()
            pending.extend(
                child
                for child in children
                if self._offer(costs, child, costs[node] + 1)
            )
        key = frozenset(costs.items())
        if key not in self._states:
            self._states[key] = len(self._positions)
            self._positions.append(costs)
            self._moves.append({})
            terminals = (
                (costs[node], *self._terms[node])
                for node in costs
                if node in self._terms
            )
            self._accepted.append(
                min(
                    ((e, term) for e, term, max_edits in terminals if e <= max_edits),
                    default=None,
                )
            )
        return self._states[key]
