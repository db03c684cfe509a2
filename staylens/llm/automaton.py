"""A generalised suffix automaton over token sequences (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the input sequences, using at most two states per token.

    Each state represents the substrings that share a set of end positions (the endpos set), stored
    in ``ends`` as (sequence index, exclusive end position) pairs. ``wholes`` holds the (sequence
    index, length) of each complete input sequence that is a suffix of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._links]
        self.wholes: list[list[tuple[int, int]]] = [[] for _ in self._links]
        for sequence_index, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                self.ends[state].append((sequence_index, length))
                if length == len(sequence):
                    self.wholes[state].append((sequence_index, length))
        states_by_length = sorted(
            range(1, len(self._links)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.wholes[state] += self.wholes[self._links[state]]
        for state in reversed(states_by_length):
            self.ends[self._links[state]] += self.ends[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def _add_state(
        self, max_len: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._longest.append(max_len)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._links) - 1

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state(self._longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone
