"""A word-level generalised suffix automaton for detecting benchmark contamination.

Streaming a text through it gives, at every word, the length of the longest span ending there that
occurs in any benchmark item. A span counts as contaminated once it reaches the length threshold, or
covers enough of a shorter item.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gazeframe.llm.words import ALPHANUMERIC, TokenizedTexts, split_words

# Spark schema of the result of ``SuffixAutomaton.scan``.
MATCH_SCHEMA = (
    "struct<stretches: array<array<long>>, items: array<string>, longest: long>"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """A span is removed if it matches ``length`` words of an item, or a ``coverage`` fraction of its words."""

    length: int = 10
    coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        """Return the minimum number of consecutive words that counts as a match for an item of this length."""
        return max(min(self.length, math.ceil(self.coverage * n_item_words - 1e-9)), 1)


class SuffixAutomaton:
    """A generalised suffix automaton over the words of benchmark items. State 0 is the empty sequence.

    Each state represents the substrings that share the same end positions in the items. ``windows`` records
    those that count as contamination, and ``reports`` holds the output links: the nearest state along the
    suffix links that has any such window.
    """

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, thresholds: OverlapThresholds
    ):
        words = split_words(texts, ALPHANUMERIC)
        self.vocabulary = words.distinct
        self.limits = thresholds
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        items = [item.tolist() for item in np.split(words.codes, words.bounds[1:-1])]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)

        self.shortest_window = min(
            (thresholds.window(len(item)) for item in items if item), default=1
        )
        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, item in zip(item_ids, items):
            self._note_windows(item_id, item, thresholds.window(len(item)))
        self.reports = [0] * len(self.links)
        for state in sorted(range(1, len(self.links)), key=self.lengths.__getitem__):
            self.reports[state] = (
                state if state in self.windows else self.reports[self.links[state]]
            )

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _note_windows(self, item_id: str | None, item: list[int], width: int) -> None:
        state = 0
        for n_read, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if n_read >= width:
                self.windows.setdefault(state, {}).setdefault(width, set()).add(item_id)

    def word_ids(self, words: TokenizedTexts) -> np.ndarray:
        """Map each word to its id in the item vocabulary, or to -1 if it is out of vocabulary."""
        return (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )

    def scan(self, word_ids: np.ndarray) -> dict | None:
        """Return a text's contaminated spans (``stretches``), matched ``items`` and ``longest`` match length.

        Returns None if nothing matches. Items that the text does not match have no effect on the result,
        so they can be omitted from the automaton.
        """
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        output_links = self.reports
        spans, matched_windows, longest = [], set(), 0
        # An out-of-vocabulary word resets the automaton, so only long enough runs of known words can match.
        for start, stop in find_true_runs(word_ids >= 0, self.shortest_window):
            state = match_len = 0
            for end, word in enumerate(word_ids[start:stop].tolist(), start + 1):
                while word not in transitions[state]:
                    state = links[state]
                    match_len = lengths[state]
                state, match_len = transitions[state][word], match_len + 1
                output_state = output_links[state]
                while output_state:
                    for width in self.windows[output_state]:
                        if width <= match_len:
                            spans.append((end - width, end))
                            matched_windows.add((output_state, width))
                            # Below the length threshold, match_len may come from another, unreported item.
                            longest = max(
                                longest,
                                match_len if match_len >= self.limits.length else width,
                            )
                    output_state = output_links[links[output_state]]
        if not spans:
            return None
        items = set().union(
            *(self.windows[state][width] for state, width in matched_windows)
        ) - {None}
        merged = find_true_runs(spans_to_mask(spans, len(word_ids)))
        return {"stretches": merged, "items": list(items), "longest": longest}

    def _step(self, state: int, match_len: int, word: int) -> tuple[int, int, int]:
        """Consume one word and return the new state, match length and widest window ending there (0 if none)."""
        if word < 0:
            return 0, 0, 0
        while word not in self.moves[state]:
            state = self.links[state]
            match_len = self.lengths[state]
        state, match_len, max_width = self.moves[state][word], match_len + 1, 0
        output_state = self.reports[state]
        while output_state and not max_width:
            max_width = max(
                (width for width in self.windows[output_state] if width <= match_len),
                default=0,
            )
            output_state = self.reports[self.links[output_state]]
        return state, match_len, max_width

    def close_seams(self, word_ids: np.ndarray, removal_mask: np.ndarray) -> np.ndarray:
        """Expand ``removal_mask`` in a single pass until the remaining words match no item.

        Removing a span makes the words around it adjacent, which can create a new match. To handle this, each
        retained word is pushed onto a stack with the automaton state. A window is popped as soon as it matches,
        any following words that extend the match are dropped too, and scanning resumes from the top of the stack.
        """
        if not self.scan(word_ids[~removal_mask]):
            return removal_mask
        retained = []
        states = [(0, 0)]
        active_match = None
        for pos, word in zip(
            np.flatnonzero(~removal_mask).tolist(),
            word_ids[~removal_mask].tolist(),
            strict=True,
        ):
            if active_match:
                *active_match, width = self._step(*active_match, word)
                if width:
                    continue
            *next_state, width = self._step(*states[-1], word)
            retained.append(pos)
            states.append(next_state)
            active_match = next_state if width else None
            del retained[len(retained) - width :], states[len(states) - width :]
        expanded_mask = np.ones(len(removal_mask), bool)
        expanded_mask[retained] = False
        return expanded_mask


def find_true_runs(mask: np.ndarray, min_length: int = 1) -> list[list[int]]:
    """Return the half-open ``[start, stop]`` bounds of each run of at least ``min_length`` True values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= min_length].tolist()


def spans_to_mask(spans: Iterable, n_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any of the spans."""
    mask = np.zeros(n_words, bool)
    for start, stop in spans:
        mask[start:stop] = True
    return mask
