"""Find maximal runs (tandem repeats) in a batch of texts using an enhanced suffix array.

Implements the branching tandem repeat test of Stoye and Gusfield (2002) on the LCP intervals of Abouelhoda,
Kurtz and Ohlebusch (2004). No suffix tree is built: every step is a vectorized array operation, and each
suffix is tested at most log n times, even in a text that consists of a single repeated word.
"""

from collections.abc import Iterator

import numpy as np

from gazeframe.llm.batches import lengths_to_offsets, concat_ranges

_MAX_CHECKS_PER_BATCH = 1 << 19


class SuffixArray:
    """A suffix array (``order``), its inverse (``rank``) and its LCP array (``lcp``), built by prefix doubling.

    ``symbols`` must start and end with unique sentinels. ``lcp[k]`` is the length of the longest common
    prefix of suffixes ``k - 1`` and ``k`` in sorted order, and is 0 at both ends.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.arange(n)
        self.rank = np.zeros(n, np.int32)
        # Two substrings of length 2**k are equal if their start positions have the same rank in _names[k].
        self._names: list[np.ndarray] = []
        tied, keys = np.arange(n), symbols
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied] = self.order[tied[sort_order]]
            is_group_start = np.append(np.diff(keys[sort_order], prepend=-1) != 0, True)
            self.rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
            self._names.append(self.rank.copy())
            tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
            suffixes = self.order[tied]
            width = 1 << (len(self._names) - 1)
            keys = (
                self.rank[suffixes].astype(np.int64) * n + self.rank[suffixes + width]
            )

        self.lcp = np.zeros(n + 1, np.int32)
        nonzero_lcp = np.flatnonzero(self._names[0][self.order] != np.arange(n))
        self.lcp[nonzero_lcp] = self.n_equal(
            self.order[nonzero_lcp - 1], self.order[nonzero_lcp]
        )

    def n_equal(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common extension of each pair of distinct positions.

        Symbols are compared from the positions onwards or, if ``backwards``, leftwards from just before them.
        """
        lengths = np.zeros(len(left), np.int64)

        def advance(pairs: np.ndarray, level: int) -> np.ndarray:
            ranks, width = self._names[level], 1 << level
            shift = -lengths[pairs] - width if backwards else lengths[pairs]
            left_pos = left[pairs] + shift
            right_pos = right[pairs] + shift
            pairs = pairs[
                (left_pos >= 0)
                & (
                    ranks.take(left_pos, mode="clip")
                    == ranks.take(right_pos, mode="clip")
                )
            ]
            lengths[pairs] += width
            return pairs

        # Galloping search: double the stride while it matches, then halve it, so short matches take few steps.
        active = [np.arange(len(left))]
        while len(active[-1]):
            active.append(advance(active[-1], len(active) - 1))
        for level in range(len(active) - 3, -1, -1):
            advance(active[level + 1], level)
        return lengths


def _find_next_below(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each start, return the first index at or after it whose value is below the corresponding threshold.

    The last value must be below every threshold.
    """
    ends = starts.copy()
    minima = [values]
    active = [np.arange(len(starts))]

    def advance(queries: np.ndarray, level: int) -> np.ndarray:
        queries = queries[minima[level][ends[queries]] >= thresholds[queries]]
        ends[queries] += 1 << level
        return queries

    while len(active[-1]):
        level, next_minima = len(minima) - 1, minima[-1].copy()
        active.append(advance(active[-1], level))
        np.minimum(
            next_minima[: -(1 << level)],
            minima[-1][1 << level :],
            out=next_minima[: -(1 << level)],
        )
        minima.append(next_minima)
    for level in range(len(active) - 3, -1, -1):
        advance(active[level + 1], level)
    return ends


def find_branching_squares(
    index: SuffixArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of starts and periods of branching squares, those that the next symbol does not extend.

    The halves of such a square start two suffixes whose LCP equals its period, so they lie in different
    children of the same LCP interval. Each child boundary separates one child from its preceding siblings,
    and only the suffixes on the smaller side are checked for a matching half on the other side.
    """
    lcp, n = index.lcp, len(index.order)
    splits = np.flatnonzero(lcp)
    depths = lcp[splits]
    lows = n - _find_next_below(lcp[::-1], n - splits, depths)
    highs = _find_next_below(lcp, splits + 1, depths + 1)
    left_is_smaller = splits - lows <= highs - splits
    smaller_lows = np.where(left_is_smaller, lows, splits)
    sizes = np.minimum(splits - lows, highs - splits)
    larger_lows = np.where(left_is_smaller, splits, lows)
    larger_highs = np.where(left_is_smaller, highs, splits)

    batch_bounds = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // _MAX_CHECKS_PER_BATCH))
        + 1
    )
    for batch in np.split(np.arange(len(splits)), batch_bounds):
        split_ids = np.repeat(batch, sizes[batch])
        suffixes = index.order[concat_ranges(smaller_lows[batch], sizes[batch])]
        periods = depths[split_ids]
        for candidates in (suffixes + periods, suffixes - periods):
            ranks = index.rank.take(candidates, mode="clip")
            is_square = (larger_lows[split_ids] <= ranks) & (
                ranks < larger_highs[split_ids]
            )
            yield np.minimum(suffixes, candidates)[is_square], periods[is_square]


def find_maximal_runs(
    codes: np.ndarray, bounds: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the start, length and smallest period of every run as three rows, sorted by start and period.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, and starts are offsets into ``codes``. A branching
    square is the right end of a run, and rotating it left as far as possible recovers the full run.
    Squares whose periods are multiples of the smallest produce the same span and are deduplicated.
    """
    n_words = np.diff(bounds)
    n_texts = len(bounds) - 1
    # Give each text a disjoint alphabet and a leading separator, so suffixes of different texts share no prefix.
    separators = bounds + np.arange(n_texts + 1)
    alphabet_size = int(codes.max(initial=0)) + 2
    symbols = np.repeat(
        np.arange(n_texts + 1) * alphabet_size, np.append(n_words + 1, 1)
    )
    symbols[concat_ranges(separators[:-1] + 1, n_words)] += codes + 1

    index, run_batches = SuffixArray(symbols), []
    for starts, periods in find_branching_squares(index):
        rotations = index.n_equal(starts, starts + periods, backwards=True)
        runs = np.stack([starts - rotations, 2 * periods + rotations, periods])
        run_batches.append(runs[:, runs[1] >= min_length])
    runs = np.hstack(run_batches)
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    runs[0] -= np.searchsorted(separators, runs[0])
    return runs
