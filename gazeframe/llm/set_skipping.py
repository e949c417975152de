"""Exact Jaccard join of the few thousand sets in one task, using index-level and answer-level skipping.

Both techniques follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(VLDB 2017). Index-level skipping splits each token's inverted list into blocks of equal-size sets, sorted by
the token's position, so that a probe can exit a block at the first entry that fails the position filter.
Answer-level skipping lets a set reuse the overlap counts of a very similar set that was already probed,
adjusting them for the few tokens in which the two differ.
"""

from collections.abc import Iterator

import numpy as np

from gazeframe.llm.batches import lengths_to_offsets, concat_ranges


class BlockIndex:
    """An inverted index over non-empty sets, passed as concatenated ``values`` with their ``sizes``.

    Tokens are renumbered by ascending frequency, and each set is stored in that order.
    """

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self._bounds = lengths_to_offsets(sizes)
        self._stride = int(sizes.max()) + 1
        _, tokens, counts = np.unique(values, return_inverse=True, return_counts=True)
        frequency_order = np.argsort(counts, kind="stable")
        ranks = np.empty_like(frequency_order)
        ranks[frequency_order] = np.arange(len(counts))
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        self._tokens = np.sort(set_ids * len(counts) + ranks[tokens]) - set_ids * len(
            counts
        )
        self._marks = np.zeros(len(counts), bool)

        positions = np.arange(len(values)) - self._bounds[set_ids]
        block_keys = self._tokens * self._stride + sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = np.diff(block_keys[order], prepend=-1) != 0
        self._owners = set_ids[order]
        self._list_bounds = lengths_to_offsets(counts[frequency_order])
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = block_keys[order][is_block_start]
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            order
        ]

    def _members(self, x: int) -> np.ndarray:
        return self._tokens[self._bounds[x] : self._bounds[x + 1]]

    def _contains(self, x: int, tokens: np.ndarray) -> np.ndarray:
        members = self._members(x)
        self._marks[members] = True
        is_member = self._marks[tokens]
        self._marks[members] = False
        return is_member

    def candidates(self, x: int, percent: int) -> np.ndarray:
        """Return the ids of the sets, including ``x``, that pass the prefix, length and position filters."""
        size = int(self.sizes[x])
        min_size = -(-percent * size // 100)
        max_size = min(100 * size // percent, self._stride - 1)
        prefix = self._members(x)[: size - min_size + 1] * self._stride
        first_blocks = np.searchsorted(self._block_keys, prefix + min_size)
        n_blocks = (
            np.searchsorted(self._block_keys, prefix + max_size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        candidate_sizes = self._block_keys[blocks] % self._stride
        min_overlaps = -(-percent * (size + candidate_sizes) // (100 + percent))
        is_feasible = np.repeat(size - np.arange(len(prefix)), n_blocks) >= min_overlaps
        blocks = blocks[is_feasible]
        max_positions = (candidate_sizes - min_overlaps)[is_feasible]
        starts = self._block_starts[blocks]
        stops = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, stops - starts)])
        )

    def overlaps(self, x: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the exact number of tokens that ``x`` shares with each candidate set."""
        sizes = self.sizes[candidate_ids]
        is_shared = self._contains(
            x, self._tokens[concat_ranges(self._bounds[candidate_ids], sizes)]
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def overlaps_with_difference(self, x: int, y: int) -> np.ndarray:
        """Return every set's overlap with the set difference ``x - y``."""
        tokens = self._members(x)
        tokens = tokens[~self._contains(y, tokens)]
        starts = self._list_bounds[tokens]
        set_ids = self._owners[
            concat_ranges(starts, self._list_bounds[tokens + 1] - starts)
        ]
        return np.bincount(set_ids, minlength=len(self.sizes))


def find_similar_sets(
    index: BlockIndex, query_mask: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set selected by ``query_mask`` with all other sets whose Jaccard similarity is at least ``percent``.

    A probed set's overlap counts are reused by the sets within ``slack`` of it. Because Jaccard distance is a
    metric, probing with the threshold lowered by that slack also finds all of their matches.
    """
    slack = percent // 4

    def filter_similar(
        threshold: int, x: int, candidate_ids: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = index.sizes[x] + index.sizes[candidate_ids] - overlaps
        return candidate_ids[
            (100 * overlaps >= threshold * union_sizes) & (candidate_ids != x)
        ]

    pending = query_mask.copy()
    for probe_id in np.flatnonzero(query_mask).tolist():
        if not pending[probe_id]:
            continue
        candidate_ids = index.candidates(probe_id, percent - slack)
        overlaps = index.overlaps(probe_id, candidate_ids)
        yield probe_id, filter_similar(percent, probe_id, candidate_ids, overlaps)
        neighbour_ids = filter_similar(100 - slack, probe_id, candidate_ids, overlaps)
        for neighbour_id in neighbour_ids[pending[neighbour_ids]].tolist():
            added_overlaps = index.overlaps_with_difference(neighbour_id, probe_id)
            removed_overlaps = index.overlaps_with_difference(probe_id, neighbour_id)
            yield neighbour_id, filter_similar(
                percent,
                neighbour_id,
                candidate_ids,
                overlaps + (added_overlaps - removed_overlaps)[candidate_ids],
            )
        pending[neighbour_ids] = pending[probe_id] = False
