"""BK-trees over 64-bit keys under Hamming distance, with build and search vectorised per level.

Each edge is labelled with the distance between parent and child. By the triangle inequality, a
query at distance ``d`` from a node can only have matches in the subtrees with edge labels
``d - radius`` to ``d + radius`` (Burkhard and Keller, CACM 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from adtally.llm.arrays import concat_ranges, iter_batch_slices

_N_DISTANCES = 65
_MAX_FRONTIER_SIZE = 1 << 16


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are numbered in level order, starting with the roots.

    ``edges`` stores ``parent * 65 + distance`` for each non-root node. It is sorted, so the
    children of a node within a range of distances are contiguous.
    """

    buckets: np.ndarray
    keys: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, keys: np.ndarray) -> BKForest:
        levels, edges = [], []
        pending = np.arange(len(keys))
        slots = buckets
        n_inserted = 0
        while len(pending):
            # The first key in each slot becomes a node; the remaining keys go into its subtree.
            unique_slots, first_idx, parent_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            level = pending[first_idx]
            child_slots = (n_inserted + parent_idx) * _N_DISTANCES + _hamming_distance(
                keys[pending], keys[level[parent_idx]]
            )
            pending = np.delete(pending, first_idx)
            slots = np.delete(child_slots, first_idx)
            levels.append(level)
            edges.append(unique_slots)
            n_inserted += len(level)
        order = np.concatenate(levels)
        return cls(buckets[order], keys[order], np.concatenate(edges)[len(levels[0]) :])

    def search(
        self, buckets: np.ndarray, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all same-bucket (query, node) index pairs within ``radius``, in bounded batches."""
        n_roots = len(self.keys) - len(self.edges)
        queries = np.flatnonzero(np.isin(buckets, self.buckets[:n_roots]))
        stack = [(queries, np.searchsorted(self.buckets[:n_roots], buckets[queries]))]
        while stack:
            queries, nodes = stack.pop()
            distance = _hamming_distance(keys[queries], self.keys[nodes])
            is_match = distance <= radius
            yield queries[is_match], nodes[is_match]

            min_edge = nodes * _N_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = nodes * _N_DISTANCES + np.minimum(
                distance + radius, _N_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_edge)
            counts = np.searchsorted(self.edges, max_edge, side="right") - starts
            for batch in iter_batch_slices(counts, _MAX_FRONTIER_SIZE):
                children = n_roots + concat_ranges(starts[batch], counts[batch])
                stack.append((np.repeat(queries[batch], counts[batch]), children))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
