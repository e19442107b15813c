"""Suffix sorting by bucket-pointer refinement (Schuermann and Stoye, SPE 2007).

Suffixes are first bucketed by their leading q bytes, and each has a pointer to its bucket. A bucket
whose suffixes share an ``offset``-byte prefix is refined by sorting on the pointers of the suffixes
``offset`` bytes later. Pointers are updated in place, so each recursive step reuses earlier results
without rereading the text. Each step refines all unresolved buckets at once.
"""

from __future__ import annotations

import numpy as np

from adtally.llm.arrays import RaggedArray, changes

_Q = 7


class SuffixArray:
    """Suffix array sorted by the first ``depth`` bytes; suffixes never cross text boundaries.

    ``suffixes`` holds positions in ``texts.values`` in sorted order, and ``pointers`` the rank at
    which each position's bucket begins. ``repeated`` holds the positions of suffixes that share a
    ``depth``-byte prefix with another suffix.
    """

    def __init__(self, texts: RaggedArray, depth: int) -> None:
        size = len(texts.values)
        self._depth = depth
        self._room = texts.room()
        self.suffixes = np.arange(size)
        self.pointers = np.zeros(size, np.int64)
        q = min(_Q, depth)
        self.repeated = self._refine(
            self._split(np.arange(size), self._grams(texts, q), q), q
        )

    def _grams(self, texts: RaggedArray, q: int) -> np.ndarray:
        """Pack each suffix's prefix of up to ``q`` bytes and the prefix length into a sort key."""
        padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
        prefixes = np.ndarray(len(texts.values), ">u8", padded, strides=(1,)).astype(
            np.uint64
        )
        prefix_lengths = np.minimum(self._room, q).astype(np.uint8)
        unused_bits = 64 - 8 * prefix_lengths
        return prefixes >> unused_bits << unused_bits | prefix_lengths

    def _refine(self, ranks: np.ndarray, prefix_length: int) -> np.ndarray:
        """Refine the unresolved buckets at ``ranks``, already sorted by ``prefix_length`` bytes."""
        if prefix_length == self._depth or not len(ranks):
            return self.suffixes[ranks]
        # The last step overlaps the sorted prefix so that it stops exactly at the target depth.
        offset = min(prefix_length, self._depth - prefix_length)
        ranks = self._split(
            ranks, self._later_pointers(ranks, offset), prefix_length + offset
        )
        return self._refine(ranks, prefix_length + offset)

    def _later_pointers(self, ranks: np.ndarray, offset: int) -> np.ndarray:
        """Build sort keys from each suffix's bucket pointer and the one ``offset`` bytes later."""
        positions = self.suffixes[ranks]
        next_pointers = self.pointers.take(positions + offset, mode="clip") + 1
        return self.pointers[positions] << 32 | next_pointers * (
            self._room[positions] > offset
        )

    def _split(
        self, ranks: np.ndarray, keys: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Sort the suffixes at ``ranks`` into buckets by key and return the unresolved ranks."""
        # After the first step the keys are nearly in order, which the stable sort exploits.
        order = np.argsort(keys, stable=prefix_length > _Q)
        positions = self.suffixes[ranks[order]]
        is_bucket_start = changes(keys[order])
        self.suffixes[ranks] = positions
        self.pointers[positions] = np.maximum.accumulate(ranks * is_bucket_start)
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        return ranks[~is_singleton & (self._room[positions] >= prefix_length)]
