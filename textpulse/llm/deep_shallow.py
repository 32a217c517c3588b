"""Deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm", 2004), vectorized across all suffix groups with NumPy.

Suffixes are grouped by their first two bytes, and multikey quicksort sorts each group to a shallow depth. Suffixes
that are still tied likely share a long prefix, which quicksort would scan repeatedly. They are sorted with blind
tries instead, which branch on single bits and compare full strings only at a leaf.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_BYTES = 16


def compute_suffix_ranks(
    text: np.ndarray, starts: np.ndarray, depth: int, buckets: np.ndarray
) -> np.ndarray:
    """Return the inverse suffix array of the suffixes at ``starts``, sorted by bucket and first ``depth`` bytes.

    A rank is the number of strictly smaller suffixes, so suffixes tie if and only if they share a bucket and their
    first ``depth`` bytes. ``buckets`` must be sorted, and every suffix must have at least ``depth`` bytes.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    width = -(-depth // 8) * 8
    strings = sliding_window_view(
        np.concatenate([text, np.zeros(width - depth, np.uint8)]), width
    )[starts]
    strings[:, depth:] = 0
    ranks = _initial_ranks(buckets, strings[:, :2].view(">u2")[:, 0])
    _multikey_quicksort(strings[:, :SHALLOW_BYTES].view(">u8").astype(np.uint64), ranks)
    if depth > SHALLOW_BYTES:
        tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
        tries = _BlindTries(strings[tied, SHALLOW_BYTES:], ranks[tied], len(ranks))
        tries.insert_all()
        ranks[tied] += tries.count_lesser()
    return ranks


def _initial_ranks(buckets: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Rank suffixes by bucket and two-byte prefix."""
    keys = np.cumsum(buckets != np.roll(buckets, 1)) << 16 | prefixes
    order = np.argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.maximum.accumulate(
        np.arange(len(keys)) * (np.diff(keys[order], prepend=-1) != 0)
    )
    return ranks


def _multikey_quicksort(keys: np.ndarray, ranks: np.ndarray) -> None:
    """Refine ``ranks`` in place by the columns of ``keys``.

    Each step does a three-way partition of every range of equal rank. Only items equal to the pivot advance to the
    next key column.
    """
    # The last item of a range is its pivot, so randomize the order to avoid the worst case on sorted input.
    indices = np.random.default_rng(0).permutation(len(ranks))
    rank = ranks[indices]
    column = np.zeros(len(ranks), np.int64)
    pivots = np.empty(len(ranks), np.uint64)
    while len(indices):
        key = keys.ravel()[indices * keys.shape[1] + column]
        pivots[rank] = key
        pivot, left_partition = pivots[rank], 3 * rank
        ge_pivot, gt_pivot = key >= pivot, key > pivot
        partition = left_partition + ge_pivot + gt_pivot
        sizes = np.bincount(partition)
        rank = (
            rank
            + ge_pivot * sizes[left_partition]
            + gt_pivot * sizes[left_partition + 1]
        )
        ranks[indices] = rank
        column += key == pivot
        unsorted = np.flatnonzero((sizes[partition] > 1) & (column < keys.shape[1]))
        indices = indices[unsorted]
        rank = rank[unsorted]
        column = column[unsorted]


class _BlindTries:
    """One binary Patricia trie per group of strings.

    ``links`` has one slot for each group's root and two for each internal node. A slot stores either a leaf, encoded
    as the bitwise complement of its string index, or a node, encoded as the index of its first child slot.
    ``bits[node]`` is the bit position that the node tests.
    """

    def __init__(self, strings: np.ndarray, groups: np.ndarray, n_roots: int):
        self.strings = strings
        self.groups = groups
        self.n_slots = n_roots
        self.links = np.zeros(n_roots + 2 * len(strings), np.int64)
        self.bits = np.zeros(len(self.links), np.int64)
        self.links[groups] = ~np.arange(len(strings))

    def insert_all(self) -> None:
        """Insert each string by descending to a leaf and branching at the first bit where the two differ.

        A string equal to its leaf needs no branch. If several strings would branch at the same slot, one is inserted
        and the others are retried.
        """
        words = self.strings.view(np.uint64)
        pending = np.arange(len(self.strings))
        while len(pending):
            leaves = ~self.links[
                self._walk(pending, np.full(len(pending), 8 * self.strings.shape[1]))
            ]
            differences = words.take(pending, axis=0) ^ words.take(leaves, axis=0)
            mismatched = np.unique(np.flatnonzero(differences) // words.shape[1])
            pending = pending[mismatched]
            differences = differences[mismatched].view(np.uint8)
            byte_index = (differences != 0).argmax(axis=1)
            bits = (
                8 * byte_index
                + 8
                - np.frexp(differences[np.arange(len(pending)), byte_index])[1]
            )
            slots, selected = np.unique(self._walk(pending, bits), return_index=True)
            self._branch(slots, pending[selected], bits[selected])
            pending = np.delete(pending, selected)

    def count_lesser(self) -> np.ndarray:
        """Return, for each string, the number of strictly smaller strings in its group."""
        counts = np.zeros(len(self.strings), np.int64)
        indices = np.arange(len(self.strings))
        slots = self.groups
        while (is_internal := self.links[slots] >= 0).any():
            indices = indices[is_internal]
            nodes = self.links[slots[is_internal]]
            is_right = self._bit(indices, self.bits[nodes])
            slots = nodes + is_right
            counts[indices] += (
                is_right * np.bincount(slots - nodes.min())[nodes - nodes.min()]
            )
        return counts

    def _bit(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self.strings[indices, bits >> 3] >> (7 - (bits & 7))) & 1

    def _walk(self, indices: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the slot where each string reaches a leaf or a node testing a bit at or after ``stop_bits``."""
        slots = self.groups[indices]
        active = np.arange(len(indices))
        while len(active):
            nodes = self.links[slots[active]]
            should_descend = (nodes >= 0) & (self.bits[nodes] < stop_bits[active])
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = nodes + self._bit(indices[active], self.bits[nodes])
        return slots

    def _branch(self, slots: np.ndarray, indices: np.ndarray, bits: np.ndarray) -> None:
        nodes = self.n_slots + 2 * np.arange(len(slots))
        is_right = self._bit(indices, bits)
        self.bits[nodes] = bits
        self.links[nodes + is_right], self.links[nodes + 1 - is_right] = (
            ~indices,
            self.links[slots],
        )
        self.links[slots] = nodes
        self.n_slots += 2 * len(slots)
