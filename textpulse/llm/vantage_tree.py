"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

Each node partitions fingerprints at the median Hamming distance to its vantage point. By the triangle inequality, a
query at distance ``d`` can only have neighbours within ``r`` at distances from ``d - r`` to ``d + r``, so branches
outside that range are pruned.

Distances between full fingerprints concentrate around 32, where a radius of 4 prunes very little. The search therefore
uses several trees, each over a disjoint subset of the bits. Fingerprints within ``r`` are within ``r // n_trees`` on at
least one subset, so that subset's tree finds them with the smaller radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = (1 << 64) - 1
LEAF_SIZE = 128

_N_VANTAGE_CANDIDATES = 4
_PAIRS_PER_BATCH = 1 << 20


class HammingMetric(NamedTuple):
    """Hamming distance restricted to the bits in ``mask``, with a neighbour search ``radius``."""

    mask: int
    radius: int

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & np.uint64(self.mask))


class Node(NamedTuple):
    """A tree split: fingerprints within ``median`` of the vantage point form the inner branch, the rest the outer."""

    metric: HammingMetric
    vantage: np.uint64
    median: int

    def is_inner(self, fingerprints: np.ndarray) -> np.ndarray:
        return self.metric.between(fingerprints, self.vantage) <= self.median

    def reaches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the queries that may have a neighbour in the inner and outer branches, respectively."""
        distances = self.metric.between(queries, self.vantage)
        return (
            distances <= self.median + self.metric.radius,
            distances > self.median - self.metric.radius,
        )


def build_tree_metrics(max_distance: int, n_trees: int) -> list[HammingMetric]:
    """Build one metric per tree, such that the trees together find all pairs within ``max_distance``."""
    masks = (
        sum(1 << bit for bit in range(tree_idx, 64, n_trees))
        for tree_idx in range(n_trees)
    )
    return [HammingMetric(mask, max_distance // n_trees) for mask in masks]


def fit_node(
    fingerprints: np.ndarray, tree_metric: HammingMetric, max_distance: int
) -> Node | None:
    """Return the candidate split that leaves the fewest pairs to compare, or ``None`` if none prunes any pairs.

    Falls back to all 64 bits when the fingerprints are too similar under ``tree_metric``.
    """
    n = len(fingerprints)
    for metric in (tree_metric, HammingMetric(ALL_BITS, max_distance)):
        best_node, min_pairs = None, n * n
        for vantage in fingerprints[:: max(1, n // _N_VANTAGE_CANDIDATES)]:
            cum_counts = np.cumsum(np.bincount(metric.between(fingerprints, vantage)))
            median = int(np.abs(2 * cum_counts - n).argmin())
            n_inner = cum_counts[median]
            n_inner_queries = cum_counts[
                min(median + metric.radius, len(cum_counts) - 1)
            ]
            n_outer_queries = (
                n - cum_counts[median - metric.radius] if median >= metric.radius else n
            )
            if (
                n_pairs := n_inner * n_inner_queries + (n - n_inner) * n_outer_queries
            ) < min_pairs:
                best_node = Node(metric, vantage, median)
                min_pairs = n_pairs
        if best_node:
            return best_node
    return None


def route_to_shards(
    sample: np.ndarray,
    fingerprints: np.ndarray,
    n_shards: int,
    tree_metric: HammingMetric,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree's top levels from a sample. Return each fingerprint's shard and a mask of the shards to search."""
    shard_ids = np.zeros(len(fingerprints), int)
    query_masks = []
    full_mask = np.ones(len(fingerprints), bool)
    stack = [(sample, n_shards, full_mask, full_mask)]
    while stack:
        sample, n_shards, member_mask, query_mask = stack.pop()
        if n_shards > 1 and (node := fit_node(sample, tree_metric, max_distance)):
            sample_is_inner = node.is_inner(sample)
            is_inner = node.is_inner(fingerprints)
            search_inner, search_outer = node.reaches(fingerprints)
            stack.append(
                (
                    sample[sample_is_inner],
                    n_shards // 2,
                    member_mask & is_inner,
                    query_mask & search_inner,
                )
            )
            stack.append(
                (
                    sample[~sample_is_inner],
                    n_shards - n_shards // 2,
                    member_mask & ~is_inner,
                    query_mask & search_outer,
                )
            )
        else:
            shard_ids[member_mask] = len(query_masks)
            query_masks.append(query_mask)
    return shard_ids, np.stack(query_masks, axis=1)


def find_near_pairs(
    fingerprints: np.ndarray,
    members: np.ndarray,
    queries: np.ndarray,
    tree_metric: HammingMetric,
    max_distance: int,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a tree over ``members`` and search it for neighbours of ``queries``; both index into ``fingerprints``.

    Yields pairs within ``max_distance`` in bounded batches, including all that are also within the radius of
    ``tree_metric``. Pairs with the same value in ``groups`` may be skipped, so a caller that merges groups while
    consuming the pairs avoids nearly all comparisons within a cluster of near-duplicates.
    """
    stack = [(members, queries)]
    while stack:
        members, queries = stack.pop()
        if not len(members) or not len(queries):
            continue
        if groups is not None and (
            branches := _split_around_largest_group(groups, members, queries)
        ):
            stack += branches
            continue
        member_fingerprints = fingerprints[members]
        if len(members) > LEAF_SIZE and (
            node := fit_node(member_fingerprints, tree_metric, max_distance)
        ):
            is_inner, (search_inner, search_outer) = node.is_inner(
                member_fingerprints
            ), node.reaches(fingerprints[queries])
            stack += [
                (members[is_inner], queries[search_inner]),
                (members[~is_inner], queries[search_outer]),
            ]
            continue
        batch_size = max(1, _PAIRS_PER_BATCH // len(members))
        for batch_start in range(0, len(queries), batch_size):
            query_batch = queries[batch_start : batch_start + batch_size]
            match_idx = np.flatnonzero(
                np.bitwise_count(fingerprints[query_batch, None] ^ member_fingerprints)
                <= max_distance
            )
            yield members[match_idx % len(members)], query_batch[
                match_idx // len(members)
            ]


def _split_around_largest_group(
    groups: np.ndarray, members: np.ndarray, queries: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return two branches that exclude the pairs within one group, or ``[]`` if that prunes at most 25% of pairs."""
    pivot_group = groups[members[len(members) // 2]]
    member_in_group = groups[members] == pivot_group
    if 4 * member_in_group.sum() <= len(members):
        return []
    query_in_group = groups[queries] == pivot_group
    if 4 * member_in_group.sum() * query_in_group.sum() <= len(members) * len(queries):
        return []
    return [
        (members[~member_in_group], queries),
        (members[member_in_group], queries[~query_in_group]),
    ]
