"""Test SimHash fingerprints and their connected components against a brute-force, all-pairs reference."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
)
from tests.support import collect_sorted_rows
from textpulse.llm import vantage_tree
from textpulse.llm.components import union_pairs
from textpulse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_simhash_duplicates,
)
from textpulse.runtime import create_small_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_fingerprint_components(
    fingerprints: list[int], max_distance: int = 4
) -> dict[int, int]:
    pairs = itertools.combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(range(len(fingerprints)), edges)


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate shuffled fingerprints: a third random, a third near an earlier one, and a third near the first."""
    rng = np.random.default_rng(count)
    fingerprints = rng.integers(1 << 64, size=count // 3, dtype=np.uint64).tolist()
    while len(fingerprints) < count:
        base = fingerprints[
            rng.integers(len(fingerprints)) if len(fingerprints) % 2 else 0
        ]
        fingerprints.append(
            base
            ^ sum(
                1 << int(bit) for bit in rng.choice(64, rng.integers(7), replace=False)
            )
        )
    return rng.permutation(np.array(fingerprints, np.uint64))


def test_clusters_match_brute_force_on_edge_case_and_long_texts(spark):
    originals = [generate_text(seed, 400) for seed in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *(replace_random_words(text, seed) for text in originals for seed in range(3)),
        generate_text(0, 70_000),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    expected = [
        (doc_id, fingerprints[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in reference_fingerprint_components(fingerprints).items()
    ]
    actual = collect_sorted_rows(
        find_simhash_duplicates(documents(spark, enumerate(texts)))
    )
    assert [
        (doc_id, fingerprint % (1 << 64), min_id, is_kept)
        for doc_id, fingerprint, min_id, is_kept in actual
    ] == expected
    assert sum(not is_kept for *_, is_kept in actual) > 25


@pytest.mark.parametrize(("max_distance", "n_trees"), [(4, 3), (3, 1)])
def test_components_match_brute_force_with_small_shards(
    spark, many_partitions, max_distance, n_trees
):
    fingerprints = generate_clustered_fingerprints(900)
    df = create_small_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "id long, fingerprint long",
    )
    components_df = find_fingerprint_components(
        df, max_distance, n_trees, shard_rows=40
    ).select("id", "component_id")
    assert dict(collect_sorted_rows(components_df)) == reference_fingerprint_components(
        fingerprints.tolist(), max_distance
    )


@pytest.mark.parametrize(
    ("max_distance", "n_trees"), [(0, 1), (4, 1), (4, 2), (4, 3), (4, 5), (6, 3)]
)
def test_near_pairs_across_all_trees_match_brute_force(max_distance, n_trees):
    fingerprints = generate_clustered_fingerprints(1500)
    indices = np.arange(1500)
    adjacency = np.zeros((1500, 1500), bool)
    for metric in vantage_tree.build_tree_metrics(max_distance, n_trees):
        for pairs in vantage_tree.find_near_pairs(
            fingerprints, indices, indices, metric, max_distance
        ):
            adjacency[pairs] = True
    np.testing.assert_array_equal(
        adjacency,
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance,
    )


@pytest.mark.parametrize("n_loose_bits", [14, 20])
def test_dense_cluster_is_connected_without_emitting_most_pairs(n_loose_bits):
    rng = np.random.default_rng(n_loose_bits)
    metric = vantage_tree.build_tree_metrics(4, 1)[0]
    dense_cluster = rng.integers(1 << n_loose_bits, size=6000, dtype=np.uint64)
    fingerprints = rng.permutation(
        np.concatenate(
            [dense_cluster, ~dense_cluster[:1000], generate_clustered_fingerprints(900)]
        )
    )
    near_pairs = np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    indices, expected, roots = (np.arange(len(fingerprints)) for _ in range(3))
    union_pairs(expected, *near_pairs)
    n_emitted = 0
    for pairs in vantage_tree.find_near_pairs(
        fingerprints, indices, indices, metric, 4, groups=roots
    ):
        union_pairs(roots, *pairs)
        n_emitted += len(pairs[0])
    np.testing.assert_array_equal(roots, expected)
    assert n_emitted < len(near_pairs[0]) / 4


def test_triangle_inequality_prunes_most_shards():
    fingerprints = np.random.default_rng(0).integers(
        1 << 64, size=5000, dtype=np.uint64
    )
    primary_shards, probe_mask = vantage_tree.route_to_shards(
        fingerprints[:1000],
        fingerprints,
        64,
        vantage_tree.build_tree_metrics(4, 3)[0],
        4,
    )
    assert (
        probe_mask[np.arange(5000), primary_shards].all() and probe_mask.mean() < 0.12
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [
            (2, "same"),
            (2, "same"),
            (3, "SAME"),
            (None, "same"),
            (None, "alone"),
            (4, "other"),
        ],
    )
    clusters = collect_sorted_rows(find_simhash_duplicates(docs).drop("fingerprint"))
    assert clusters == [
        (None, None, True),
        (None, 2, True),
        (2, 2, True),
        (2, 2, True),
        (3, 2, False),
        (4, 4, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, "alone"),
        (None, "same"),
        (2, "same"),
        (4, "other"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted_rows(find_simhash_duplicates(documents(spark, []))) == []
