"""Test that source mixing meets its targets with exact quotas, disjoint blocks and shuffled shards."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from textpulse.llm.mixing import (
    allocate_capped_targets,
    permute,
    plan_mix,
    compute_shard_quotas,
)
from textpulse.runtime import session_setting

SCHEMA = "doc_id long, text string, source string"
SOURCES = ("hot", "hot", "hot", "small", None, "unwanted")
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 30), SOURCES[doc_id % 6])
    for doc_id in range(900)
]
WEIGHTS = {"hot": 1, "small": 5, None: 1, "absent": 1}
SETTINGS = {"total_share": 0.9, "max_epochs": 2, "block_size": 50, "min_shards": 7}


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([6.0, 3, 1, 0])
    caps = np.array([10, 50, 100, 100])
    assert allocate_capped_targets(weights, caps, 100).tolist() == [10, 50, 40, 0]
    assert allocate_capped_targets(weights, caps, 1000).tolist() == [10, 50, 100, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_targets(-weights, caps, 100)


@pytest.mark.parametrize("n_shards", [1, 2, 13, 2000])
def test_quotas_split_exactly_into_balanced_shards(n_shards):
    quotas = np.array([1000, 0, 1, 333])
    offsets, shard_quotas = map(
        np.array,
        zip(
            *(
                compute_shard_quotas(quotas, n_shards, shard, 0)
                for shard in range(n_shards)
            )
        ),
    )
    np.testing.assert_array_equal(offsets, shard_quotas.cumsum(axis=0) - shard_quotas)
    assert (
        shard_quotas.sum(axis=0).tolist() == quotas.tolist()
        and np.ptp(shard_quotas.sum(axis=1)) <= 1
    )


def test_shard_quota_follows_hypergeometric_distribution():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(60, rel=0.01)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.08)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_blocks_are_permuted(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key)).tolist()
        for key in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_sources_meet_targets_and_are_interleaved_within_shards(spark, many_partitions):
    docs = documents(spark, ROWS, SCHEMA)
    mix = plan_mix(docs, WEIGHTS, **SETTINGS)
    report = mix.report().collect()
    mixed_rows = mix.documents("shard").collect()
    targets = {row.source: row.target for row in report}
    sizes = {row.source: row.source_size for row in report}
    assert sum(targets.values()) == pytest.approx(0.9 * sum(row.size for row in report))
    assert (targets["small"], targets["unwanted"], targets["hot"]) == (
        2 * sizes["small"],
        0,
        targets[None],
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target)
            <= 5 / 2
        )

    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {row.doc_id: row.taken // row.size for row in report}
    )
    assert (
        all(row[:3] == ROWS[row.doc_id] for row in mixed_rows)
        and mix.documents().columns == docs.columns
    )
    shards = [
        list(rows) for _, rows in itertools.groupby(mixed_rows, lambda row: row.shard)
    ]
    word_counts = [sum(len(row.text.split()) for row in shard) for shard in shards]
    assert len(shards) == 7 and max(word_counts) < 1.25 * min(word_counts)
    assert all(
        len(list(itertools.groupby(row.source for row in shard))) > len(shard) / 2
        for shard in shards
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_mix(docs, seed=0):
        rows = (
            plan_mix(docs, WEIGHTS, seed=seed, **SETTINGS)
            .documents("shard")
            .select("shard", "doc_id")
            .collect()
        )
        return sorted(rows, key=lambda row: row.shard)

    baseline = collect_mix(documents(spark, ROWS, SCHEMA))
    with session_setting(spark, "spark.sql.shuffle.partitions", 3):
        assert (
            collect_mix(documents(spark, ROWS[::-1], SCHEMA).repartition(5)) == baseline
        )
    assert collect_mix(documents(spark, ROWS, SCHEMA), seed=1) != baseline


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "a b", "x"),
        (99, generate_text(0, 50_000), "x"),
    ]
    rows += rows[-3:]
    mix = plan_mix(
        documents(spark, rows, SCHEMA), {None: 1, "x": 1}, total_share=2, max_epochs=2
    )
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    assert collect_sorted_rows(mix.report().select("size", "taken")) == sorted(
        (size, 2 * size) for size in sizes
    )
    expected = Counter(2 * [row for row, size in zip(rows, sizes, strict=True) if size])
    assert (
        Counter(collect_sorted_rows(mix.documents().select("doc_id", "text", "source")))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "hot")]], ids=len)
def test_mix_is_empty_for_empty_input_or_null_text(spark, rows):
    mix = plan_mix(documents(spark, rows, SCHEMA), WEIGHTS)
    assert (
        collect_sorted_rows(mix.report().select("taken")) == [(0,)] * len(rows)
        and mix.documents().isEmpty()
    )
