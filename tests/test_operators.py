"""Check the ranking, sliding window and evaluation operators against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import make_timestamp, collect_sorted_rows
from textpulse.operators import evaluation, ranking, sketches, windows
from textpulse.runtime import create_empty_df, create_small_df

PANES_SCHEMA = "minute bigint, word string, n bigint"


def generate_random_panes(seed: int) -> list[tuple[int, str, int]]:
    """Generate skewed per-minute word counts with many ties, a burst, and a gap longer than the windows under test."""
    rng = random.Random(seed)
    minutes = [*range(-20, 60), *range(130, 170)]
    counts = Counter(
        (rng.choice(minutes), f"w{int(rng.paretovariate(0.6))}") for _ in range(900)
    )
    counts[rng.choice(minutes), "burst"] = 40
    return [(minute, word, n) for (minute, word), n in counts.items()]


def reference_window_counts(panes, end: int, length: int) -> Counter:
    return sum(
        (
            Counter({word: n})
            for minute, word, n in panes
            if end - length < minute <= end
        ),
        Counter(),
    )


@pytest.mark.parametrize("broadcast_limit", [1, 1000])
def test_rank_all_ranks_skewed_group_across_partitions(
    spark, many_partitions, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("textpulse.runtime.MAX_BROADCAST_ROWS", broadcast_limit)
    rows = [
        ("large" if i % 10 else f"small{i % 30}", f"w{i}", i % 3) for i in range(1500)
    ]
    ranked = ranking.rank_all(
        create_small_df(spark, rows, "key string, word string, n int"),
        ranking.count_desc_order(),
        ["key"],
    )
    rank_by_key, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (row[0], -row[2], row[1])):
        rank_by_key[row[0]] += 1
        expected.append((*row, rank_by_key[row[0]]))
    assert ranked.collect() == expected


@pytest.mark.parametrize("depth", [3, ranking.MAX_GROUP_DEPTH + 1])
def test_rank_top_n_returns_top_rows_per_group(spark, depth):
    df = spark.range(2400).withColumn("key", F.col("id") % 2)
    ranked = ranking.rank_top_n(df, [F.asc("id")], depth, ["key"])
    assert collect_sorted_rows(ranked) == [
        (i, i % 2, i // 2 + 1) for i in range(2 * depth)
    ]


def test_spans_are_maximal_and_cover_all_window_counts(spark):
    panes = [*generate_random_panes(0), (0, "steady", 2), (30, "steady", 2)]
    spans = collect_sorted_rows(
        windows.compute_count_spans(create_small_df(spark, panes, PANES_SCHEMA), 30)
    )
    expanded = sorted(
        (end, word, n)
        for word, first, last, n in spans
        for end in range(first, last + 1)
    )
    assert expanded == sorted(
        (end, *pair)
        for end in range(-30, 210)
        for pair in reference_window_counts(panes, end, 30).items()
    )
    assert ("steady", 0, 59, 2) in spans
    assert not any(
        a[0] == b[0] and a[2] + 1 == b[1] and a[3] == b[3] for a, b in pairwise(spans)
    )


@pytest.mark.parametrize(
    ("first", "last", "length", "depth"),
    [
        (-20, 169, 36, 3),
        (7, 150, 41, 10),
        (20, 33, 5, 1),
        (40, 40, 36, 3),
        (40, 42, 36, 3),
    ],
)
def test_pruned_window_rankings_match_brute_force(spark, first, last, length, depth):
    panes = generate_random_panes(length)
    ranked = windows.rank_words_per_window(
        create_small_df(spark, panes, PANES_SCHEMA),
        windows.MinuteRange(first, last),
        depth,
        length,
    )
    expected = []
    for end in range(first, last + 1):
        top_words = sorted(
            reference_window_counts(panes, end, length).items(),
            key=lambda pair: (-pair[1], pair[0]),
        )[:depth]
        expected += [
            (end, word, n, rank) for rank, (word, n) in enumerate(top_words, start=1)
        ]
    assert collect_sorted_rows(ranked) == sorted(expected)


@pytest.mark.parametrize(
    ("arrivals", "published_until", "due"),
    [
        ((5, 9), None, (5, 9)),
        ((50, 50), 50, (50, 50)),
        ((58, 60), 50, (51, 60)),
        ((20, 21), 50, (20, 30)),
    ],
)
def test_get_windows_to_publish(arrivals, published_until, due):
    assert (
        windows.get_windows_to_publish(
            windows.MinuteRange(*arrivals), published_until, length=10
        )
        == due
    )


def test_finds_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    word = (
        F.when(row_id % 1000 < 5, "heavy")
        .when(row_id % 1000 < 8, "light")
        .otherwise(row_id.cast("string"))
    )
    posts = (
        spark.range(200_000)
        .select(F.timestamp_seconds(row_id % 7 * 1000), word)
        .toDF("received_at", "text")
    )
    hourly_sketches = sketches.build_frequent_word_sketches(
        posts, create_empty_df(spark, "word string")
    )
    ((_, word, estimate, total),) = collect_sorted_rows(
        sketches.find_heavy_hitters(hourly_sketches).filter("window_end = 3")
    )
    assert (word, total) == ("heavy", 200_000)
    assert abs(estimate - 1000) <= total / 1000
    assert hourly_sketches.agg(F.max(F.length("sketch.sketch"))).first()[0] < 200_000


def test_metrics_for_known_confusion_matrix(spark):
    predictions = create_small_df(
        spark,
        [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4,
        "label int, prediction int",
    )
    counts = evaluation.compute_confusion_counts(predictions)
    metrics = evaluation.with_metrics(counts).first()
    assert (metrics.accuracy, metrics.f1_negative, metrics.auc) == pytest.approx(
        (0.7, 2 / 3, 17 / 24)
    )
    assert collect_sorted_rows(evaluation.compute_per_label_metrics(counts)) == [
        (0, 3, 2, 1, 3 / 5, 3 / 4, 2 / 3),
        (1, 4, 1, 2, 4 / 5, 4 / 6, 8 / 11),
    ]


def test_roc_auc_counts_all_pairs_and_ties_as_half(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(2), rng.randrange(-20, 20) / 4000) for _ in range(200)]
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    scored = create_small_df(spark, rows, "label int, svc double")
    n_pairs = len(positives) * len(negatives)
    assert evaluation.roc_auc(scored, ["svc"]).first().score_auc == pytest.approx(
        u_statistic / n_pairs
    )
    assert collect_sorted_rows(
        evaluation.roc_auc(scored.filter("label = 1"), ["svc"])
    ) == [("svc", len(positives), 0, None, None)]


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    probabilities = [0.0, 0.07, 0.29, 0.2900001, 0.5, 0.57, 0.995, 1.0]
    scored = create_small_df(
        spark, [(1, value) for value in probabilities], "label int, probability double"
    )
    tp_by_threshold = collect_sorted_rows(
        evaluation.threshold_sweep(scored).select("threshold_pct", "tp")
    )
    assert tp_by_threshold == [
        (percent, sum(value > percent / 100 for value in probabilities))
        for percent in range(1, 100)
    ]
