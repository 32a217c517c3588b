"""Tests for the text, label, time and sequence column expressions."""

from __future__ import annotations

import hashlib
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import make_timestamp, collect_sorted_rows
from textpulse.functions import clock, labels, numbers, text
from textpulse.operators.topics import default_stop_words
from textpulse.runtime import create_small_df
from textpulse.sources.tables import read_topic_stop_words


def apply(spark, column_fn, values, data_type="string") -> list:
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("post", "for_classifiers", "for_topics"),
    [
        ("I'm sure u don't", "i m sure u don t", "i m sure u don t"),
        ("@ab&amp;cd ef", "cd ef", "ef"),
        ("&@ab;cd", "cd", "cd"),
        (
            "rock&amp;roll &; &ltgt; &nbsp; &#39;",
            "rockroll nbsp 39",
            "rockroll nbsp 39",
        ),
        ("&amp;lt;3", "lt 3", "lt 3"),
        # Synthetic email address.
        ("mail bob@example.com", "mail bob com", "mail bob com"),
        (
            "café naïve snake_case 42",
            "caf na ve snake_case 42",
            "caf na ve snake_case 42",
        ),
        (
            "#Spark http://t.example/x",
            "spark http t example x",
            "spark http t example x",
        ),
        ("İstanbul oKay", "i stanbul okay", "stanbul o ay"),
        ("@only", "", ""),
        (None, "", ""),
    ],
)
def test_classifier_and_topic_tokenization(spark, post, for_classifiers, for_topics):
    assert apply(spark, text.classifier_tokens, [post]) == [for_classifiers.split()]
    assert apply(spark, text.topic_tokens, [post]) == [for_topics.split()]


def test_topic_tokens_exclude_non_ascii_characters(spark):
    non_ascii_text = " ".join(
        chr(code) for code in range(0x80, 0x20000) if not 0xD800 <= code <= 0xDFFF
    )
    assert apply(spark, text.topic_tokens, [non_ascii_text]) == [[]]


def test_token_pattern_is_configurable(spark):
    tokens = apply(spark, lambda post: text.tokenize(post, r"\p{L}{2,}"), ["A Café 42"])
    assert tokens == [["café"]]


def test_handles_are_deduplicated_case_insensitively(spark):
    assert apply(spark, text.mentioned_handles, ["@Al@al x@b_1 @", None]) == [
        ["al", "b_1"],
        [],
    ]


def test_default_stop_words_match_stop_words_table(spark, data_dir):
    assert collect_sorted_rows(default_stop_words(spark)) == collect_sorted_rows(
        read_topic_stop_words(spark, data_dir)
    )


def test_finite_number_parses_only_finite_decimals(spark):
    assert apply(spark, numbers.finite_number, [" 1 ", "1.0", "-.5", "2e1"]) == [
        1.0,
        1.0,
        -0.5,
        20.0,
    ]
    assert str(apply(spark, numbers.finite_number, ["-0"])) == "[0.0]"
    invalid_values = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p0",
        "1\n",
        "\t1",
        "yes",
    ]
    assert apply(spark, numbers.finite_number, invalid_values) == [None] * len(
        invalid_values
    )


def test_binary_label_accepts_only_zero_and_one(spark):
    assert apply(
        spark, labels.binary_label, ["-0", " 1.0", "0.5", "2", "1e30", None]
    ) == [0, 1, None, None, None, None]


def test_split_assigns_folds_by_hash_of_seed_and_id(spark):
    split = labels.Split(train_fraction=0.57, seed=7, folds=3)
    ids = range(-5, 300)
    buckets = [
        int(hashlib.md5(f"7:{row_id}".encode()).hexdigest()[:8], 16) % 10_000
        for row_id in ids
    ]
    assert apply(spark, split.fold, ids, "bigint") == [
        bucket % 3 if bucket < 5700 else None for bucket in buckets
    ]


@pytest.mark.parametrize("settings", [{"train_fraction": 1.5}, {"folds": 1}])
def test_split_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        labels.Split(**settings)


def test_timestamps_use_utc_across_dst_changes_and_before_epoch(spark):
    timestamps = [
        make_timestamp(2, 30),
        make_timestamp(5, 29, 59.9),
        make_timestamp(5, 30),
        datetime(2024, 11, 3, 4, 45, tzinfo=UTC),
    ]
    timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC))
    assert apply(spark, clock.log_time, timestamps, "timestamp") == [
        f"{ts:%m-%d %H:%M}" for ts in timestamps
    ]
    assert apply(spark, clock.minute_end, timestamps, "timestamp") == [
        ts.timestamp() // 60 + 1 for ts in timestamps
    ]
    assert apply(spark, clock.hour_start, timestamps, "timestamp") == [
        ts.timestamp() // 3600 for ts in timestamps
    ]


def test_sign_test_matches_exact_binomial_p_values(spark):
    sign_counts = [
        (0, 0),
        (0, 1),
        (3, 3),
        (0, 5),
        (6, 0),
        (40, 61),
        (0, 990),
        (0, 1000),
        (3000, 2800),
        (5, 5000),
    ]
    expected = [
        min(
            1, 2 * sum(math.comb(a + b, k) for k in range(min(a, b) + 1)) / 2 ** (a + b)
        )
        for a, b in sign_counts
    ]
    actual = (
        create_small_df(spark, sign_counts, "a long, b long")
        .select(numbers.sign_test(F.col("a"), F.col("b")))
        .collect()
    )
    assert [p_value for (p_value,) in actual] == pytest.approx(
        [p * (p >= 1e-300) for p in expected], rel=1e-9, abs=0
    )
