"""Tests for reading and writing the files that jobs exchange."""

from __future__ import annotations

import csv
import io
import random

import pytest

from tests.odd_rows import TEXTS
from tests.support import make_timestamp, collect_sorted_rows, text_of
from textpulse.runtime import create_small_df
from textpulse.sources import snapshots


def generate_csv_edge_cases(count: int) -> list[str | None]:
    """Return ``TEXTS`` plus random strings built from characters that need special handling in CSV."""
    rng = random.Random(count)
    alphabet = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        " ",
        "\x85",
        "\x00",
        "﻿",
    ]
    return [
        *TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)),
    ]


def test_snapshots_are_in_rank_order_and_merge_into_one_csv(
    spark, tmp_path, many_partitions
):
    word_counts = sorted(
        ((f"{i:03}", i % 12) for i in range(300)), key=lambda pair: (-pair[1], pair[0])
    )
    snapshots_dir = str(tmp_path / "topics")
    initial_rows = [(make_timestamp(1), "stale", 1), (make_timestamp(2), "null", 5)]
    for rows in (
        initial_rows,
        [(make_timestamp(1), *pair) for pair in word_counts[::-1]],
    ):
        snapshots.write_snapshots(
            create_small_df(spark, rows, snapshots.SNAPSHOT_SCHEMA), snapshots_dir
        )
    first_snapshot = (
        tmp_path
        / "topics"
        / snapshots.snapshot_name(int(make_timestamp(1).timestamp()) // 60)
    )
    assert len(list(first_snapshot.glob("part-*"))) > 1
    assert text_of(first_snapshot).splitlines() == [
        f"({n},{word})" for word, n in word_counts
    ]
    for _ in range(2):
        merged = snapshots.consolidate_snapshots(spark, snapshots_dir, str(tmp_path))
    expected = [
        (make_timestamp(1), word, n, rank)
        for rank, (word, n) in enumerate(word_counts, start=1)
    ]
    assert collect_sorted_rows(merged) == sorted(
        [*expected, (make_timestamp(2), "null", 5, 1)]
    )
