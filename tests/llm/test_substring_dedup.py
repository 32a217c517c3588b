"""Test deep-shallow suffix sorting and substring deduplication against brute-force references."""

from __future__ import annotations

import bisect
import math
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import sort_rows, get_physical_plan
from textpulse.llm.deep_shallow import compute_suffix_ranks
from textpulse.llm.substring_dedup import remove_duplicate_substrings
from textpulse.runtime import session_setting


def reference_substring_dedup(rows, min_bytes: int) -> list[tuple]:
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for _, sort_key, text in sorted(texts, key=lambda row: row[1], reverse=True):
        first_seen |= {
            text[start : start + min_bytes]: sort_key
            for start in range(len(text) - min_bytes + 1)
        }
    for doc_id, sort_key, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if first_seen[text[start : start + min_bytes]] < sort_key:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(results)


def run_substring_dedup(spark, rows, **settings) -> list[tuple]:
    result = remove_duplicate_substrings(documents(spark, rows), **settings).collect()
    return sort_rows(
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in result
    )


@pytest.mark.parametrize("depth", [8, 13, 16, 17, 50, 64])
@pytest.mark.parametrize(
    "pieces",
    [[b"a", b"b"], [b"\0" * 30, b"\xff", b"\x80" * 9], [b"abcdefghij" * 3, b"k", b"l"]],
)
def test_suffix_rank_equals_number_of_smaller_suffixes(depth, pieces):
    text = b"".join(random.Random(depth).choices(pieces, k=400))
    starts = np.random.default_rng(0).permutation(len(text) - depth + 1)
    buckets = np.arange(len(starts)) * 3 // len(starts) - 1
    keys = [
        (bucket, text[start : start + depth])
        for bucket, start in zip(buckets.tolist(), starts, strict=True)
    ]
    sorted_keys = sorted(keys)
    ranks = compute_suffix_ranks(np.frombuffer(text, np.uint8), starts, depth, buckets)
    assert ranks.tolist() == [bisect.bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(
    "settings",
    [{}, {"bucket_uses": 3, "block_bytes": 9000}, {"min_bytes": 8}, {"min_bytes": 131}],
    ids=str,
)
def test_substring_dedup_matches_brute_force(spark, settings):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 15_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 40),
        "ab" * 20_000,
        "b" + "ab" * 300,
        passage * 3,
    ]
    texts += [
        f"{generate_text(i, i % 9)} {passage[i % 50 :]} {generate_text(-i, 5)}"
        for i in range(300)
    ]
    rows = list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 97):
        assert run_substring_dedup(
            spark, rows, **settings
        ) == reference_substring_dedup(rows, settings.get("min_bytes", 50))


def test_match_boundary_conditions(spark):
    substring = "".join(map(chr, range(48, 98)))
    rows = [
        (1, substring[:25]),
        (2, substring[25:]),
        (3, substring + substring),
        (4, substring[:49] + "!"),
        (5, f"é{substring}è"),
        (6, substring),
    ]
    assert [
        (spans, deduped) for _, _, spans, deduped in run_substring_dedup(spark, rows)
    ][2:] == [
        ([], 2 * substring.encode()),
        ([], f"{substring[:49]}!".encode()),
        ([(2, 52)], "éè".encode()),
        ([(0, 50)], b""),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "")], [(1, generate_text(0)), (2, generate_text(1))]],
    ids=len,
)
def test_handles_input_without_duplicate_substrings(spark, rows):
    assert run_substring_dedup(spark, rows) == reference_substring_dedup(rows, 50)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, generate_text(0)),
        (2, generate_text(0)),
        (2, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(0)),
        *[(None, generate_text(2))] * 2,
    ]
    assert run_substring_dedup(spark, rows) == reference_substring_dedup(rows, 50)


def test_texts_are_shuffled_once(spark, tmp_path):
    documents(spark, [(1, generate_text(0)), (2, generate_text(0))]).write.parquet(
        str(tmp_path / "docs")
    )
    result = remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "docs")))
    result.collect()
    assert get_physical_plan(result).count("ReusedExchange") == 2
