"""Test that chunked encoding matches tiktoken on the full text and that decoding restores the original bytes."""

from __future__ import annotations

import base64
import random
from dataclasses import replace

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_dir
from tests.support import collect_sorted_rows
from textpulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from textpulse.llm.jobs import load_default_tokenizer


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return load_default_tokenizer(tokenizer_dir())


@pytest.fixture(scope="module")
def whole(tokenizer) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("chunk_chars", [1, 5, ByteBpe.chunk_chars])
def test_chunked_encoding_matches_tiktoken(spark, tokenizer, whole, chunk_chars):
    rng = random.Random(0)
    fragments = [*" \n\t\r  \x1c\x85'.7é字🙂", "  ", "'s", "'ll", "the", "re"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    chunked = replace(tokenizer, chunk_chars=chunk_chars)
    df = documents(spark, enumerate(texts)).withColumn("ids", chunked.encode("text"))
    df = df.select(
        "doc_id",
        "ids",
        chunked.count("text").alias("n"),
        chunked.decode("ids").alias("decoded"),
    )
    expected_ids = [whole.encode_ordinary(text or "") for text in texts]
    assert collect_sorted_rows(df) == [
        (i, expected_ids[i], len(expected_ids[i]), (text or "").encode())
        for i, text in enumerate(texts)
    ]


def test_round_trip_handles_texts_without_safe_chunk_boundaries(
    spark, tokenizer, whole
):
    texts = [
        "short",
        "short",
        None,
        " " * 1_100_000 + "x",
        "ab" * 50_000,
        "字。" * 50_000,
    ]
    df = documents(spark, enumerate(texts)).select(
        "doc_id", tokenizer.round_trip("text").alias("trip")
    )
    _, ids, decoded = zip(
        *collect_sorted_rows(df.select("doc_id", "trip.*")), strict=True
    )
    assert list(decoded) == [(text or "").encode() for text in texts]
    assert [
        np.frombuffer(ids[i], "<u4").tolist() for i in (4, 5)
    ] == whole.encode_ordinary_batch(texts[4:])


def test_decode_returns_raw_bytes_or_null(spark, tokenizer, whole):
    token_ids = [
        [whole.encode_single_token(b"\xc3")],
        [],
        None,
        [1, None],
        [10**6],
        [-1],
    ]
    decoded_df = documents(
        spark, enumerate(token_ids), "doc_id long, ids array<int>"
    ).select("doc_id", tokenizer.decode("ids"))
    assert [value for _, value in collect_sorted_rows(decoded_df)] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_replaces_invalid_utf8_and_handles_empty_input(spark, tokenizer):
    # The invalid byte is synthetic test data.
    decoded_df = spark.range(1).select(
        tokenizer.round_trip(F.lit(b"a\xffb").cast("string"))["decoded"]
    )
    assert collect_sorted_rows(decoded_df) == [("a�b".encode(),)]
    assert (
        collect_sorted_rows(documents(spark, []).select(tokenizer.encode("text"))) == []
    )
