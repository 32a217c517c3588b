"""Totals maintained incrementally from signed deltas must match a full recomputation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import sort_rows, collect_sorted_rows
from textpulse.llm.texts import word_count
from textpulse.llm.token_counts import (
    TokenRollup,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)

TOKENIZERS = {
    "words": word_count,
    "characters": lambda text: F.length(text).cast("long"),
}


def make_token_counts(spark, rows):
    return count_tokens(
        documents(spark, rows, "doc_id long, text string, source string, lang string"),
        TOKENIZERS,
    )


def reference_totals(rows) -> list[tuple]:
    groups = {}
    for _, text, source, lang in rows:
        encoded = (text or "").encode()
        for version, n_tokens in (
            ("words", len(encoded.split())),
            ("characters", len(text or "")),
        ):
            groups.setdefault((source, lang, version), []).append(
                (1, n_tokens, len(encoded))
            )
    return sort_rows(
        (*key, *map(sum, zip(*counts, strict=True))) for key, counts in groups.items()
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]

    def generate_rows(count: int) -> list[tuple]:
        return [
            tuple(
                map(rng.choice, ([1, 2, None], texts, ["web", "", None], ["en", None]))
            )
            for _ in range(count)
        ]

    rollup = TokenRollup(spark, str(tmp_path / "totals [1]"))
    corpus = generate_rows(40) * 2
    history = {}
    assert collect_sorted_rows(rollup.totals()) == []
    assert rollup.commit("load", build_insert_deltas(make_token_counts(spark, corpus)))
    for batch_id in (7, 3, "2024-03-10.b"):
        deleted = corpus[:15]
        before = corpus[15:25]
        after = generate_rows(10)
        inserted = generate_rows(5)
        deltas = build_delete_deltas(make_token_counts(spark, deleted)).union(
            build_update_deltas(
                make_token_counts(spark, before), make_token_counts(spark, after)
            )
        )
        deltas = deltas.union(build_insert_deltas(make_token_counts(spark, inserted)))
        assert [rollup.commit(batch_id, deltas) for _ in range(2)] == [True, False]
        history[str(batch_id)] = corpus = corpus[25:] + after + inserted
    assert not TokenRollup(spark, rollup.path).commit("load", deltas)
    assert rollup.batches() == ["load", *history]
    assert collect_sorted_rows(rollup.totals()) == reference_totals(corpus)
    assert collect_sorted_rows(rollup.totals(as_of="7")) == reference_totals(
        history["7"]
    )

    rollup.commit("purge", build_delete_deltas(make_token_counts(spark, corpus)))
    assert collect_sorted_rows(rollup.totals()) == []


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = [(1, "a b", "web", "en")]
    assert rollup.commit("nothing", build_insert_deltas(make_token_counts(spark, [])))
    with pytest.raises(Exception, match="never inserted"):
        rollup.commit("next", build_delete_deltas(make_token_counts(spark, rows)))
    assert rollup.batches() == ["nothing"]
    assert rollup.commit("next", build_insert_deltas(make_token_counts(spark, rows)))
    assert collect_sorted_rows(rollup.totals()) == reference_totals(rows)


def test_concurrent_commits_of_same_batch_are_counted_once(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    rows = [(1, "a b", "web", "en")]
    deltas = build_insert_deltas(make_token_counts(spark, rows))
    with monkeypatch.context() as patch:
        patch.setattr(TokenRollup, "_commits", lambda _: [])
        assert rollup.commit(0, deltas) and rollup.commit(0, deltas)
    assert rollup.commit(1, deltas)
    assert rollup.batches() == ["0", "1"]
    assert collect_sorted_rows(rollup.totals(as_of=0)) == reference_totals(rows)
    assert collect_sorted_rows(rollup.totals()) == reference_totals(rows * 2)


def test_stream_is_counted_exactly_once_per_checkpoint_despite_crash(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    rows = [(1, "a b", "web", "en"), (2, None, None, None)]
    deltas = build_insert_deltas(make_token_counts(spark, rows))
    original_commit = TokenRollup.commit
    deltas.write.parquet(str(tmp_path / "feed"))

    def run_stream(checkpoint: str) -> None:
        stream_df = spark.readStream.schema(deltas.schema).parquet(
            str(tmp_path / "feed")
        )
        rollup.follow(stream_df, str(tmp_path / checkpoint)).trigger(
            availableNow=True
        ).start().awaitTermination()

    def commit_and_crash(*args) -> None:
        original_commit(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(TokenRollup, "commit", commit_and_crash)
        run_stream("first")
    run_stream("first")
    assert collect_sorted_rows(rollup.totals()) == reference_totals(rows)
    run_stream("second")
    assert collect_sorted_rows(rollup.totals()) == reference_totals(rows * 2)


def test_rejects_path_traversal_in_batch_id(spark, tmp_path):
    with pytest.raises(ValueError, match="batch id"):
        TokenRollup(spark, str(tmp_path)).commit(
            "../elsewhere", build_insert_deltas(make_token_counts(spark, []))
        )
