"""Check every deterministic batch job against its reference SQL query."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    text_of,
)
from textpulse.plans import (
    cnn,
    cnn_sql,
    corpus,
    corpus_sql,
    ingest,
    ingest_sql,
    logs,
    logs_sql,
    scoring,
    scoring_sql,
    topics,
    topics_sql,
)
from textpulse.runtime import session_setting

SQL_BY_JOB = {
    topics.top_topics: topics_sql.TOP_TOPICS,
    topics.topic_word_counts: topics_sql.TOPIC_WORD_COUNTS,
    topics.hourly_top_topics: topics_sql.HOURLY_TOP_TOPICS,
    topics.sliding_word_counts: topics_sql.SLIDING_WORD_COUNTS,
    topics.top_ten_spells: topics_sql.TOP_TEN_SPELLS,
    topics.rising_topics: topics_sql.RISING_TOPICS,
    topics.stop_word_candidates: topics_sql.STOP_WORD_CANDIDATES,
    topics.topic_companions: topics_sql.TOPIC_COMPANIONS,
    ingest.labelled_csv_ingest: ingest_sql.LABELLED_CSV_INGEST,
    ingest.training_csv_round_trip: ingest_sql.TRAINING_CSV_ROUND_TRIP,
    ingest.word_vector_file_load: ingest_sql.WORD_VECTOR_FILE_LOAD,
    corpus.regex_cleaner: corpus_sql.REGEX_CLEANER,
    corpus.tokenize_posts: corpus_sql.TOKENIZE_POSTS,
    corpus.corpus_word_counts: corpus_sql.CORPUS_WORD_COUNTS,
    corpus.label_census: corpus_sql.LABEL_CENSUS,
    corpus.train_validation_split: corpus_sql.TRAIN_VALIDATION_SPLIT,
    corpus.word_polarity: corpus_sql.WORD_POLARITY,
    corpus.approx_sequence_lengths: corpus_sql.SEQUENCE_LENGTH_PERCENTILES,
    corpus.post_features: corpus_sql.POST_FEATURES,
    scoring.score_linear_models: scoring_sql.SCORE_LINEAR_MODELS,
    scoring.score_perceptron: scoring_sql.SCORE_PERCEPTRON,
    scoring.score_random_forest: scoring_sql.SCORE_RANDOM_FOREST,
    scoring.score_roc_auc: scoring_sql.SCORE_ROC_AUC,
    scoring.threshold_sweep: scoring_sql.THRESHOLD_SWEEP,
    scoring.topic_sentiment: scoring_sql.TOPIC_SENTIMENT,
    scoring.mention_sentiment: scoring_sql.MENTION_SENTIMENT,
    scoring.author_sentiment: scoring_sql.AUTHOR_SENTIMENT,
    scoring.explain_predictions: scoring_sql.EXPLAIN_PREDICTIONS,
    logs.logged_model_ranking: logs_sql.LOGGED_MODEL_RANKING,
    logs.logged_label_metrics: logs_sql.LOGGED_LABEL_METRICS,
    logs.error_words: logs_sql.ERROR_WORDS,
    logs.model_agreement: logs_sql.MODEL_AGREEMENT,
    logs.model_difference_test: logs_sql.MODEL_DIFFERENCE_TEST,
    logs.majority_vote: logs_sql.MAJORITY_VOTE,
    logs.prediction_log_audit: logs_sql.PREDICTION_LOG_AUDIT,
    logs.review_sample: logs_sql.REVIEW_SAMPLE,
    logs.rescore_log_upsert: logs_sql.RESCORE_LOG_UPSERT,
    cnn.sequence_vocabulary: cnn_sql.SEQUENCE_VOCABULARY,
    cnn.vocabulary_vectors: cnn_sql.VOCABULARY_VECTORS,
    cnn.sequence_dataset: cnn_sql.SEQUENCE_DATASET,
    cnn.embed_sequences: cnn_sql.EMBED_SEQUENCES,
    cnn.score_text_cnn: cnn_sql.SCORE_TEXT_CNN,
    cnn.saved_model_ranking: cnn_sql.SAVED_MODEL_RANKING,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_job_matches_sql(spark, data_dir, many_partitions, job):
    result = job(spark, data_dir)
    assert not any(
        node in get_physical_plan(result)
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)


@parametrize_jobs
def test_job_handles_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), SQL_BY_JOB[job], empty_dir)


@pytest.mark.parametrize(
    "job", [topics.top_ten_spells, topics.rising_topics, topics.stop_word_candidates]
)
def test_job_matches_sql_without_broadcast_joins(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr("textpulse.runtime.MAX_BROADCAST_ROWS", 1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = job(spark, data_dir)
        assert "Broadcast" not in get_physical_plan(result)
        assert_matches_sql(result, SQL_BY_JOB[job], data_dir)


def test_nearest_words_match_sql(spark, data_dir):
    assert_matches_sql(
        corpus.nearest_words(spark, data_dir), corpus_sql.NEAREST_WORDS, data_dir
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    approx_rows = (
        topics.approx_window_distincts(spark, data_dir)
        .toArrow()
        .sort_by("window_end")
        .to_pylist()
    )
    exact_rows = (
        run_sql(topics_sql.EXACT_WINDOW_DISTINCTS, data_dir)
        .sort_by("window_end")
        .to_pylist()
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row["window_end"].replace(tzinfo=None) == exact_row["window_end"]
        assert approx_row["n_rows"] == exact_row["n_rows"]
        for name in ("posts", "authors", "words"):
            exact_count = exact_row[f"n_{name}"]
            assert approx_row[f"{name}_estimate"] == pytest.approx(
                exact_count, rel=0.05, abs=3 if exact_count else 0
            )


def test_top_topics_prunes_columns_and_avoids_python_udfs(spark, data_dir):
    plan = get_physical_plan(topics.top_topics(spark, data_dir))
    assert "ReadSchema: struct<text:string>" in plan
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert "Python" not in plan


def test_sliding_counts_do_not_expand_rows_per_window(spark, data_dir):
    assert "Expand" not in get_physical_plan(
        topics.sliding_word_counts(spark, data_dir)
    )


def test_rankings_apply_group_limit_before_shuffle(spark, data_dir):
    assert "10, Partial" in get_physical_plan(topics.hourly_top_topics(spark, data_dir))


@pytest.mark.parametrize(
    "job",
    [scoring.score_linear_models, scoring.topic_sentiment, scoring.mention_sentiment],
)
def test_posts_are_featurized_once(spark, data_dir, job):
    assert get_physical_plan(job(spark, data_dir)).count("from_tokens(") == 1


@pytest.mark.parametrize(
    "job", [scoring.score_perceptron, scoring.score_random_forest, cnn.score_text_cnn]
)
def test_scores_are_independent_of_arrow_batch_size(spark, data_dir, job):
    large_batch_scores = collect_sorted_rows(job(spark, data_dir))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert collect_sorted_rows(job(spark, data_dir)) == large_batch_scores


def test_all_topics_are_written_in_rank_order(
    spark, data_dir, many_partitions, tmp_path
):
    ranked = (
        topics.topic_word_counts(spark, data_dir, str(tmp_path)).sort("rank").collect()
    )
    assert text_of(tmp_path / "ranked_topics").splitlines() == [
        f"({row.n},{row.word})" for row in ranked
    ]


def test_rescore_upsert_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        result = logs.rescore_log_upsert(spark, data_dir, str(tmp_path))
        assert_matches_sql(result, logs_sql.RESCORE_LOG_UPSERT, data_dir)
