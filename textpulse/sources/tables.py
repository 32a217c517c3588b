"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.operators.words import build_corpus
from textpulse.runtime import collect_bounded, spread

SCHEMAS = {
    "stream_posts": "post_id bigint, author_id bigint, posted_at timestamp, received_at timestamp, text string",
    "train_posts": "item_id bigint, sentiment string, sentiment_text string",
    "test_posts": "item_id bigint, sentiment_text string",
    "labelled_lines": "line_id bigint, file_name string, line_no bigint, raw binary",
    "prediction_log": (
        "post_id bigint, model string, batch_no bigint, logged_time string, original_text string, prediction int"
    ),
    "hand_labels": "label_id bigint, post_id bigint, labelled_at timestamp, label int, text string",
    "stop_words": "word string, for_topics boolean",
    "vector_lines": "line_no bigint, line string",
    "saved_word_vectors": "word string, vector array<float>",
    "saved_layers": "model string, layer_no int, unit_no int, bias double, weights array<double>",
    "saved_tree_nodes": (
        "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, "
        "n_negative bigint, n_positive bigint"
    ),
}

MAX_STOP_WORDS = 100_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_posts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a posts table, repartition it for text processing if needed, and name its text column ``text``."""
    return spread(read_table(spark, data_dir, table_name)).withColumnRenamed(
        "sentiment_text", "text"
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the texts of ``train_posts`` and ``test_posts`` as a single corpus."""
    return build_corpus(
        read_posts(spark, data_dir, "train_posts"),
        read_posts(spark, data_dir, "test_posts"),
    )


def read_topic_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words excluded from topics, as a single ``word`` column."""
    return read_table(spark, data_dir, "stop_words").filter("for_topics").select("word")


def read_classifier_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted list of stop words that is saved with a feature model."""
    stop_words = read_table(spark, data_dir, "stop_words").select("word")
    return sorted(
        collect_bounded(stop_words, MAX_STOP_WORDS, "the stop list")["word"].to_pylist()
    )
