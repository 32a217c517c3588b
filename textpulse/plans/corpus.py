"""Jobs that prepare and inspect the training corpus and the saved feature model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.labels import Split
from textpulse.functions.text import CLASSIFIER_PATTERNS, TOPIC_PATTERNS
from textpulse.ml import neighbours
from textpulse.ml.features import (
    ALL_TOKENS,
    CONTENT_TOKENS,
    build_text_stages,
    get_word_vectors,
)
from textpulse.ml.serving import load_feature_model_from_tables
from textpulse.ml.stages import RegexCleaner
from textpulse.operators import labelled, words
from textpulse.runtime import new_scratch_path
from textpulse.sources.tables import (
    read_classifier_stop_words,
    read_corpus,
    read_posts,
    read_table,
)

_LENGTH_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)


def regex_cleaner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the training posts in both classifier and topic pattern order, using saved and reloaded stages."""
    output_dir = output_dir or new_scratch_path(spark, "cleaners")
    posts = read_table(spark, data_dir, "train_posts").select(
        "item_id", F.col("sentiment_text").alias("original_text")
    )
    for name, patterns in (
        ("mentions_first", CLASSIFIER_PATTERNS),
        ("entities_first", TOPIC_PATTERNS),
    ):
        RegexCleaner("original_text", name, patterns).write().overwrite().save(
            f"{output_dir}/{name}"
        )
        posts = RegexCleaner.load(f"{output_dir}/{name}").transform(posts)
    return posts


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training post's tokens in order, with and without stop words."""
    pipeline = PipelineModel(
        build_text_stages(read_classifier_stop_words(spark, data_dir))
    )
    return pipeline.transform(read_posts(spark, data_dir, "train_posts")).select(
        "item_id", ALL_TOKENS, CONTENT_TOKENS
    )


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in the training and test texts to find the words eligible for a feature model's vocabulary.

    Returns one row per ``word`` with its occurrence counts (``n_train``, ``n_test``), document frequency
    (``n_texts``) and a ``learnable`` flag, which requires at least five occurrences.
    """
    return words.count_corpus_words(read_corpus(spark, data_dir))


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training texts by label to check class balance and invalid labels before training.

    Returns one row per parsed numeric label. Unparseable labels are grouped under a null ``label``.
    """
    return labelled.count_by_label(read_table(spark, data_dir, "train_posts"))


def train_validation_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Split the labelled posts 80/20 deterministically and assign the training rows to five folds."""
    item_id = F.col("item_id")
    labelled_posts = labelled.filter_labelled_rows(
        read_table(spark, data_dir, "train_posts")
    )
    return labelled_posts.select(
        item_id,
        "label",
        split.name(item_id).alias("split"),
        split.fold(item_id).alias("fold"),
    )


def word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment lexicon of word polarity scores from the labelled posts.

    Returns one row per ``word`` that appears in at least five posts. A ``ratio`` above 1 means the word appears in
    a larger share of positive posts than of negative posts.
    """
    return words.compute_word_polarity(
        labelled.filter_labelled_rows(read_posts(spark, data_dir, "train_posts"))
    )


def approx_sequence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post length percentiles for the training, test and stream data to help choose a sequence length.

    Returns one row per ``source`` and ``per_mille``. ``n_over_500`` counts the texts that exceed the standard
    sequence length of 500 tokens.
    """
    stream_posts = read_posts(spark, data_dir, "stream_posts").select(
        F.lit("stream").alias("source"), "text"
    )
    corpus = read_corpus(spark, data_dir).drop("item_id").unionByName(stream_posts)
    percentiles = words.compute_length_percentiles(corpus, _LENGTH_PER_MILLE, limit=500)
    return percentiles.withColumnsRenamed(
        {"length": "length_estimate", "n_over": "n_over_500"}
    )


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training post's mean word vector and L2-normalized features with the saved feature model."""
    featurized = load_feature_model_from_tables(spark, data_dir).transform(
        read_posts(spark, data_dir, "train_posts")
    )
    return featurized.select("item_id", "n_tokens", "n_known", "embedding", "features")


def nearest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's five nearest neighbours in the saved feature model to inspect its embeddings.

    Returns one row per ``word`` and ``rank``, with the ``neighbour`` and its ``cosine`` similarity.
    """
    return neighbours.find_nearest_words(
        get_word_vectors(load_feature_model_from_tables(spark, data_dir))
    )
