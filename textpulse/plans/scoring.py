"""Jobs that apply the saved classifiers to tables of posts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.numbers import sigmoid
from textpulse.ml.classifiers import LOGISTIC, PERCEPTRON, RANDOM_FOREST, SVC
from textpulse.ml.explanations import word_contributions
from textpulse.ml.serving import load_feature_model_from_tables, load_models_from_tables
from textpulse.ml.themes import group_into_themes
from textpulse.operators import evaluation, sentiment
from textpulse.operators.labelled import filter_labelled_rows
from textpulse.operators.ranking import count_desc_order, rank_top_n
from textpulse.operators.topics import DEFAULT_TOP_N, topic_counts
from textpulse.operators.verdicts import truths
from textpulse.runtime import materialize, new_scratch_path
from textpulse.sources.csv_files import write_report
from textpulse.sources.tables import read_posts, read_table, read_topic_stop_words

_LINEAR_MODELS = [LOGISTIC, SVC]

# About 120 MB per task with 128 features.
_FEATURIZED_POSTS_PER_TASK = 100_000


def score_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled posts with the saved logistic regression and linear support vector classifier.

    Returns one row per post and ``model``. A post is positive if its ``margin`` exceeds 0; only the logistic model
    has a ``probability``.
    """
    scored = load_models_from_tables(spark, data_dir, _LINEAR_MODELS).score(
        read_posts(spark, data_dir, "test_posts")
    )
    margin = F.col("margin")
    return scored.unpivot("item_id", _LINEAR_MODELS, "model", "margin").withColumns(
        {
            "probability": F.when(F.col("model") == LOGISTIC, sigmoid(margin)),
            "prediction": (margin > 0).cast("int"),
        }
    )


def score_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled posts with the saved multilayer perceptron."""
    models = load_models_from_tables(spark, data_dir, [PERCEPTRON])
    return models.score(read_posts(spark, data_dir, "test_posts")).select(
        "item_id",
        sigmoid(F.col(PERCEPTRON)).alias("probability"),
        models.decide(PERCEPTRON).alias("prediction"),
    )


def score_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled posts with the saved random forest, averaging the class 1 probability across trees."""
    models = load_models_from_tables(spark, data_dir, [RANDOM_FOREST])
    return models.score(read_posts(spark, data_dir, "test_posts")).select(
        "item_id",
        F.col(RANDOM_FOREST).alias("probability"),
        models.decide(RANDOM_FOREST).alias("prediction"),
    )


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the saved linear classifiers on the labelled posts.

    ``score_auc`` is computed from the margins and is threshold-independent; ``hard_auc`` is computed from the 0/1
    predictions.
    """
    labelled_posts = filter_labelled_rows(read_posts(spark, data_dir, "train_posts"))
    scored = load_models_from_tables(spark, data_dir, _LINEAR_MODELS).score(
        labelled_posts
    )
    return evaluation.roc_auc(scored, _LINEAR_MODELS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved logistic model's precision, recall and accuracy on hand-labelled posts per decision threshold.

    Returns one row per ``threshold_pct`` from 1 to 99. A post is positive if its probability exceeds the threshold.
    """
    scored = load_models_from_tables(spark, data_dir, [LOGISTIC]).score(
        truths(read_table(spark, data_dir, "hand_labels"))
    )
    return evaluation.threshold_sweep(
        scored.select("label", sigmoid(F.col(LOGISTIC)).alias("probability"))
    )


def _score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    models = load_models_from_tables(spark, data_dir, [LOGISTIC])
    return models.predict(
        read_posts(spark, data_dir, "stream_posts")
    ).withColumnRenamed(LOGISTIC, "prediction")


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved logistic model's share of positive predictions for each topic word in at least five posts."""
    return sentiment.by_topic(
        _score_feed(spark, data_dir), read_topic_stop_words(spark, data_dir)
    )


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts, distinct authors and positive posts that mention each account.

    Mentions are excluded from topic counts and reported here instead. A post counts once per ``handle``.
    """
    return sentiment.by_mention(_score_feed(spark, data_dir))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume, sentiment and sentiment changes per author to show which accounts dominate the feed.

    Posts are deduplicated, keeping the earliest delivery. ``n_changes`` counts the posts whose sentiment differs
    from that of the author's previous post.
    """
    return sentiment.by_author(_score_feed(spark, data_dir))


def _read_deduplicated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_posts = read_table(spark, data_dir, "stream_posts").select(
        "post_id", "received_at", "text"
    )
    return sentiment.first_deliveries(raw_posts).drop("received_at")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the saved logistic model's predictions on the feed as per-word contributions to the margin.

    Returns one row per post (earliest delivery) and in-vocabulary ``word``. A post's ``margin`` is the model's bias
    plus the sum of ``contribution`` over its words.
    """
    models = load_models_from_tables(spark, data_dir, [LOGISTIC])
    return word_contributions(
        _read_deduplicated_posts(spark, data_dir), models, LOGISTIC
    )


def discover_themes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find topics broader than one word by clustering the feed's posts into ten themes using the saved feature model.

    Returns one row per post, with its ``theme`` and squared ``distance`` to the centroid; both are null for a post
    without features. Also writes a ``themes`` report with each theme's size and ten most frequent topic words.
    """
    posts = _read_deduplicated_posts(spark, data_dir)
    n_tasks = math.ceil(
        read_table(spark, data_dir, "stream_posts").count() / _FEATURIZED_POSTS_PER_TASK
    )
    if n_tasks > (parallelism := spark.sparkContext.defaultParallelism):
        # By default Spark sizes these partitions by the input text, which is a tenth the size of the feature vectors.
        posts = posts.repartition(
            parallelism * math.ceil(n_tasks / parallelism), F.xxhash64("post_id")
        )
    featurized = load_feature_model_from_tables(spark, data_dir).transform(posts)
    clustered = materialize(
        group_into_themes(featurized.select("post_id", "text", "features"))
    )
    assigned_posts = clustered.dropna(subset="theme")
    word_counts = topic_counts(
        assigned_posts, read_topic_stop_words(spark, data_dir), theme=F.col("theme")
    )
    top_words = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"], " "
    )
    top_words = (
        rank_top_n(word_counts, count_desc_order(), DEFAULT_TOP_N, within=["theme"])
        .groupBy("theme")
        .agg(top_words.alias("words"))
    )
    theme_sizes = assigned_posts.groupBy("theme").agg(F.count("*").alias("n_posts"))
    write_report(
        theme_sizes.join(top_words, "theme", "left"),
        output_dir or new_scratch_path(spark, "themes"),
        "themes",
    )
    return clustered.drop("text")
