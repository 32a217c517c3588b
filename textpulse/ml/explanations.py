"""Per-word attributions for linear classifier predictions."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.functions.numbers import share
from textpulse.ml.classifiers import DenseClassifier
from textpulse.ml.serving import SentimentModels
from textpulse.ml.word_vectors import VectorSums
from textpulse.operators.words import count_tokens_per_post
from textpulse.runtime import broadcast_or_materialize


def word_contributions(
    posts: DataFrame, models: SentimentModels, name: str
) -> DataFrame:
    """Return ``(post_id, word, n, contribution, margin, prediction)`` for each in-vocabulary word of each post.

    Post IDs must be unique. Features are an L2-normalized sum of word vectors, so a linear margin is the bias plus
    one term per word: its count ``n`` times the dot product of its vector and the weights, divided by the sum's norm.
    """
    classifier, (*text_stages, averager) = (
        models.classifiers[name],
        models.features.stages,
    )
    if not isinstance(classifier, DenseClassifier) or len(classifier.layers) != 1:
        raise ValueError(f"{name!r} is not a linear classifier")

    def get_norm_and_margin(batch: VectorSums) -> list[np.ndarray]:
        return [np.linalg.norm(batch.sums, axis=1), classifier.score(batch.features())]

    tokens = averager.getInputCol()
    schema = StructType.fromDDL("length double, margin double")
    scored = averager.vectors.derive(
        PipelineModel(text_stages).transform(posts), tokens, schema, get_norm_and_margin
    )
    counts = count_tokens_per_post(scored, F.col(tokens), "post_id", "length", "margin")

    terms = F.zip_with(
        "vector",
        F.lit(classifier.layers[0].weights[:, 0]),
        lambda value, weight: value * weight,
    )
    word_coefs = averager.vectors.table.select(
        "word", F.aggregate(terms, F.lit(0.0), lambda a, b: a + b).alias("push")
    )
    return counts.join(broadcast_or_materialize(word_coefs), "word").select(
        "post_id",
        "word",
        "n",
        share(F.col("n") * F.col("push"), F.col("length")).alias("contribution"),
        "margin",
        (F.col("margin") > classifier.cutoff).cast("int").alias("prediction"),
    )
