"""Tests that feed scoring keeps the workload per task small. All posts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support import make_timestamp, get_physical_plan, collect_sorted_rows
from textpulse.ml.classifiers import DenseClassifier
from textpulse.ml.explanations import word_contributions
from textpulse.ml.features import build_feature_model
from textpulse.ml.layers import Layer
from textpulse.ml.serving import SentimentModels
from textpulse.ml.word_vectors import WordVectors
from textpulse.runtime import create_small_df
from textpulse.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def models(spark) -> SentimentModels:
    vectors = WordVectors(
        create_small_df(
            spark, [("good", [1, 0]), ("bad", [0, 1])], SCHEMAS["saved_word_vectors"]
        )
    )
    classifier = DenseClassifier([Layer(np.array([[5.0], [-5.0]]), np.zeros(1))])
    return SentimentModels(build_feature_model(vectors), {"logistic": classifier})


def test_counts_words_per_post_without_aggregation(spark, models):
    long_text = " ".join(f"good other{i}" for i in range(50_000))
    texts = [
        "good bad good unknown bad good bad good",
        "bad",
        "unknown",
        "",
        None,
        long_text,
    ]
    posts = create_small_df(spark, enumerate(texts), "post_id long, text string")
    contributions = word_contributions(posts, models, "logistic")
    assert collect_sorted_rows(contributions) == [
        (0, "bad", 3, -3, pytest.approx(1), 1),
        (0, "good", 4, 4, pytest.approx(1), 1),
        (1, "bad", 1, -5, -5, 0),
        (5, "good", 50_000, 5, 5, 1),
    ]
    assert "Aggregate" not in get_physical_plan(
        contributions
    ) and "hashpartitioning" not in get_physical_plan(contributions)
