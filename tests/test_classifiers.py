"""Tests for fitting, saving, loading and tuning the four classifiers."""

from __future__ import annotations

import itertools
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import sample_dir
from textpulse.functions.labels import Split
from textpulse.ml.classifiers import DenseClassifier, Forest
from textpulse.ml.features import build_feature_model
from textpulse.ml.layers import MalformedModelError
from textpulse.ml.word_vectors import WordVectors
from textpulse.operators.labelled import filter_labelled_rows
from textpulse.runtime import create_small_df
from textpulse.sources.tables import read_table

N_FEATURES = 13


@pytest.fixture(scope="module")
def features(spark):
    """Build a feature model from the first 12 dimensions of the sample vectors plus a constant zero dimension."""
    vectors = read_table(spark, sample_dir("sf0.01"), "saved_word_vectors")
    reduced_vector = F.array_append(
        F.slice("vector", 1, N_FEATURES - 1), F.lit(0).cast("float")
    )
    return build_feature_model(
        WordVectors(vectors.withColumn("vector", reduced_vector))
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda units: units.filter("model != 'perceptron'"),
        lambda units: units.filter("layer_no != 2"),
        lambda units: units.filter("layer_no != 3"),
        lambda units: units.filter("unit_no != 63"),
        lambda units: units.union(units.filter("unit_no = 5")),
        lambda units: units.withColumn("weights", F.slice("weights", 1, 127)),
        lambda units: units.withColumn(
            "bias", F.when(F.col("unit_no") != 9, F.col("bias"))
        ),
    ],
)
def test_rejects_malformed_network(spark, data_dir, damage):
    with pytest.raises(MalformedModelError):
        DenseClassifier.from_table(
            damage(read_table(spark, data_dir, "saved_layers")), "perceptron", 128
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda nodes: nodes.limit(0),
        lambda nodes: nodes.filter("tree_no != 99"),
        lambda nodes: nodes.filter("tree_no != 4 or node_no != 3"),
        lambda nodes: nodes.union(nodes.filter("tree_no = 4 and left_no = -1")),
        lambda nodes: nodes.withColumn("right_no", F.col("left_no")),
        lambda nodes: nodes.withColumn("feature_no", F.col("feature_no") * 2),
        lambda nodes: nodes.withColumns(
            {"n_negative": F.lit(0), "n_positive": F.lit(0)}
        ),
    ],
)
def test_rejects_malformed_forest(spark, data_dir, damage):
    with pytest.raises(MalformedModelError):
        Forest.from_table(
            damage(read_table(spark, data_dir, "saved_tree_nodes")), 128, n_trees=100
        )
