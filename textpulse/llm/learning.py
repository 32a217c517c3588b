"""Shared utilities for document classifiers: bounded training samples, the optimizer, scoring and persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm.frames import materialize
from textpulse.llm.texts import map_texts, null_to_empty
from textpulse.runtime import create_small_df

Arrays = dict[str, np.ndarray]

_ARRAYS_SCHEMA = "name string, dtype string, shape array<long>, data binary"


class TrainingSample(NamedTuple):
    """Full texts and their labels. ``weights`` have a mean of 1 and restore the original class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    def log_odds(self) -> float:
        """Return the smoothed log odds of label 1, or 0 for an empty sample."""
        return float(
            np.log(
                (self.weights @ self.labels + 0.5)
                / (self.weights @ (1 - self.labels) + 0.5)
            )
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> TrainingSample:
    """Return a stratified sample of at most ``max_rows`` texts and ``max_bytes`` bytes, half of each limit per class.

    Sampling is hash-based, so it is independent of partitioning. Labels other than 0 and 1 and rows with a null id are
    ignored. Texts are deduplicated per label, null texts are treated as empty, and any text larger than a tenth of
    ``max_bytes`` is excluded.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.make_valid_utf8(null_to_empty(text_col)).alias("text"),
    )
    texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    valid_labels = labels.filter(F.col(label_col).cast("double").isin(0, 1))
    valid_labels = valid_labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sizes = texts.select("id", "draw", F.octet_length("text").alias("size")).join(
        valid_labels, "id"
    )
    sizes = materialize(
        sizes.groupBy("label", "draw", "size").agg(F.min("id").alias("id")),
        "labelled-sizes",
    )
    class_counts = dict(sizes.groupBy("label").count().collect())

    eligible_df = sizes.filter(F.col("size") <= max_bytes // 10)
    negatives, positives = (
        eligible_df.filter(F.col("label") == label).orderBy("draw").limit(max_rows // 2)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    sampled_df = (
        negatives.union(positives)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes // 2)
    )
    rows = (
        texts.join(F.broadcast(sampled_df), ["id", "draw"])
        .select("draw", "label", "text")
        .distinct()
        .toArrow()
    )
    rows = rows.sort_by([("draw", "ascending"), ("label", "ascending")])

    classes = rows["label"].to_numpy().astype(np.int64)
    weights = (
        np.array([class_counts.get(label, 0) for label in (0, 1)])[classes]
        / np.bincount(classes)[classes]
    )
    return TrainingSample(
        rows["text"].combine_chunks(),
        classes,
        weights * len(weights) / max(1, weights.sum()),
    )


@dataclass(frozen=True)
class TextClassifier(ABC):
    """Base class for fixed-size models that predict the probability of label 1 from a full text."""

    arrays: Arrays

    @abstractmethod
    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, with the full text as the only input. Null is scored as empty text."""
        return map_texts(
            text,
            lambda: lambda texts: pa.array(self.probabilities(texts), pa.float64()),
            "double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        rows = [
            (name, array.dtype.str, array.shape, array.tobytes())
            for name, array in self.arrays.items()
        ]
        create_small_df(spark, rows, _ARRAYS_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        rows = spark.read.schema(_ARRAYS_SCHEMA).parquet(path).collect()
        return cls(
            {
                name: np.frombuffer(data, dtype).reshape(shape)
                for name, dtype, shape, data in rows
            }
        )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015), with a scalar or element-wise learning rate for each array."""

    def __init__(self, arrays: Arrays, learning_rates: dict[str, float | np.ndarray]):
        self.arrays = arrays
        self.rates = learning_rates
        self.n_steps = 0
        self.means, self.squares = (
            {name: np.zeros_like(arrays[name]) for name in learning_rates}
            for _ in range(2)
        )

    def step(self, gradients: Arrays, pace: float = 1.0) -> None:
        self.n_steps += 1
        pace *= (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, learning_rate in self.rates.items():
            self.means[name] += 0.1 * (gradients[name] - self.means[name])
            self.squares[name] += 0.01 * (gradients[name] ** 2 - self.squares[name])
            self.arrays[name] -= (
                pace
                * learning_rate
                * self.means[name]
                / (np.sqrt(self.squares[name]) + 1e-12)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
