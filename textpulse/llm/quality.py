"""A quality classifier using multiple-instance learning with gated attention (Ilse, Tomczak and Welling,
"Attention-based Deep Multiple Instance Learning", 2018).

Each document is a bag of passages, and only the bag is labeled. A dense layer encodes each passage, gated attention
pools the encodings into a weighted mean, and an output layer scores the result. All three are trained jointly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from textpulse.llm.learning import Adam, Arrays, TrainingSample, TextClassifier, sigmoid
from textpulse.llm.passages import N_FEATURES, PassageFeatures, extract_passage_features
from textpulse.llm.texts import iter_section_batches, map_texts, sizes_to_offsets

_MIN_FEATURE_STD = 0.1
_WEIGHT_DECAY = 1e-4
_WEIGHT_DECAY_PARAMS = ("encoder", "content", "gate", "attention", "output")


class Activations(NamedTuple):
    """Forward pass outputs. Fields up to and including ``weights`` are per passage; the rest are per document."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    log_mass: np.ndarray
    scores: np.ndarray


class QualityModel(TextClassifier):
    """A classifier holding the parameters for :func:`forward`. A text with no words is scored as one blank passage."""

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self._read(texts)[0]

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage in a text, as an array that sums to 1."""
        return map_texts(
            text, lambda: lambda texts: self._read(texts)[1], "array<double>"
        )

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return scores and attention weights.

        Weighting a long text's sections by their softmax denominators is equivalent to one softmax over all passages.
        """
        batches = []
        for sections, text_ids in iter_section_batches(texts):
            activations = forward(
                self.arrays, passages := extract_passage_features(sections)
            )
            batches.append(
                (
                    text_ids,
                    passages.counts,
                    activations.weights,
                    activations.pooled,
                    activations.log_mass,
                )
            )
        text_ids, counts, weights, pooled, log_sum_exp = map(
            np.concatenate, zip(*batches, strict=True)
        )
        section_weights, pooled, _ = _attention_pool(
            log_sum_exp, pooled, np.bincount(text_ids)
        )
        offsets = sizes_to_offsets(np.bincount(np.repeat(text_ids, counts)))
        return _score(self.arrays, pooled), pa.ListArray.from_arrays(
            offsets, weights * np.repeat(section_weights, counts)
        )


def fit_quality(
    sample: TrainingSample,
    *,
    encoder_units: int = 32,
    attention_units: int = 16,
    n_steps: int = 600,
    batch_size: int = 64,
    rate: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train with Adam on random mini-batches of documents. Return a constant model if either class is missing."""
    rng = np.random.default_rng(seed)

    def init_weights(n_inputs: int, *n_outputs: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(n_inputs), (n_inputs, *n_outputs))

    trainable_params = {
        "encoder": init_weights(N_FEATURES, encoder_units),
        "encoder_bias": np.zeros(encoder_units),
        "content": init_weights(encoder_units, attention_units),
        "gate": init_weights(encoder_units, attention_units),
        "attention": init_weights(attention_units),
        "output": np.zeros(encoder_units),
        "bias": np.array([sample.log_odds()]),
    }
    if len(np.unique(sample.labels)) < 2:
        return QualityModel(
            {
                "centre": np.zeros(N_FEATURES),
                "spread": np.ones(N_FEATURES),
                **trainable_params,
            }
        )

    feature_batches = (
        (*extract_passage_features(sections), text_ids)
        for sections, text_ids in iter_section_batches(sample.texts)
    )
    features, counts, text_ids = map(np.concatenate, zip(*feature_batches, strict=True))
    passages = PassageFeatures(features, np.bincount(np.repeat(text_ids, counts)))
    mean = features.mean(axis=0)
    std = np.maximum(_MIN_FEATURE_STD, features.std(axis=0))
    params = {
        "centre": mean.astype(float),
        "spread": std.astype(float),
        **trainable_params,
    }
    optimizer = Adam(params, dict.fromkeys(trainable_params, rate))
    for step in range(n_steps):
        batch = rng.integers(len(sample.labels), size=batch_size)
        gradients = compute_gradients(
            params,
            passages.of_texts(batch),
            sample.labels[batch],
            sample.weights[batch],
        )
        for name in _WEIGHT_DECAY_PARAMS:
            gradients[name] += _WEIGHT_DECAY * params[name]
        optimizer.step(gradients, pace=1 - step / n_steps)
    return QualityModel(params)


def forward(params: Arrays, passages: PassageFeatures) -> Activations:
    """Encode the passages, apply attention pooling within each document, and score the pooled encodings."""
    inputs = (passages.features - params["centre"]) / params["spread"]
    encoded = np.maximum(0, inputs @ params["encoder"] + params["encoder_bias"])
    content = np.tanh(encoded @ params["content"])
    gate = sigmoid(encoded @ params["gate"])
    weights, pooled, log_sum_exp = _attention_pool(
        (content * gate) @ params["attention"], encoded, passages.counts
    )
    return Activations(
        inputs,
        encoded,
        content,
        gate,
        weights,
        pooled,
        log_sum_exp,
        _score(params, pooled),
    )


def compute_gradients(
    params: Arrays,
    passages: PassageFeatures,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Arrays:
    """Compute the gradients of the weighted cross-entropy loss, averaged over documents."""
    activations = forward(params, passages)
    errors = (activations.scores - labels) * sample_weights / len(labels)
    passage_errors = np.repeat(errors, passages.counts) * activations.weights
    grad_attn_logits = passage_errors * (
        activations.encoded @ params["output"]
        - np.repeat(activations.pooled @ params["output"], passages.counts)
    )
    grad_gated = np.outer(grad_attn_logits, params["attention"])
    grad_content = grad_gated * activations.gate * (1 - activations.content**2)
    grad_gate = (
        grad_gated * activations.content * activations.gate * (1 - activations.gate)
    )
    grad_encoded = (
        np.outer(passage_errors, params["output"])
        + grad_content @ params["content"].T
        + grad_gate @ params["gate"].T
    )
    grad_encoded *= activations.encoded > 0
    return {
        "encoder": activations.inputs.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": activations.encoded.T @ grad_content,
        "gate": activations.encoded.T @ grad_gate,
        "attention": (activations.content * activations.gate).T @ grad_attn_logits,
        "output": activations.pooled.T @ errors,
        "bias": errors.sum(keepdims=True),
    }


def _attention_pool(
    logits: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply softmax within consecutive groups. Return the weights and each group's weighted mean and log-sum-exp."""
    group_starts = sizes_to_offsets(counts)[:-1]
    max_logits = np.maximum.reduceat(logits, group_starts)
    exp_logits = np.exp(logits - np.repeat(max_logits, counts))
    sum_exp = np.add.reduceat(exp_logits, group_starts)
    weights = exp_logits / np.repeat(sum_exp, counts)
    return (
        weights,
        np.add.reduceat(weights[:, None] * values, group_starts),
        max_logits + np.log(sum_exp),
    )


def _score(params: Arrays, pooled: np.ndarray) -> np.ndarray:
    return sigmoid(pooled @ params["output"] + params["bias"])
