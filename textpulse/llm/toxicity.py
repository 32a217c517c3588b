"""A fastText-style toxicity classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).

Each text is represented as a bag of its words' character n-grams. The n-gram embeddings are averaged and passed to a
linear softmax layer, and both are trained jointly. A misspelled or inflected word shares most of its n-grams with the
known form, so it receives a similar score.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textpulse.llm.learning import Adam, Arrays, TrainingSample, TextClassifier
from textpulse.llm.texts import (
    SLICE_BYTES,
    iter_section_batches,
    mix_hash64,
    slice_by_size,
)

MIN_GRAM, MAX_GRAM = 3, 6
N_BUCKETS = 1 << 22

# Number of standard errors by which an n-gram's association with a class is discounted.
_CONFIDENCE_Z_SCORE = 4.0


class SubwordBags(NamedTuple):
    """Sparse text-to-word and word-to-n-gram mappings, so that each distinct word's n-grams are processed once.

    ``text_of``, ``word_of`` and ``shares`` hold (text, word, weight) entries, where the weight is the word's count
    divided by the text's ``n_grams``. ``gram_word`` and ``grams`` hold (word, n-gram) entries.
    """

    n_grams: np.ndarray
    n_words: int
    text_of: np.ndarray
    word_of: np.ndarray
    shares: np.ndarray
    gram_word: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Split on whitespace, trim punctuation, lowercase, and hash the n-grams of ``<word>`` into buckets."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.ascii_trim(
            tokens.flatten(), string.punctuation
        ).dictionary_encode()
        n_words = len(encoded.dictionary)
        pair_keys = (
            pc.list_parent_indices(tokens).to_numpy() * n_words
            + encoded.indices.to_numpy()
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        text_idx, word_idx = np.divmod(pair_keys, n_words)
        ngram_word_idx, ngrams = _hash_ngrams(pc.utf8_lower(encoded.dictionary))
        ngram_counts = np.bincount(
            text_idx,
            counts * np.bincount(ngram_word_idx, minlength=n_words)[word_idx],
            len(texts),
        )
        return cls(
            ngram_counts,
            n_words,
            text_idx,
            word_idx,
            counts / np.maximum(1, ngram_counts)[text_idx],
            ngram_word_idx,
            ngrams,
        )

    def within(self, buckets: np.ndarray) -> SubwordBags:
        """Filter to the n-grams in the sorted ``buckets``, reindexed by position. ``shares`` is not renormalized."""
        bucket_mask = np.zeros(N_BUCKETS, bool)
        bucket_mask[buckets] = True
        selected_idx = np.flatnonzero(bucket_mask[self.grams])
        word_mask = (
            np.bincount(self.gram_word[selected_idx], minlength=self.n_words) > 0
        )
        new_word_idx = np.cumsum(word_mask) - 1
        entry_idx = np.flatnonzero(word_mask[self.word_of])
        word_entries = (
            self.text_of[entry_idx],
            new_word_idx[self.word_of[entry_idx]],
            self.shares[entry_idx],
        )
        ngram_entries = new_word_idx[self.gram_word[selected_idx]], np.searchsorted(
            buckets, self.grams[selected_idx]
        )
        return SubwordBags(
            self.n_grams, int(word_mask.sum()), *word_entries, *ngram_entries
        )

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean n-gram vector for each text."""
        word_sums = (
            np.bincount(self.gram_word, column[self.grams], self.n_words)
            for column in vectors.T
        )
        means = [
            np.bincount(
                self.text_of, self.shares * column[self.word_of], len(self.n_grams)
            )
            for column in word_sums
        ]
        return np.stack(means, axis=1)

    def spread(self, text_grads: np.ndarray, n_vectors: int) -> np.ndarray:
        """Backpropagate one scalar per text to its n-grams. This is the transpose of :meth:`average`."""
        word_grads = np.bincount(
            self.word_of, self.shares * text_grads[self.text_of], self.n_words
        )
        return np.bincount(self.grams, word_grads[self.gram_word], n_vectors)


class ToxicityModel(TextClassifier):
    """A classifier with embedding ``vectors`` for selected n-gram ``buckets``, and softmax ``output`` and ``bias``.

    All other n-grams have zero vectors. A text with no words is scored by the bias alone.
    """

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding for each text."""
        sums = np.zeros((len(texts), self.arrays["vectors"].shape[1]))
        ngram_counts = np.zeros(len(texts))
        for sections, text_idx in iter_section_batches(texts):
            bags = SubwordBags.of(sections).within(self.arrays["buckets"])
            np.add.at(
                sums,
                text_idx,
                bags.average(self.arrays["vectors"]) * bags.n_grams[:, None],
            )
            np.add.at(ngram_counts, text_idx, bags.n_grams)
        return sums / np.maximum(1, ngram_counts)[:, None]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(
            self.embed(texts) @ self.arrays["output"] + self.arrays["bias"]
        )[:, 1]


def fit_toxicity(
    sample: TrainingSample,
    *,
    dimensions: int = 8,
    max_vectors: int = 50_000,
    n_steps: int = 150,
    rate: float = 16.0,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer with full-batch Adam on the cross-entropy loss.

    Toxic content is often a few words among hundreds, and the model could overfit on the n-grams of the rest. Each
    n-gram's learning rate therefore grows with its class association score, and only the top ``max_vectors`` get an
    embedding. The maximum learning ``rate`` is high because each embedding is averaged with thousands of others.

    If the sample does not contain both classes, the model gives every text the same score.
    """
    row_slices = list(
        slice_by_size(pc.binary_length(sample.texts).to_numpy(), SLICE_BYTES)
    )
    buckets, scores = _select_discriminative_buckets(sample, row_slices, max_vectors)
    batches = [
        (SubwordBags.of(sample.texts[row_slice]).within(buckets), row_slice)
        for row_slice in row_slices
    ]
    params = {
        "buckets": buckets,
        "vectors": np.zeros((len(buckets), dimensions)),
        "output": np.random.default_rng(seed).normal(0, 1, (dimensions, 2)),
        "bias": np.array([0, sample.log_odds()]),
    }
    if len(buckets):
        learning_rates = {
            "vectors": rate * (scores[:, None] / scores.max()) ** 4,
            "output": 0.1,
            "bias": 0.02,
        }
        optimizer = Adam(params, learning_rates)
        for _ in range(n_steps):
            optimizer.step(gradients(params, batches, sample))
    return ToxicityModel(params)


def gradients(
    params: Arrays, batches: list[tuple[SubwordBags, slice]], sample: TrainingSample
) -> Arrays:
    """Compute the gradients of the sample's mean weighted cross-entropy, accumulated over ``batches``.

    Averaging and the output layer are both linear, so the embeddings are projected to logits first. The errors of the
    two classes differ only in sign, so only one is backpropagated.
    """
    logits = params["vectors"] @ params["output"]
    ngram_grads = np.zeros(len(params["vectors"]))
    bias_grad = 0.0
    for bags, row_slice in batches:
        predicted = _softmax(bags.average(logits) + params["bias"])[:, 1]
        errors = (
            (predicted - sample.labels[row_slice])
            * sample.weights[row_slice]
            / len(sample.labels)
        )
        ngram_grads += bags.spread(errors, len(ngram_grads))
        bias_grad += errors.sum()
    signs = np.array([-1.0, 1.0])
    logit_grads = np.outer(ngram_grads, signs)
    return {
        "vectors": logit_grads @ params["output"].T,
        "output": params["vectors"].T @ logit_grads,
        "bias": bias_grad * signs,
    }


def _select_discriminative_buckets(
    sample: TrainingSample, row_slices: list[slice], max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_buckets`` buckets whose positive-class rate differs from the overall rate, with their scores.

    A score is the lower confidence bound on the absolute difference in log odds.
    """
    class_counts = np.zeros((2, N_BUCKETS), np.int32)
    for row_slice in row_slices:
        bags = SubwordBags.of(sample.texts[row_slice])
        for label in (0, 1):
            doc_freq = np.bincount(
                bags.word_of[sample.labels[row_slice][bags.text_of] == label],
                minlength=bags.n_words,
            )
            np.add.at(
                class_counts[label],
                bags.grams,
                doc_freq.astype(np.int32)[bags.gram_word],
            )
    if not class_counts.any(axis=1).all():
        return np.zeros(0, np.int64), np.zeros(0)
    baseline_log_odds = np.log(class_counts[1].sum() / class_counts[0].sum())
    buckets = np.flatnonzero(class_counts[0] + class_counts[1] > 2)
    n_neg, n_pos = class_counts[:, buckets].astype(float)
    # Bounds of the Wilson score interval for the positive-class rate, expressed as log odds.
    pseudocount = _CONFIDENCE_Z_SCORE**2 / 2 + 1e-9
    margin = _CONFIDENCE_Z_SCORE * np.sqrt(
        n_pos * n_neg / (n_pos + n_neg) + _CONFIDENCE_Z_SCORE**2 / 4
    )
    lower, upper = (
        np.log((n_pos + pseudocount + shift) / (n_neg + pseudocount - shift))
        for shift in (-margin, margin)
    )
    scores = np.maximum(lower - baseline_log_odds, baseline_log_odds - upper)
    top_idx = np.sort(
        np.argsort(-scores, kind="stable")[
            : min(max_buckets, np.count_nonzero(scores > 0))
        ]
    )
    return buckets[top_idx], scores[top_idx]


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every character n-gram."""
    delimited_words = "".join(
        f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4")
    char_word_idx = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    hashes = np.ones(len(code_points), np.uint64)
    ngram_word_idx = []
    buckets = []
    for length in range(1, MAX_GRAM + 1):
        last_chars = code_points[length - 1 :]
        hashes = mix_hash64(hashes[: len(last_chars)] + last_chars)
        if length >= MIN_GRAM:
            within_word_idx = np.flatnonzero(
                char_word_idx[: len(last_chars)] == char_word_idx[length - 1 :]
            )
            ngram_word_idx.append(char_word_idx[within_word_idx])
            buckets.append((hashes[within_word_idx] & (N_BUCKETS - 1)).astype(np.int32))
    return np.concatenate(ngram_word_idx), np.concatenate(buckets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
