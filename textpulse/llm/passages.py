"""Split texts into passages and extract character, word length and repetition features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from textpulse.llm.texts import (
    to_byte_buffer,
    expand_ranges,
    sliding_uint64,
    sizes_to_offsets,
    mix_hash64,
)

PASSAGE_WORDS = 64

# One class per ASCII byte, one for all UTF-8 continuation bytes, and one per eight lead byte values.
_BYTE_CLASSES = np.concatenate(
    [np.arange(128), np.full(64, 128), 129 + np.arange(64) // 8]
).astype(np.uint8)
_N_BYTE_CLASSES = int(_BYTE_CLASSES[-1]) + 1
_MAX_WORD_LENGTH = 16

N_FEATURES = _N_BYTE_CLASSES + _MAX_WORD_LENGTH + 4


class PassageFeatures(NamedTuple):
    """A feature matrix with one row per passage, ordered by text, and the passage count of each text."""

    features: np.ndarray
    counts: np.ndarray

    def of_texts(self, indices: np.ndarray) -> PassageFeatures:
        """Return the passage features for the texts at the given indices."""
        return PassageFeatures(
            self.features[
                expand_ranges(
                    sizes_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )


def extract_passage_features(texts: pa.Array) -> PassageFeatures:
    """Split each text evenly into passages of at most :data:`PASSAGE_WORDS` words and compute their features.

    The passages cover the entire text. A text with no words produces one passage.
    """
    data, offsets = to_byte_buffer(texts)
    starts, ends = _word_bounds(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    counts = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    text_ids = np.repeat(np.arange(len(texts)), counts)
    index_in_text = expand_ranges(np.zeros_like(counts), counts)
    word_splits = (
        word_offsets[text_ids] + index_in_text * n_words[text_ids] // counts[text_ids]
    )
    byte_splits = offsets[text_ids]
    byte_splits[index_in_text > 0] = starts[word_splits[index_in_text > 0]]
    sizes = np.diff(word_splits, append=len(starts))

    hashes = _word_hashes(data, starts, ends)
    passage_ids = np.repeat(np.arange(len(sizes)), sizes)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[word_offsets[:-1][n_words > 0]] = 0
    repetition_masks = (
        hashes == prev_hashes,
        _duplicate_mask(hashes + passage_ids.view(np.uint64)),
        _duplicate_mask(
            mix_hash64(hashes + mix_hash64(prev_hashes))
            + text_ids[passage_ids].view(np.uint64)
        ),
    )
    features = [
        _sqrt_frequencies(
            _BYTE_CLASSES[data], _N_BYTE_CLASSES, np.diff(byte_splits, append=len(data))
        ),
        _sqrt_frequencies(
            np.minimum(ends - starts, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH, sizes
        ),
        *(
            np.bincount(passage_ids[mask], minlength=len(sizes)) / np.maximum(1, sizes)
            for mask in repetition_masks
        ),
        sizes / PASSAGE_WORDS,
    ]
    return PassageFeatures(np.column_stack(features).astype(np.float32), counts)


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    byte_windows = sliding_uint64(data)
    lengths = (ends - starts).view(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    prefixes = byte_windows[starts] << excess_bits >> excess_bits
    suffixes = byte_windows[np.maximum(starts, ends - 8)] << excess_bits >> excess_bits
    return mix_hash64(mix_hash64(mix_hash64(prefixes) + suffixes) + lengths)


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _sqrt_frequencies(
    classes: np.ndarray, n_classes: int, sizes: np.ndarray
) -> np.ndarray:
    """Return the square root of each class's relative frequency within consecutive groups of the given sizes."""
    bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bins += classes
    counts = np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
    return np.sqrt(counts / np.maximum(1, sizes)[:, None])
