"""Moves Arrow list columns in and out of NumPy inside a task, without a Python loop over rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Lists of unequal length: all their values end to end, and the length of each."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Where each list begins in ``values``."""
        return np.cumsum(self.lengths) - self.lengths

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The lists with the given row numbers."""
        return RaggedArray(
            self.values[expand_ranges(self.starts[rows], self.lengths[rows])],
            self.lengths[rows],
        )

    def to_arrow(self) -> pa.ListArray:
        """The same lists as an Arrow column."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.values)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and its length, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_rows_by_size(sizes: np.ndarray, budget: int) -> list[np.ndarray]:
    """Cut the row numbers into consecutive chunks whose sizes add up to about ``budget``."""
    chunk_numbers = (np.cumsum(sizes) - sizes) // budget
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk_numbers)) + 1)


def groups(keys: np.ndarray) -> list[np.ndarray]:
    """The row numbers of each distinct key, by rising key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )


def from_arrow(lists: pa.ListArray) -> RaggedArray:
    """Read a column of lists of numbers that holds no nulls."""
    return RaggedArray(
        pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
    )


def tokens_to_indices(tokens: pa.ListArray, words: pa.Array) -> RaggedArray:
    """Replace tokens by their positions in ``words``, in order, and drop those that are not there."""
    positions = pc.index_in(pc.list_flatten(tokens), value_set=words)
    known_so_far = np.concatenate(
        [[0], np.cumsum(positions.is_valid().to_numpy(zero_copy_only=False))]
    )
    list_ends = np.cumsum(pc.list_value_length(tokens).to_numpy())
    return RaggedArray(
        positions.drop_null().to_numpy(), np.diff(known_so_far[list_ends], prepend=0)
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack a column of lists of ``width`` numbers. Null numbers become NaN."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of the matrix."""
    return RaggedArray(matrix.ravel(), np.full(len(matrix), matrix.shape[1])).to_arrow()
