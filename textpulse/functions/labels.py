"""Sentiment label parsing, and deterministic train/validation splits with cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from textpulse.functions.numbers import finite_number

NEGATIVE, POSITIVE = 0, 1
CLASSES = (NEGATIVE, POSITIVE)
SEED = 1234

_BUCKETS = 10_000


def label_to_class_index(
    sentiment: Column, classes: Sequence[float] = CLASSES
) -> Column:
    """Parse a raw label as a number and return its zero-based index in ``classes``, or null if there is no match."""
    position = F.array_position(
        F.lit([float(label) for label in classes]), finite_number(sentiment)
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def binary_label(sentiment: Column) -> Column:
    """Parse a raw label as class 0 or 1; null if it is invalid."""
    return label_to_class_index(sentiment)


def seeded_row_hash(row_id: Column, seed: int = SEED) -> Column:
    """Return an MD5 hex digest that depends only on the row id and the seed."""
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))


@dataclass(frozen=True)
class Split:
    """Assigns rows to training folds or the validation set by hashing their id.

    Unlike ``randomSplit``, a row's assignment is independent of partitioning, row order and the other
    rows, so a retried task or a later job can never leak validation rows into training.
    """

    train_fraction: float = 0.8
    seed: int = SEED
    folds: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.train_fraction <= 1:
            raise ValueError(
                f"train_fraction must lie between 0 and 1, not {self.train_fraction}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.folds}"
            )

    def trains(self, row_id: Column) -> Column:
        """Return whether the row is in the training set."""
        return self._bucket(row_id) < round(self.train_fraction * _BUCKETS)

    def name(self, row_id: Column) -> Column:
        """Return the row's split name: 'train' or 'validation'."""
        return F.when(self.trains(row_id), "train").otherwise("validation")

    def fold(self, row_id: Column) -> Column:
        """Return the zero-based fold index of a training row, or null for a validation row."""
        return F.when(
            self.trains(row_id), (self._bucket(row_id) % self.folds).cast("int")
        )

    def _bucket(self, row_id: Column) -> Column:
        return (
            F.conv(F.substring(seeded_row_hash(row_id, self.seed), 1, 8), 16, 10).cast(
                "long"
            )
            % _BUCKETS
        )
