"""Evaluation metrics for binary classifiers. Class 1 is the positive class throughout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.labels import NEGATIVE, POSITIVE
from textpulse.functions.numbers import exact_product, share

# Confusion matrix cell -> (label, prediction).
_CONFUSION_CELLS = {
    "tn": (NEGATIVE, NEGATIVE),
    "fp": (NEGATIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "tp": (POSITIVE, POSITIVE),
}

_SCORE_DECIMALS = 9
_BANDS_PER_UNIT = 1000


def _confusion_count_columns(prediction_col: str) -> list[Column]:
    return [
        F.count_if(
            (F.col("label") == label) & (F.col(prediction_col) == predicted)
        ).alias(cell)
        for cell, (label, predicted) in _CONFUSION_CELLS.items()
    ]


def compute_confusion_counts(predictions: DataFrame, *keys: str) -> DataFrame:
    """Count ``tn, fp, fn, tp`` per key, from the columns ``label`` and ``prediction``."""
    return predictions.groupBy(*keys).agg(*_confusion_count_columns("prediction"))


def confusion_by_model(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return ``(model, tn, fp, fn, tp)`` from ``label`` and one prediction column per model, even for empty input."""
    per_model = F.array(
        *(
            F.struct(F.lit(model).alias("model"), *_confusion_count_columns(model))
            for model in models
        )
    )
    return predictions.agg(per_model.alias("models")).select(F.inline("models"))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n``, ``accuracy``, ``f1_negative`` and ``auc`` to confusion counts.

    For hard predictions, ROC AUC is the mean of the two recalls; it is null if a class is absent.
    """
    tn, fp, fn, tp = map(F.col, _CONFUSION_CELLS)
    return counts.withColumns(
        {
            "n": tn + fp + fn + tp,
            "accuracy": share(tn + tp, tn + fp + fn + tp),
            "f1_negative": share(2 * tn, 2 * tn + fp + fn),
            "auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
        }
    )


def with_ranks(metrics: DataFrame, *partition_cols: str) -> DataFrame:
    """Rank the rows of a small metrics table by accuracy and by F1. Ties share a rank."""
    window_spec = Window.partitionBy(*partition_cols)
    return metrics.withColumns(
        {
            "accuracy_rank": F.rank().over(window_spec.orderBy(F.desc("accuracy"))),
            "f1_rank": F.rank().over(window_spec.orderBy(F.desc("f1_negative"))),
        }
    )


def compute_per_label_metrics(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot each row of confusion counts into one row per label, with ``tp, fp, fn``, precision, recall and F1."""
    per_label_counts = F.stack(
        F.lit(2), F.lit(NEGATIVE), "tn", "fn", "fp", F.lit(POSITIVE), "tp", "fp", "fn"
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *keys, per_label_counts.alias("label", "tp", "fp", "fn")
    ).withColumns(
        {
            "precision": share(tp, tp + fp),
            "recall": share(tp, tp + fn),
            "f1": share(2 * tp, 2 * tp + fp + fn),
        }
    )


def roc_auc(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per model, from ``label`` and one margin column per model.

    Scores are rounded to nine decimals, and a tie counts as half a concordant pair. To avoid a pairwise join,
    a running count gives the number of negatives scored below each positive. It is computed within narrow score
    buckets and then across buckets, so no task processes more than a million scores of one model.
    """
    # An unlabelled placeholder row keeps each model in the result even if the input is empty.
    placeholders = scored.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(models))).alias("model")
    )
    by_score = (
        scored.unpivot("label", list(models), "model", "score")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("model", F.round("score", _SCORE_DECIMALS).alias("score"))
        .agg(
            F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
            F.count_if(F.col("label") == NEGATIVE).alias("n_negative"),
        )
        .withColumns(
            {
                "band": F.floor(F.col("score") * _BANDS_PER_UNIT),
                "tp": F.when(F.col("score") > 0, F.col("n_positive")).otherwise(0),
                "tn": F.when(F.col("score") <= 0, F.col("n_negative")).otherwise(0),
                "half_wins": exact_product(F.col("n_positive"), F.col("n_negative")),
            }
        )
    )
    by_model = _aggregate_concordant_pairs(
        _aggregate_concordant_pairs(by_score, ["model", "band"], "score"),
        ["model"],
        "band",
    )
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    return by_model.select(
        "model",
        "n_positive",
        "n_negative",
        F.try_divide(
            F.col("half_wins").cast("double"), 2.0 * n_positive * n_negative
        ).alias("score_auc"),
        ((F.try_divide("tp", n_positive) + F.try_divide("tn", n_negative)) / 2).alias(
            "hard_auc"
        ),
    )


def _aggregate_concordant_pairs(
    buckets: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Aggregate ordered buckets per key, adding 2 to ``half_wins`` per positive and lower-bucket negative pair."""
    negatives_below = F.sum("n_negative").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("n_negative")
    cross_bucket_weight = exact_product(2 * F.col("n_positive"), negatives_below)
    updated_buckets = buckets.withColumn(
        "half_wins", F.col("half_wins") + cross_bucket_weight
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "tp", "tn", "half_wins")
    ]
    return updated_buckets.groupBy(*keys).agg(*sums)


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and accuracy at ``probability`` thresholds 1%, 2%, ... 99%.

    Rows are first bucketed by the highest threshold they strictly exceed, so the sweep only reads that histogram.
    """
    nearest_pct = F.rint(F.col("probability") * 100)
    max_exceeded_pct = F.when(
        F.col("probability") > nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct - 1)
    histogram = scored.groupBy("label", max_exceeded_pct.alias("passed")).agg(
        F.count("*").alias("n")
    )
    predicted = (F.col("passed") >= F.col("threshold_pct")).cast("int")
    confusion_cols = [
        F.sum(
            F.when(
                (F.col("label") == label) & (predicted == prediction), F.col("n")
            ).otherwise(0)
        ).alias(cell)
        for cell, (label, prediction) in _CONFUSION_CELLS.items()
    ]
    counts = (
        histogram.agg(F.collect_list(F.struct("label", "passed", "n")).alias("bars"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .select("threshold_pct", F.inline_outer("bars"))
        .groupBy("threshold_pct")
        .agg(*confusion_cols)
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    metrics = with_metrics(counts).withColumns(
        {"precision": share(tp, tp + fp), "recall": share(tp, tp + fn)}
    )
    return metrics.select(
        "threshold_pct", "tp", "fp", "fn", "tn", "precision", "recall", "accuracy"
    )
