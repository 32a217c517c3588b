"""Jobs that process deployed classifiers' predictions (``prediction_log``) and ground-truth labels (``hand_labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.ml.classifiers import CLASSIFIERS, LOGISTIC
from textpulse.ml.serving import load_models_from_tables
from textpulse.operators import evaluation, verdicts
from textpulse.runtime import materialize, new_scratch_path
from textpulse.sources.csv_files import csv_writer
from textpulse.sources.keyed_table import KeyedTable, Partitioning
from textpulse.sources.tables import read_table


def _read_log_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "hand_labels"
    )


def _compute_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.compute_confusion_counts(
        verdicts.judged_verdicts(*_read_log_and_labels(spark, data_dir)), "model"
    )


def logged_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed classifiers by accuracy and F1 against hand labels, and report their ROC AUC."""
    ranked = evaluation.with_ranks(
        evaluation.with_metrics(_compute_confusion_matrix(spark, data_dir))
    )
    return ranked.select(
        "model", "n", "accuracy", "f1_negative", "auc", "accuracy_rank", "f1_rank"
    )


def logged_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class confusion counts, precision, recall and F1 for each deployed classifier."""
    return evaluation.compute_per_label_metrics(
        _compute_confusion_matrix(spark, data_dir), "model"
    )


def error_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed classifier's per-word error rate against hand labels.

    Returns one row per ``model`` and ``word`` that appears in at least five labelled posts. ``lift`` is the word's
    ``error_rate`` divided by the model's error rate on all the labelled posts it scored.
    """
    return verdicts.error_words(*_read_log_and_labels(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and chance-corrected agreement for each pair of deployed classifiers.

    Returns one row per pair with the number of posts both scored (``n``), their ``agreement`` and Cohen's ``kappa``.
    """
    return verdicts.agreement(read_table(spark, data_dir, "prediction_log"))


def model_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of deployed classifiers on the same hand-labelled posts with an exact McNemar test.

    Returns one row per pair with the number of posts both scored (``n``), the counts that only one classified
    correctly, and the ``p_value``. ``better`` names the more accurate model if p < 0.05, with no correction for
    multiple comparisons.
    """
    return verdicts.differences(*_read_log_and_labels(spark, data_dir))


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged post a sentiment by majority vote and flag posts where the classifiers disagree.

    Each model votes once, with its latest valid prediction. The logistic model breaks ties; if it has no prediction
    for a tied post, ``vote`` is null.
    """
    return verdicts.majority(
        read_table(spark, data_dir, "prediction_log"), tie_breaker=LOGISTIC
    )


def prediction_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each model's log for batches left missing, partially written or duplicated by an interruption or retry.

    Returns one row per ``batch_no`` and ``model``, even if the model never logged that batch. ``clean`` is true if
    the model logged each of the batch's posts exactly once, with a valid prediction.
    """
    return verdicts.audit(read_table(spark, data_dir, "prediction_log"))


def review_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a reproducible random sample of 100 logged posts with all four models' predictions for hand labelling."""
    sample = materialize(
        verdicts.labelling_sample(
            read_table(spark, data_dir, "prediction_log"), CLASSIFIERS
        )
    )
    sorted_sample = sample.coalesce(1).sortWithinPartitions("sample_no")
    csv_writer(sorted_sample, header=True).save(
        f"{output_dir or new_scratch_path(spark, 'sample')}/sample.csv"
    )
    return sample


def rescore_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore the logged posts with the saved logistic model and upsert them into the current predictions table.

    The table is seeded with the latest valid logged predictions. Each run upserts, as the next revision, only the
    rows that differ under the current model and log, so the job is idempotent and safe to rerun after an interruption.
    """
    path = f"{output_dir or new_scratch_path(spark, 'rescore')}/current_predictions"
    partitioning = Partitioning.by_id_range("post_id")
    key_cols = ["post_id", "model"]
    table = KeyedTable(
        spark,
        path,
        verdicts.CURRENT_PREDICTIONS_SCHEMA,
        verdicts.latest_revision,
        partitioning,
    )
    prediction_log = read_table(spark, data_dir, "prediction_log")
    logged_predictions = materialize(
        verdicts.verdicts(prediction_log).withColumn(
            "previous_prediction", F.col("prediction")
        )
    )
    table.upsert(
        logged_predictions.withColumns(
            {"rescored": F.lit(False), "revision": F.lit(0)}
        ),
        0,
    )

    new_predictions = load_models_from_tables(spark, data_dir, [LOGISTIC]).predict(
        verdicts.logged_posts(prediction_log)
    )
    merged = logged_predictions.join(
        new_predictions.withColumn("model", F.lit(LOGISTIC)), key_cols, "full"
    ).select(
        *key_cols,
        F.coalesce(LOGISTIC, "prediction").alias("prediction"),
        "previous_prediction",
        F.col(LOGISTIC).isNotNull().alias("rescored"),
    )
    changes = materialize(merged.subtract(table.read().drop("revision")))
    revision = table.last_batch() + 1
    if not changes.isEmpty():
        table.upsert(changes.withColumn("revision", F.lit(revision)), revision)
    return table.read().drop("revision")
