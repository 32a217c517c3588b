"""End-to-end tests of the training jobs, evaluated on held-out accuracy."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_timestamp,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    generate_separable_posts,
)
from textpulse.operators.labelled import filter_labelled_rows
from textpulse.plans import cnn, corpus_sql
from textpulse.runtime import create_small_df
from textpulse.sources.csv_files import read_report
from textpulse.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def validation_rows(tables) -> list[tuple[int, int]]:
    rows = run_sql(corpus_sql.TRAIN_VALIDATION_SPLIT, tables).to_pylist()
    return sorted(
        (row["item_id"], row["label"]) for row in rows if row["split"] == "validation"
    )


@pytest.fixture(scope="module")
def separable_tables(spark, tmp_path_factory) -> str:
    """Create a data directory of synthetic posts whose classes are separable by their words."""
    data_dir = tmp_path_factory.mktemp("separable")
    posts = generate_separable_posts(200)
    vectors = {"sad": [1, 0, 0], "glad": [0, 1, 0], "plain": [0, 0, 1]}
    rows_by_table = {
        "train_posts": posts,
        "test_posts": [(1, "plain1 sad2")],
        "stop_words": [("plain0", True)],
        "stream_posts": [
            (1, 1, make_timestamp(), make_timestamp(), "glad1 glad2 glad3 plain1")
        ],
        "hand_labels": [
            (item_id, item_id, make_timestamp(), int(label), text)
            for item_id, label, text in posts[:10]
        ],
        "saved_word_vectors": [
            (f"{prefix}{i}", vector)
            for prefix, vector in vectors.items()
            for i in range(8)
        ],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            create_small_df(spark, rows, SCHEMAS[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def with_split(sql: str) -> str:
    return f"FROM ({sql}) JOIN ({corpus_sql.TRAIN_VALIDATION_SPLIT}) USING (item_id)"


def accuracy(predictions_df, prediction_col: str = "prediction") -> float:
    return predictions_df.agg(
        F.avg((F.col("label") == F.col(prediction_col)).cast("int"))
    ).first()[0]


def assert_single_best_setting(report_df, n_settings: int) -> None:
    rows = report_df.collect()
    (best,) = (row for row in rows if row.is_best)
    assert len({row[:3] for row in rows}) == len(rows) == n_settings
    assert best.cv_accuracy == max(row.cv_accuracy for row in rows)
    assert min(best.validation_accuracy, best.validation_auc) >= 0.68
    assert all(
        row.validation_accuracy is None and row.validation_auc is None
        for row in rows
        if not row.is_best
    )


def test_one_epoch_on_prepared_sequences_meets_accuracy_threshold(
    spark, tables, validation_rows, tmp_path
):
    predictions_df = cnn.train_cnn_from_prepared(spark, tables, str(tmp_path))
    assert (
        collect_sorted_rows(predictions_df.select("item_id", "label"))
        == validation_rows
    )
    assert accuracy(predictions_df) >= 0.68
    assert read_report(
        spark, str(tmp_path), "epochs"
    ).first().validation_accuracy == pytest.approx(accuracy(predictions_df))
