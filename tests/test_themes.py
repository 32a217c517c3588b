"""Tests for theme clustering invariants, including inputs with few or identical posts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_timestamp,
    default_parallelism,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)
from textpulse.ml import ragged
from textpulse.ml.themes import group_into_themes
from textpulse.plans import scoring
from textpulse.plans.common_sql import features_sql
from textpulse.runtime import create_small_df
from textpulse.sources.csv_files import read_report
from textpulse.sources.tables import SCHEMAS

FEED_FEATURES_SQL = f"""
WITH posts AS (SELECT post_id AS id, first(text ORDER BY received_at) AS text FROM stream_posts GROUP BY post_id),
{features_sql("posts")}
SELECT id, features FROM featurized ORDER BY id
"""


def test_posts_are_assigned_to_nearest_centroid(spark, tmp_path):
    input_dir = sample_dir("sf0.01")
    result = (
        scoring.discover_themes(spark, input_dir, str(tmp_path))
        .toArrow()
        .sort_by("post_id")
    )
    posts = run_sql(FEED_FEATURES_SQL, input_dir)
    features = ragged.to_matrix(posts["features"], 128)
    assert result["post_id"].to_pylist() == posts["id"].to_pylist()
    assert result["theme"].is_valid().to_pylist() == features.any(axis=1).tolist()

    features, assignments = features[features.any(axis=1)], result.drop_null()
    themes = assignments["theme"].to_numpy() - 1
    centroids = [features[themes == theme].mean(axis=0) for theme in range(10)]
    distances = np.array(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    np.testing.assert_allclose(
        assignments["distance"].to_numpy(), themes.choose(distances), atol=1e-12
    )
    assert np.mean(distances.argmin(axis=0) == themes) >= 0.97
    assert (
        themes.choose(distances).sum()
        <= 0.83 * ((features - features.mean(axis=0)) ** 2).sum()
    )

    cluster_sizes = np.bincount(themes).tolist()
    report = collect_sorted_rows(read_report(spark, str(tmp_path), "themes"))
    assert cluster_sizes == sorted(cluster_sizes, reverse=True)
    assert [(n_posts, len(words.split())) for _, n_posts, words in report] == [
        (size, 10) for size in cluster_sizes
    ]


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 4])
def test_each_distinct_point_gets_own_cluster_up_to_n_themes(spark, n_distinct):
    points = [[1.0, 1e-9 * i] for i in range(n_distinct)]
    features = [[0.0, 0.0], *points, *points[-1:] * 50]
    posts = create_small_df(
        spark, enumerate(features), "post_id long, features array<double>"
    )
    themes = [
        theme
        for _, theme, _ in collect_sorted_rows(group_into_themes(posts, n_themes=4))
    ]
    assert themes == [None, *range(2, n_distinct + 1), *[1] * 51 * bool(n_distinct)]


def test_featurization_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    # Synthetic test posts.
    tables = {
        "stream_posts": [
            (i, 1, make_timestamp(), make_timestamp(), f"word{i % 10}")
            for i in range(600)
        ],
        "saved_word_vectors": [(f"word{i}", [1, i]) for i in range(10)],
        "stop_words": [("the", True)],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    partition_sizes = []

    def spy_group_into_themes(posts):
        partition_sizes.extend(
            size
            for _, size in collect_sorted_rows(
                posts.groupBy(F.spark_partition_id()).count()
            )
        )
        return group_into_themes(posts)

    monkeypatch.setattr(scoring, "group_into_themes", spy_group_into_themes)
    monkeypatch.setattr(scoring, "_FEATURIZED_POSTS_PER_TASK", 100)
    with default_parallelism(spark, 2):
        assert scoring.discover_themes(spark, str(tmp_path)).dropna().count() == 600
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 150
