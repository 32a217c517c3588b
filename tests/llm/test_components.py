"""Test the connected components, salted joins and cell-partitioned joins used by the near-duplicate operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import reference_connected_components
from tests.support import collect_sorted_rows
from textpulse.llm.cells import join_in_cells
from textpulse.llm.components import connected_components, union_pairs
from textpulse.llm.frames import salted_left_join
from textpulse.runtime import session_setting, create_small_df


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (5, 5),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_df(spark, [*edges, (None, 7)], "a long, b long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_incremental_union_matches_reference_components():
    edges = np.random.default_rng(0).integers(300, size=(250, 2))
    roots = np.arange(300)
    for batch in np.array_split(edges, 7):
        union_pairs(roots, *batch.T)
    assert dict(enumerate(roots)) == reference_connected_components(range(300), edges)


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_rows = (
            salted_left_join(skewed_df, lookup_df, ["key"], "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(joined_rows) == 4000 and all(
        row.value == (row.key + 1 if row.key < 100 else None) for row in joined_rows
    )
    assert np.bincount([row.task for row in joined_rows]).max() < 1200


@pytest.mark.parametrize("spread", [3, 2000])
def test_cell_join_emits_each_near_pair_once_with_bounded_tile_size(spark, spread):
    coordinates = np.random.default_rng(1).integers(spread * 100, size=500) / 100

    def route_to_cells(sample, points, n_children):
        boundaries = np.quantile(sample.to_numpy(), [0.3, 0.6])
        min_cell, primary_cell, max_cell = (
            np.searchsorted(boundaries, points.to_numpy() + offset)
            for offset in (-2.01, 0, 2.01)
        )
        return primary_cell, (min_cell[:, None] <= np.arange(3)) & (
            np.arange(3) <= max_cell[:, None]
        )

    def find_pairs_in_tile(tile):
        ids = tile.rows["id"].to_numpy()
        points = tile.rows["point"].to_numpy()
        i, j = np.nonzero(np.triu(abs(points[:, None] - points) <= 2, 1))
        pairs = np.sort(
            ids[[i, j]][:, (i < tile.n_homes) & (j >= tile.first_probe)], axis=0
        )
        return pa.table(
            {
                "a": pairs[0],
                "b": pairs[1],
                "tile_rows": np.full(pairs.shape[1], len(ids)),
            }
        )

    points_df = create_small_df(
        spark,
        [("line", *row) for row in enumerate(coordinates)],
        "cell string, id long, point double",
    )
    actual = collect_sorted_rows(
        join_in_cells(
            points_df,
            route_to_cells,
            find_pairs_in_tile,
            "a long, b long, tile_rows long",
            cell_rows=40,
        )
    )
    assert [row[:2] for row in actual] == list(
        zip(*np.nonzero(np.triu(abs(coordinates[:, None] - coordinates) <= 2, 1)))
    )
    assert max(row[2] for row in actual) <= 4 * 40
