"""Exact self-joins in a metric space, partitioned into cells that are joined independently.

Each point has one *home* cell and is replicated as a *visitor* to other cells that may contain its neighbours.
Replication between two cells is one-directional, so each neighbour pair is compared exactly once. Cells are split
until their home points fit in a task. The caller supplies the partitioning and pair search functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.frames import index_array, hash_bucket, salted_left_join, materialize
from textpulse.runtime import broadcast_if_small

# Minimum fan-out of the first split, for parallelism. Later splits create only enough cells to fit the task size.
ROOT_CHILDREN = 8
MAX_CHILDREN = 64
SAMPLE_PER_CHILD = 16

# A cell that retains more than this fraction of its parent's home points is too dense to split further.
_STALLED_SPLIT_RATIO = 0.9

Router = Callable[[pa.Array, pa.Array, int], tuple[np.ndarray, np.ndarray]]
"""Takes a sample of a cell's points, the points to route and the maximum number of child cells. Returns each point's
home child index, and a points-by-children mask of the child cells that may contain a neighbour of the point."""


class Tile(NamedTuple):
    """One task's unit of work: the row pairs ``i < j`` with ``i < n_homes`` and ``j >= first_probe``."""

    rows: pa.Table
    n_homes: int
    first_probe: int


def join_in_cells(
    points_df: DataFrame,
    router: Router,
    search_fn: Callable[[Tile], pa.Table],
    schema: str,
    cell_rows: int,
) -> DataFrame:
    """Run ``search_fn`` on tiles that together cover every neighbour pair exactly once.

    ``points_df`` needs the columns ``cell`` (a string), ``id`` and ``point``; other columns are passed through. Only
    points in the same ``cell`` are compared. Tasks are limited to roughly ``3 * cell_rows`` points regardless of
    density, because cells that cannot be split are tiled. Splits are fitted on samples, which affects partition
    balance but never the result.
    """

    def search_tile(table: pa.Table) -> pa.Table:
        n_homes = pc.sum(table["home"]).as_py()
        table = table.sort_by([("home", "descending"), ("id", "ascending")])
        return search_fn(
            Tile(table, n_homes, n_homes if table["visitor_slice"][0].as_py() else 0)
        )

    tiles_df = _build_tiles(
        _partition_into_leaf_cells(points_df, router, cell_rows),
        points_df.columns,
        cell_rows,
    )
    return tiles_df.groupBy("cell", "home_slice", "visitor_slice").applyInArrow(
        search_tile, schema
    )


def bipartite_join_in_cells(
    points_df: DataFrame,
    search_fn: Callable[[Tile], pa.Table],
    schema: str,
    cell_rows: int,
) -> DataFrame:
    """Run ``search_fn`` on tiles covering exactly the pairs of a ``home`` and a non-home point within each ``cell``.

    Cell sizes are broadcast, so the number of cells must be small. Cells missing either side are not shuffled.
    """

    def search_tile(table: pa.Table) -> pa.Table:
        n_homes = pc.sum(table["home"]).as_py()
        return search_fn(
            Tile(
                table.sort_by([("home", "descending"), ("id", "ascending")]),
                n_homes,
                n_homes,
            )
        )

    is_home = F.col("home")
    slice_counts_df = points_df.groupBy("cell").agg(
        F.ceil(F.count_if(is_home) / cell_rows).alias("of_homes"),
        F.ceil(F.count_if(~is_home) / cell_rows).alias("of_others"),
    )
    df = points_df.join(F.broadcast(slice_counts_df), "cell")
    df = df.withColumn(
        "own",
        hash_bucket(
            F.when(is_home, F.col("of_homes")).otherwise(F.col("of_others")), "point"
        ),
    )
    df = df.withColumn(
        "other",
        F.explode(
            index_array(
                F.when(is_home, F.col("of_others")).otherwise(F.col("of_homes"))
            )
        ),
    )
    tile_key = F.when(is_home, F.array("own", "other")).otherwise(
        F.array("other", "own")
    )
    return (
        df.select(*points_df.columns, tile_key.alias("tile"))
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, schema)
    )


def _partition_into_leaf_cells(
    points_df: DataFrame, router: Router, cell_rows: int
) -> DataFrame:
    df = points_df.withColumns(
        {"home": F.lit(True), "parent_homes": F.lit(None).cast("long")}
    )
    leaf_dfs = []
    should_split = F.col("n_homes") > ROOT_CHILDREN
    while True:
        sizes_df = df.groupBy("cell", "parent_homes").agg(
            F.count_if("home").alias("n_homes"), F.count("*").alias("n")
        )
        sizes_df = sizes_df.select(
            "cell", "n_homes", "n", should_split.alias("to_split")
        )
        if (broadcast_sizes_df := broadcast_if_small(sizes_df)) is not None:
            sizes_df = broadcast_sizes_df
            df = df.join(broadcast_sizes_df, "cell")
        else:
            sizes_df = materialize(sizes_df, "cell-sizes")
            df = salted_left_join(df, sizes_df, ["cell"], "id")
        leaf_dfs.append(df.filter("NOT to_split AND n_homes > 0 AND n > 1"))
        if sizes_df.filter("to_split").isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        df = materialize(
            _split_cells(
                df.filter("to_split"), points_df.drop("cell").columns, router, cell_rows
            ),
            "cells",
        )
        should_split = (F.col("n_homes") > cell_rows) & (
            F.col("n_homes") <= _STALLED_SPLIT_RATIO * F.col("parent_homes")
        )


def _split_cells(
    df: DataFrame, payload_cols: list[str], router: Router, cell_rows: int
) -> DataFrame:
    """Route points to child cells in slices. All slices of a cell get the same sample, so they fit the same split."""

    def route_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell, n_homes, n_children, _ = (part.as_py() for part in key)
        table = pa.Table.from_batches(batches)
        sample = table.filter(table["sampled"]).sort_by("draw")
        members = table.filter(pc.invert(table["sampled"]))
        if not members.num_rows:
            return
        home_child = np.zeros(members.num_rows, int)
        neighbour_mask = np.ones((members.num_rows, 1), bool)
        if sample.num_rows:
            home_child, neighbour_mask = router(
                sample["point"].combine_chunks(),
                members["point"].combine_chunks(),
                n_children,
            )
        was_home = members["home"].to_numpy()
        for child in range(neighbour_mask.shape[1]):
            is_home = was_home & (home_child == child)
            # Parity sets the replication direction between two children, which balances visitors across cells.
            can_replicate = ~was_home | (
                ((home_child + child) % 2 == 1) == (home_child < child)
            )
            indices = np.flatnonzero(
                is_home | (can_replicate & neighbour_mask[:, child])
            )
            metadata = [
                pa.repeat(f"{cell}/{child}", len(indices)),
                is_home[indices],
                pa.repeat(n_homes, len(indices)),
            ]
            yield from pa.table(
                [*members.select(payload_cols).take(indices).columns, *metadata],
                columns,
            ).to_batches()

    columns = [*payload_cols, "cell", "home", "parent_homes"]
    n_slices = F.ceil(F.col("n") / cell_rows)
    n_children = F.least(F.lit(MAX_CHILDREN), F.ceil(2 * F.col("n_homes") / cell_rows))
    n_children = F.greatest(
        n_children, F.when(F.col("parent_homes").isNull(), ROOT_CHILDREN)
    )
    df = df.withColumns({"n_children": n_children, "draw": F.xxhash64("cell", "point")})
    sample_df = df.filter(
        F.col("home")
        & (F.pmod("draw", "n_homes") < SAMPLE_PER_CHILD * F.col("n_children"))
    )
    sample_df = sample_df.select(
        "*",
        F.lit(True).alias("sampled"),
        F.explode(index_array(n_slices)).alias("slice"),
    )
    members_df = df.select(
        "*", F.lit(False).alias("sampled"), hash_bucket(n_slices, "draw").alias("slice")
    )
    slices = members_df.unionByName(sample_df).groupBy(
        "cell", "n_homes", "n_children", "slice"
    )
    return slices.applyInArrow(route_slice, df.select(*columns).schema)


def _build_tiles(df: DataFrame, columns: list[str], cell_rows: int) -> DataFrame:
    """Tile each cell by home and visitor slice. Home points are also replicated as visitors to earlier home slices."""
    n_home_slices = F.ceil(F.col("n_homes") / cell_rows)
    n_visitor_slices = F.ceil(F.col("n") / (2 * cell_rows))
    own_slice = F.when(F.col("home"), hash_bucket(n_home_slices, "point")).otherwise(
        n_home_slices.cast("int")
    )
    df = df.withColumns(
        {"own": own_slice, "visiting": hash_bucket(n_visitor_slices, "id", "point")}
    )
    # "turn" indexes a row's replicas: negative values are visitors, the rest are home rows, one per visitor slice.
    last_replica_index = (
        F.when(F.col("home"), n_visitor_slices.cast("int")).otherwise(0) - 1
    )
    df = df.withColumn("turn", F.explode(F.sequence(-F.col("own"), last_replica_index)))
    is_home = F.col("turn") >= 0
    return df.select(
        *columns,
        (F.col("own") + F.least("turn", F.lit(0))).alias("home_slice"),
        F.when(is_home, F.col("turn"))
        .otherwise(F.col("visiting"))
        .alias("visitor_slice"),
        is_home.alias("home"),
    )
