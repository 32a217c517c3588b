"""Near-duplicate detection for embeddings using an exact range join on the unit sphere.

For unit vectors, a cosine similarity of at least ``t`` is equivalent to a Euclidean distance of at most
``sqrt(2 - 2t)``. Vectors are partitioned by pivots sampled from the data: a vector's home cell is that of its nearest
pivot. By the triangle inequality, it can have a neighbour in another cell only if it lies within that distance of the
cell boundary, and only then is it replicated there (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014). The more
clustered the data, the less replication is needed. Each task partitions its cell again in the same way, which prunes
more pairs without a shuffle.

Partitioning cannot split a large cluster of near-duplicates. Such a cluster gets a pivot at its centre, where the
triangle inequality is used to confirm links rather than prune them; see :mod:`textpulse.llm.balls`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.balls import (
    ROUNDING_MARGIN,
    find_centres,
    assign_to_balls,
    to_unit_vectors,
)
from textpulse.llm.cells import Tile, join_in_cells, bipartite_join_in_cells
from textpulse.llm.components import connected_components, union_pairs
from textpulse.llm.frames import salted_left_join, materialize

_PAIRS_PER_BATCH = 1 << 20
_MAX_CELL_ROWS = 1 << 15
_MAX_CELL_VALUES = 1 << 21
_HOMES_PER_LOCAL_PIVOT = 128
_LINKS_SCHEMA = (
    "copy_key struct<high: long, low: long>, id long, root long, n_links long"
)


def find_embedding_duplicates(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return ``(id_col, n_links, component_id, kept)`` for each row of ``vectors``; other columns are ignored.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold`` and they have the
    same non-null value in the ``within`` column, if given. ``n_links`` counts the other directly linked rows,
    including identical vectors and duplicate rows. ``component_id`` is the minimum id in the connected component,
    and the row with that id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are rows with
    a null id. Vectors of different dimensions are not compared. Rows with the same id share a component.
    ``cell_rows`` limits the home vectors per task, by default based on their dimension. It does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    scope = F.col(within) if within else F.lit(0)
    df = vectors.select(F.col(id_col).cast("long"), scope, vector_col).toDF(
        "id", "scope", "point"
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("scope").isNotNull()
        & F.forall("point", lambda value: F.abs(value) < math.inf)
        & F.exists("point", lambda value: value != 0)
    )
    # Deduplicate identical vectors before the search, then join the results back on a 128-bit hash.
    copy_key = F.struct(
        F.xxhash64("cell", "point").alias("high"),
        F.xxhash64("point", "cell").alias("low"),
    )
    df = df.withColumn(
        "cell", F.to_json(F.struct("scope", F.size("point").alias("size")))
    )
    df = df.withColumn("copy_key", F.when(is_valid, copy_key))
    distinct_df = df.dropna(subset="copy_key").groupBy("copy_key", "cell", "point")
    distinct_df = materialize(
        distinct_df.agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )

    if cell_rows is None:
        (max_dim,) = distinct_df.agg(F.max(F.size("point"))).first()
        cell_rows = min(_MAX_CELL_ROWS, math.ceil(_MAX_CELL_VALUES / (max_dim or 1)))
    links = materialize(_find_links(distinct_df, threshold, cell_rows), "near")
    results = (
        distinct_df.join(
            links.groupBy("copy_key").agg(F.sum("n_links").alias("n_links")),
            "copy_key",
            "left",
        )
        .join(connected_components(links.select("id", "root")), "id", "left")
        .select(
            "copy_key",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return salted_left_join(
        df.select("id", "copy_key"), results, ["copy_key"], "id"
    ).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def route_to_pivots(
    pivots: np.ndarray, unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's nearest pivot and a mask of the pivots whose cells may contain a neighbour."""
    # The distance from x to the boundary between the cells of p and q is (dot(x, p) - dot(x, q)) / |p - q|.
    pivot_distances = np.stack(
        [np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots]
    )
    margins = _cosine_to_radius(threshold) * pivot_distances + ROUNDING_MARGIN
    nearest_pivots = []
    candidate_masks = []
    for batch in np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) * len(pivots) / _PAIRS_PER_BATCH)
    ):
        cosines = batch @ pivots.T
        nearest_pivots.append(cosines.argmax(axis=1))
        candidate_masks.append(
            cosines.max(axis=1, keepdims=True) - cosines <= margins[nearest_pivots[-1]]
        )
    return np.concatenate(nearest_pivots), np.concatenate(candidate_masks)


def _cosine_to_radius(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _find_links(distinct_df: DataFrame, threshold: float, cell_rows: int) -> DataFrame:
    """Return ``(copy_key, id, root, n_links)`` rows: partial link counts per vector and edges to local roots."""

    def route(
        sample: pa.Array, points: pa.Array, n_pivots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return route_to_pivots(
            to_unit_vectors(sample[:n_pivots]), to_unit_vectors(points), threshold
        )

    search = partial(_link_tile, threshold=threshold)
    radius = _cosine_to_radius(threshold)
    if not (centres := find_centres(distinct_df, radius)):
        return join_in_cells(distinct_df, route, search, _LINKS_SCHEMA, cell_rows)

    assigned_df = distinct_df.withColumn("place", assign_to_balls(centres, radius))
    assigned_df = materialize(
        assigned_df.select(*distinct_df.columns, "place.*"), "balls"
    )
    ball_df = assigned_df.dropna(subset="ball").withColumn(
        "cell", F.concat_ws("/", "cell", "ball")
    )
    core_df = ball_df.filter("in_core")
    core_stats = core_df.groupBy("cell").agg(
        F.min("id").alias("root"), F.sum("copies").alias("n_rows")
    )
    core_links = core_df.join(F.broadcast(core_stats), "cell").withColumn(
        "n_links", F.col("n_rows") - F.col("copies")
    )
    boundary_links = bipartite_join_in_cells(
        ball_df.withColumn("home", ~F.col("in_core")), search, _LINKS_SCHEMA, cell_rows
    )
    non_core_links = join_in_cells(
        assigned_df.filter("NOT in_core").select(*distinct_df.columns),
        route,
        search,
        _LINKS_SCHEMA,
        cell_rows,
    )
    return non_core_links.union(boundary_links).union(
        core_links.select(*non_core_links.columns)
    )


def _iter_candidate_blocks(
    tile: Tile, unit_vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of probe and home row indices that cover every possible link in a tile."""
    if not tile.n_homes:
        return
    nearest_pivots, candidate_mask = route_to_pivots(
        unit_vectors[: tile.n_homes : _HOMES_PER_LOCAL_PIVOT], unit_vectors, threshold
    )
    for pivot in np.unique(nearest_pivots[: tile.n_homes]):
        home_idx = np.flatnonzero(nearest_pivots[: tile.n_homes] == pivot)
        probe_idx = tile.first_probe + np.flatnonzero(
            candidate_mask[tile.first_probe :, pivot]
        )
        batch_size = math.ceil(_PAIRS_PER_BATCH / len(home_idx))
        yield from (
            (probe_idx[start : start + batch_size], home_idx)
            for start in range(0, len(probe_idx), batch_size)
        )


def _link_tile(tile: Tile, threshold: float) -> pa.Table:
    """Run the similarity join on one tile, returning each linked vector's link count and root instead of pairs."""
    unit_vectors = to_unit_vectors(tile.rows["point"].combine_chunks())
    copy_counts = tile.rows["copies"].to_numpy()
    n_links = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    for probe_idx, home_idx in _iter_candidate_blocks(tile, unit_vectors, threshold):
        linked = (unit_vectors[probe_idx] @ unit_vectors[home_idx].T >= threshold) & (
            home_idx < probe_idx[:, None]
        )
        has_link = linked.any(axis=1)
        probe_idx = probe_idx[has_link]
        linked = linked[has_link]
        n_links[probe_idx] += linked @ copy_counts[home_idx]
        n_links[home_idx] += np.einsum("p,ph->h", copy_counts[probe_idx], linked)
        # Union one link per probe first: this connects most of a dense cluster, leaving few pairs to enumerate.
        union_pairs(roots, probe_idx, home_idx[linked.argmax(axis=1)])
        rows, columns = np.divmod(
            np.flatnonzero(linked & (roots[probe_idx, None] != roots[home_idx])),
            len(home_idx),
        )
        union_pairs(roots, probe_idx[rows], home_idx[columns])
    ids = tile.rows["id"]
    result = pa.table(
        {
            "copy_key": tile.rows["copy_key"],
            "id": ids,
            "root": ids.take(roots),
            "n_links": n_links,
        }
    )
    return result.filter(n_links > 0)
