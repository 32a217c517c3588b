"""Find large, dense clusters of vectors, where the triangle inequality alone implies most neighbour pairs.

Two vectors are neighbours if their distance is at most ``r``. Vectors within ``r / 2`` of a centre (its *core*) are all
neighbours. Any other vector can neighbour a core vector only if it is within ``3r / 2`` of the centre (its *ball*).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDING_MARGIN = 1e-7

# A cluster needs at least MIN_SAMPLED points in the sample to get a centre, so there are at most 256 centres.
SAMPLE_ROWS, MIN_SAMPLED = 2048, 8

CentresByCell = dict[str, np.ndarray]
"""Maps each cell to a matrix of centres whose balls do not overlap. Cells without centres are omitted."""


def to_unit_vectors(points: pa.Array) -> np.ndarray:
    """L2-normalize vectors into the rows of a matrix. They must be finite, non-zero and of equal dimension."""
    matrix = points.flatten().to_numpy().astype(np.float64).reshape(len(points), -1)
    # Scaling by a power of two is lossless, and prevents overflow or underflow when squaring.
    np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def find_centres(points_df: DataFrame, radius: float) -> CentresByCell:
    """Find dense cluster centres in a sample of ``(cell, point)`` rows. Missing a cluster only affects performance."""
    sample = (
        points_df.select("cell", "point")
        .orderBy(F.xxhash64("point"))
        .limit(SAMPLE_ROWS)
        .toArrow()
    )
    counts = sample.group_by("cell").aggregate([([], "count_all")])
    centres = {}
    for cell in counts.filter(pc.field("count_all") >= MIN_SAMPLED)["cell"].to_pylist():
        unit_vectors = to_unit_vectors(
            sample.filter(pc.field("cell") == cell)["point"].combine_chunks()
        )
        if cell_centres := _greedy_cluster_centroids(unit_vectors, radius):
            centres[cell] = np.stack(cell_centres)
    return centres


def assign_to_balls(centres: CentresByCell, radius: float) -> Column:
    """For each ``(cell, point)``, return its ``ball`` index within the cell (null if none) and an ``in_core`` flag."""

    @F.arrow_udf("struct<ball: int, in_core: boolean>")
    def assign_batch(cells: pa.Array, points: pa.Array) -> pa.Array:
        nearest = np.zeros(len(cells), np.int32)
        distances = np.full(len(cells), np.inf)
        for cell in centres.keys() & cells.unique().to_pylist():
            indices = np.flatnonzero(pc.equal(cells, cell))
            cell_centres = centres[cell]
            unit_vectors = to_unit_vectors(points.take(indices))
            nearest[indices] = (
                (cell_centres**2).sum(axis=1) - 2 * unit_vectors @ cell_centres.T
            ).argmin(axis=1)
            distances[indices] = np.linalg.norm(
                unit_vectors - cell_centres[nearest[indices]], axis=1
            )
        ball_ids = pa.array(nearest, mask=distances > 1.5 * radius + ROUNDING_MARGIN)
        return pa.StructArray.from_arrays(
            [ball_ids, distances < 0.5 * radius - ROUNDING_MARGIN], ["ball", "in_core"]
        )

    return assign_batch("cell", "point")


def _greedy_cluster_centroids(
    unit_vectors: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Repeatedly remove the largest neighbourhood, keeping its centroid unless its ball overlaps an earlier one."""
    adjacency = 2 - 2 * unit_vectors @ unit_vectors.T <= radius**2
    centroids = []
    degrees = adjacency.sum(axis=1)
    while degrees.max() >= MIN_SAMPLED:
        cluster = np.flatnonzero(adjacency[degrees.argmax()])
        centroid = unit_vectors[cluster].mean(axis=0)
        if all(
            np.linalg.norm(centroid - other) > 3 * (radius + ROUNDING_MARGIN)
            for other in centroids
        ):
            centroids.append(centroid)
        degrees -= adjacency[:, cluster].sum(axis=1)
        adjacency[:, cluster] = False
    return centroids
