"""Connected components: in-memory union-find within a task, and a distributed algorithm for edge tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.frames import hash_bucket, get_shuffle_partitions, materialize


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. Invariant: ``roots[i]`` is the minimum of the set containing ``i``."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for each id in the two-column ``edges_df``, except each component's minimum id.

    In each iteration, every node picks its smallest neighbour as its parent and is relinked to its grandparent, while
    other edges move to their endpoints' parents, until only stars remain (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). The edge count never grows, and path lengths halve in each iteration.
    """
    edges_df = materialize(
        _canonicalize_edges(
            edges_df.toDF("one", "other").withColumn("moved", F.lit(True))
        ),
        "links",
    )
    while not edges_df.filter("moved").isEmpty():
        edges_df = materialize(_contract_edges(edges_df), "links")
    return edges_df.select(
        F.col("high").alias("id"), F.col("low").alias("component_id")
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return (
        edges_df.filter(F.col("one") != F.col("other"))
        .groupBy(*endpoints)
        .agg(F.bool_or("moved").alias("moved"))
    )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    # Salt the edges to avoid skew from high-degree nodes. Each node's parent is replicated to the salts its edges use.
    edges_df = edges_df.select(
        "high",
        "low",
        hash_bucket(get_shuffle_partitions(edges_df.sparkSession), "high", "low").alias(
            "salt"
        ),
    )
    parents_df = (
        edges_df.select(F.explode(F.array("high", "low")).alias("node"), "low", "salt")
        .groupBy("node")
        .agg(F.min("low").alias("parent"), F.collect_set("salt").alias("salts"))
        .select("node", "parent", F.explode("salts"))
    )
    edges_df = edges_df.join(
        parents_df.toDF("high", "high_parent", "salt"), ["high", "salt"]
    )
    edges_df = edges_df.join(
        parents_df.toDF("low", "low_parent", "salt"), ["low", "salt"]
    )
    is_parent_edge = F.col("low") == F.col("high_parent")
    return _canonicalize_edges(
        edges_df.select(
            F.when(is_parent_edge, F.col("high"))
            .otherwise(F.col("high_parent"))
            .alias("one"),
            F.col("low_parent").alias("other"),
            (~is_parent_edge | (F.col("low") != F.col("low_parent"))).alias("moved"),
        )
    )
