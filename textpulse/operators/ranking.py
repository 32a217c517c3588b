"""Skew-resistant ranking that avoids shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.runtime import broadcast_if_small, materialize

# Up to these limits, each task keeps only its local top N rows (per group or overall) before the shuffle.
MAX_GROUP_DEPTH = 1_000
MAX_TABLE_DEPTH = 20_000


def count_desc_order(
    count_col: str = "n", tiebreaker_col: str = "word"
) -> list[Column]:
    """Return the sort order used by all word rankings: count descending, with ties broken in byte order."""
    return [F.desc(count_col), F.asc(tiebreaker_col)]


def rank_all(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` within each group and return the rows sorted by group and rank.

    Rows are range-partitioned, so a large group can span tasks. A row's rank is its position in its partition
    plus its group's row count in earlier partitions, so the window only processes one count per partition.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    join_keys = [*within, "_range"]
    partition_stats = sorted_df.groupBy(join_keys).agg(
        F.count("*").alias("size"), F.min("_position").alias("start")
    )
    preceding_row_count = F.sum("size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("size")
    offsets = partition_stats.select(
        *join_keys, (preceding_row_count - F.col("start") + 1).alias("_shift")
    )
    columns = [*df.columns, (F.col("_position") + F.col("_shift")).alias("rank")]

    broadcast_offsets = broadcast_if_small(offsets)
    if broadcast_offsets is None:
        return (
            sorted_df.join(offsets, join_keys).select(columns).orderBy(*within, "rank")
        )
    # A broadcast join preserves partitioning and row order, which avoids a second sort.
    return sorted_df.join(broadcast_offsets, join_keys).select(columns)


def rank_top_n(
    df: DataFrame,
    order_by: Sequence[Column],
    depth: int | None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the top ``depth`` rows of each group, or all rows if ``depth`` is ``None``, and add their ``rank``."""
    if depth is None:
        return rank_all(df, order_by, within)
    if depth < 1:
        raise ValueError(f"depth must be positive, not {depth}")
    if depth > (MAX_GROUP_DEPTH if within else MAX_TABLE_DEPTH):
        return rank_all(df, order_by, within).filter(F.col("rank") <= depth)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if not within:
        return df.orderBy(*order_by).limit(depth).withColumn("rank", rank)
    return df.withColumn("rank", rank).filter(F.col("rank") <= depth)
