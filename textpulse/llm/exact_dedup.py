"""Exact deduplication using most-significant-digit radix partitioning. Texts are compared by bytes, not by hash.

All texts start in one group. Each pass splits the open (unresolved) groups by their next digit, a chunk of bytes. A
group is closed once it has a single member or its texts are fully consumed. Only the unread bytes of open groups carry
over to the next pass, and the digit width grows each pass so that long duplicates need few passes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.frames import (
    hash_bucket,
    filter_kept_rows,
    get_shuffle_partitions,
    materialize,
)
from textpulse.llm.texts import single_spaced

DIGIT_GROWTH = 16
MAX_DIGIT_BYTES = 1 << 26

_ROWS_PER_SALT = 16


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = single_spaced,
    derive: Mapping[str, Callable[[Column], Column]] | None = None,
    first_digit_bytes: int = 128,
) -> DataFrame:
    """Return ``(id_col, keep_id, group_size, kept)`` for each row of ``docs``; other columns are ignored.

    Texts are duplicates if they are identical after ``normalize``; null is treated as empty. ``keep_id`` is the
    minimum id in a duplicate group, and ``group_size`` is its row count, including repeated rows. All rows with that
    id or a null id are marked as kept. ``derive`` defines extra columns to compute from the normalized text.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit must have at least one byte")
    derive = derive or {}
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(normalize(F.col(text_col)), F.lit("")).alias("text"),
    )
    df = texts.select(
        F.struct(
            "id",
            *(
                derive_fn(F.col("text")).alias(f"of_{name}")
                for name, derive_fn in derive.items()
            ),
        ).alias("row"),
        F.lit(0).cast("long").alias("group"),
        F.lit(get_shuffle_partitions(docs.sparkSession)).alias("n_salts"),
        F.col("text").cast("binary").alias("unread"),
    )
    resolved_dfs, digit_bytes = [], first_digit_bytes
    while not resolved_dfs or not df.isEmpty():
        df = materialize(_split_groups(df, digit_bytes), "radix-pass")
        resolved_dfs.append(df.filter(~F.col("open")))
        df = df.filter("open")
        digit_bytes = min(DIGIT_GROWTH * digit_bytes, MAX_DIGIT_BYTES)
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        F.col("row.id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("row.id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        *(F.col("row")[f"of_{name}"].alias(name) for name in derive),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **kwargs
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns. Repeated rows are deduplicated."""
    return filter_kept_rows(
        docs,
        find_exact_duplicates(docs, id_col=id_col, text_col=text_col, **kwargs),
        id_col,
        text_col,
    )


def _split_groups(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Run one radix pass. Large groups are salted to spread the join with their subgroups across tasks."""
    df = df.select(
        "row",
        "group",
        hash_bucket(F.col("n_salts"), "row.id").alias("salt"),
        F.substring("unread", 1, digit_bytes).alias("digit"),
        F.substr("unread", F.lit(digit_bytes + 1)).alias("unread"),
    )
    subgroups = df.groupBy("group", "digit").agg(
        F.min("row.id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.collect_set("salt").alias("salts"),
    )
    # Materialize the subgroup ids before using them so that a task retry cannot reassign them.
    candidate_groups = materialize(
        subgroups.filter("group_size > 1").withColumn(
            "subgroup", F.monotonically_increasing_id()
        ),
        "digits",
    )
    candidate_groups = candidate_groups.withColumn("salt", F.explode("salts")).drop(
        "salts"
    )
    is_open = F.col("subgroup").isNotNull() & (F.length("digit") == digit_bytes)
    return df.join(candidate_groups, ["group", "digit", "salt"], "left").select(
        "row",
        F.col("subgroup").alias("group"),
        F.least(
            F.ceil(F.col("group_size") / _ROWS_PER_SALT),
            F.lit(get_shuffle_partitions(df.sparkSession)),
        ).alias("n_salts"),
        F.when(is_open, F.col("unread")).alias("unread"),
        F.coalesce("keep_id", "row.id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        is_open.alias("open"),
    )
