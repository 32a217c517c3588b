"""Shared DataFrame utilities for the corpus operators: materialized intermediate tables and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.runtime import new_scratch_path, session_setting
from textpulse.sources.folders import NO_CHECKSUM_OPTIONS

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        df.write.options(**NO_CHECKSUM_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the useful number of salt buckets for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a bucket from 0 to ``n_buckets - 1``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_buckets)).cast("int")


def index_array(n: Column) -> Column:
    """Return an array of the indices 0 to ``n - 1``, or an empty array if ``n`` is 0."""
    return F.transform(F.array_repeat(F.lit(0), n.cast("int")), lambda _, index: index)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``df``, whose keys may be arbitrarily skewed, with ``lookup_df``, which has one row per key.

    Rows are salted by the ``salt_by`` column, and each lookup row is replicated only to the salts present for its key.
    ``df`` is evaluated twice, so it should be cheap to compute.
    """
    salted_df = df.withColumn(
        "salt", hash_bucket(get_shuffle_partitions(df.sparkSession), salt_by)
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], "left").drop("salt")


def filter_kept_rows(
    docs: DataFrame, keep_flags: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` by the per-row ``(id_col, kept)`` flags in ``keep_flags``, preserving all columns.

    An id is dropped if none of its flags is true, and rows are deduplicated on id and text. Rows with a null id are
    always kept. The affected ids are materialized so that Spark knows their size and can avoid shuffling the text
    when they are small enough to broadcast.
    """
    flags_by_id = (
        keep_flags.dropna(subset=id_col)
        .groupBy(id_col)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    )
    flagged_ids = materialize(
        flags_by_id.filter("NOT kept OR n > 1").drop("n"), "flagged-ids"
    )
    result_df = docs.join(flagged_ids, id_col, "left_anti")
    if not (duplicate_ids := flagged_ids.filter("kept")).isEmpty():
        result_df = result_df.union(
            docs.join(duplicate_ids, id_col, "left_semi").dropDuplicates(
                [id_col, text_col]
            )
        )
    return result_df.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))
