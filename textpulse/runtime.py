"""Spark session utilities for all jobs: shared scratch space, checkpointing and bounded collects."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000

_MAX_TASKS_PER_SPLIT = 64


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session may omit the setting; it then uses a temporary directory that is deleted when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="textpulse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_shared_dir(spark)}/textpulse/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with :func:`materialize`, then delete the shuffle files used to compute them.

    Spark keeps shuffle files until the driver runs garbage collection, so they accumulate in iterative jobs.
    """
    projected = rows.select("*")
    checkpointed = materialize(projected)
    projected.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across cores before expensive text processing, unless it has enough splits."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(n_cores, n_splits * _MAX_TASKS_PER_SPLIT))
        if 0 < 2 * n_splits <= n_cores
        else df
    )


def compute_shard_count(
    data_size: int, base_shard_size: int, max_shard_size: int
) -> int:
    """Compute the number of training shards from data size alone, so that a model does not depend on the cluster.

    Shard count and shard size both grow with the square root of ``data_size``, until shards reach ``max_shard_size``.
    """
    return max(
        1,
        math.ceil(math.sqrt(data_size / base_shard_size)),
        math.ceil(data_size / max_shard_size),
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from plans without running a task."""
    return spark.createDataFrame([], schema).limit(0)


def _collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return ``None`` if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame. Raise ``ValueError`` instead of truncating it if it exceeds ``max_rows``."""
    table = _collect_if_small(rows, max_rows)
    if table is None:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Compute a narrow DataFrame and mark it for broadcast, or return ``None`` if it has too many rows.

    Spark cannot estimate the size of an aggregate in advance. Without the hint, it shuffles the other side of the
    join on the aggregate's low-cardinality keys before it learns the actual size.
    """
    table = _collect_if_small(rows, MAX_BROADCAST_ROWS)
    return (
        None
        if table is None
        else F.broadcast(rows.sparkSession.createDataFrame(table, rows.schema))
    )


def broadcast_or_materialize(rows: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join: broadcast it if it is small, otherwise checkpoint it for a shuffle join."""
    broadcast_df = broadcast_if_small(rows)
    return materialize(rows) if broadcast_df is None else broadcast_df


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply ``func`` to each item in a thread pool, for work that leaves cores idle, such as iterative fits."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap the function separately for each item, so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
