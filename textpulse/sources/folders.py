"""Path and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from textpulse.runtime import session_setting

# Writer options for outputs with many small files. On a local or mounted disk, Hadoop writes a checksum file for
# every data file, which doubles the file count; other file systems are not affected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def _glob_status(
    spark: SparkSession, base_dir: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def holds(spark: SparkSession, base_dir: str, pattern: str) -> bool:
    """Return whether any path under ``base_dir`` matches the glob pattern."""
    return bool(_glob_status(spark, base_dir, pattern))


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """List the paths under ``base_dir`` that match the glob pattern."""
    return [
        status.getPath().toString() for status in _glob_status(spark, base_dir, pattern)
    ]


def load_directory_tree(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> DataFrame:
    """Load a tree of many small directories with limited partition discovery parallelism.

    By default, Spark lists such a tree with one task per directory, which costs more than reading the data.
    A few tasks per core are enough.
    """
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    with session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_tasks
    ):
        return reader.load(path)
