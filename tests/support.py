"""Helpers for comparing Spark results with DuckDB's, and for building small tables."""

from __future__ import annotations

import os
import random
import shutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

BASE_DATE = datetime(2024, 3, 10, tzinfo=UTC)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.001'. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_timestamp(
    hours: float = 0, minutes: float = 0, seconds: float = 0
) -> datetime:
    """Return the UTC timestamp at the given offset from ``BASE_DATE``."""
    return BASE_DATE + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files that a local session has on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def text_of(output_dir: Path) -> str:
    """Concatenate the text of the part files in a Spark output directory, in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(pa.timestamp("us"))
            expected_col = expected_col.cast(pa.timestamp("us"))
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query over the same tables."""
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def append_parquet_file(table: pa.Table, output_dir: Path) -> None:
    """Write the next numbered Parquet part file, with a later modification time than the previous parts."""
    output_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(output_dir.iterdir()))
    path = output_dir / f"part-{part_no:03}.parquet"
    pq.write_table(table, path)
    os.utime(path, (BASE_DATE.timestamp() + part_no,) * 2)


def copy_with_modified_columns(
    data_dir: str,
    output_dir: Path,
    table_name: str,
    **transforms: Callable[[pa.Table], object],
) -> str:
    """Copy a data directory, recomputing the given columns of one table."""
    shutil.copytree(
        data_dir, output_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    ).chmod(0o755)
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    values = {
        column: transforms[column](table) if column in transforms else table[column]
        for column in table.column_names
    }
    pq.write_table(pa.table(values, table.schema), output_dir / f"{table_name}.parquet")
    return str(output_dir)


def negated_weights(units: pa.Table) -> list[list[float]]:
    """Negate the saved weights to turn accurate classifiers into inaccurate ones."""
    return [[-weight for weight in weights] for weights in units["weights"].to_pylist()]


@contextmanager
def default_parallelism(spark: SparkSession, cores: int) -> Iterator[None]:
    """Temporarily set ``spark.default.parallelism`` on the running session to simulate the given core count."""
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.default.parallelism", str(cores))
    try:
        assert spark.sparkContext.defaultParallelism == cores
        yield
    finally:
        conf.remove("spark.default.parallelism")


def generate_separable_posts(count: int) -> list[tuple[int, str | None, str | None]]:
    """Generate ``(item_id, sentiment, text)`` rows whose classes are separable by vocabulary, plus a few edge cases."""
    rng = random.Random(count)
    shared_words = [f"plain{i}" for i in range(8)]
    words_by_class = [[f"{prefix}{i}" for i in range(8)] for prefix in ("sad", "glad")]
    posts = []
    for item_id in range(count):
        words = rng.choices(words_by_class[item_id % 2], k=5) + rng.choices(
            shared_words, k=3
        )
        posts.append(
            (item_id, str(item_id % 2), " ".join(rng.sample(words, len(words))))
        )
    return [
        *posts,
        (-1, "1", None),
        (-2, " 0", ""),
        (-3, "unsure", "glad1"),
        (-4, None, "sad1"),
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
