"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.support import sample_dir
from textpulse.runtime import create_small_df
from textpulse.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with a half-hour UTC offset and a DST transition on the test date."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles run across multiple tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _copy_sample_data(output_dir: Path, transform) -> str:
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""

    def append_edge_case_rows(name: str, table: pa.Table) -> pa.Table:
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in odd_rows.ROWS_BY_TABLE.get(name, ())
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

    return _copy_sample_data(tmp_path_factory.mktemp("tables"), append_edge_case_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory where all tables are empty except the saved models and stop words."""
    output_dir = tmp_path_factory.mktemp("empty")
    return _copy_sample_data(
        output_dir,
        lambda name, table: (
            table.slice(0, 0) if name in odd_rows.ROWS_BY_TABLE else table
        ),
    )
