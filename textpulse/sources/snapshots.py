"""Topic snapshots: text files of ``(count,word)`` lines in rank order, partitioned by window end.

The partition value is the window end in Unix seconds, as in ``window_end=1709186460``. A large snapshot is split
into several files, whose names sort in rank order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators.ranking import count_desc_order, rank_all
from textpulse.runtime import materialize, create_empty_df
from textpulse.sources import folders
from textpulse.sources.csv_files import csv_reader, csv_writer

SNAPSHOT_SCHEMA = "window_end timestamp, word string, n bigint"


def _format_line() -> Column:
    return F.concat(
        F.lit("("), F.col("n").cast("string"), F.lit(","), F.col("word"), F.lit(")")
    ).alias("value")


def _parse_line() -> list[Column]:
    fields = F.btrim(F.col("value"), F.lit("()"))
    return [
        F.substring_index(fields, ",", -1).alias("word"),
        F.substring_index(fields, ",", 1).cast("long").alias("n"),
    ]


def write_ranked_list(ranked: DataFrame, output_dir: str, name: str) -> None:
    """Write sorted ``(word, n)`` rows to ``<output_dir>/<name>``, overwriting any existing list."""
    ranked.select(_format_line()).write.mode("overwrite").text(f"{output_dir}/{name}")


def write_snapshots(counts: DataFrame, snapshots_dir: str) -> None:
    """Write ``(window_end, word, n)`` rows as snapshots of any size, overwriting only the affected partitions."""
    # Materialize first: range partitioning reads its input twice, once to sample the partition bounds.
    _write_by_window(
        materialize(counts).repartitionByRange("window_end", *count_desc_order()),
        snapshots_dir,
    )


def write_small_snapshots(counts: DataFrame, snapshots_dir: str, n_tasks: int) -> None:
    """Write top-N snapshots like :func:`write_snapshots`, but each from one task, as file count dominates the cost."""
    _write_by_window(
        counts.repartition(n_tasks, F.unix_seconds("window_end")), snapshots_dir
    )


def _write_by_window(counts: DataFrame, snapshots_dir: str) -> None:
    with_unix_seconds = counts.withColumn("window_end", F.unix_seconds("window_end"))
    sorted_counts = with_unix_seconds.sortWithinPartitions(
        "window_end", *count_desc_order()
    )
    writer = (
        sorted_counts.select(_format_line(), "window_end")
        .write.partitionBy("window_end")
        .options(**folders.NO_CHECKSUM_OPTIONS)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        snapshots_dir
    )


def snapshot_name(window_end_minute: int) -> str:
    """Return the partition directory name for a window end given in minutes since the Unix epoch."""
    return f"window_end={60 * window_end_minute}"


def read_ranked_list(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a ranked list as ``(word, n)`` rows."""
    return spark.read.text(f"{output_dir}/{name}").select(*_parse_line())


def read_snapshots(spark: SparkSession, snapshots_dir: str) -> DataFrame:
    """Read all snapshots as ``(window_end, word, n)`` rows."""
    if not folders.holds(spark, snapshots_dir, "window_end=*"):
        return create_empty_df(spark, SNAPSHOT_SCHEMA)
    reader = spark.read.format("text").schema("value string, window_end bigint")
    window_end = F.timestamp_seconds("window_end").alias("window_end")
    return folders.load_directory_tree(spark, reader, snapshots_dir).select(
        window_end, *_parse_line()
    )


def consolidate_snapshots(
    spark: SparkSession, snapshots_dir: str, output_dir: str
) -> DataFrame:
    """Combine all snapshots into ``<output_dir>/topics.csv`` and read the result back.

    The columns are ``window_end, word, n, rank``. Windows overlap, so counts are never summed across them.
    """
    path = f"{output_dir}/topics.csv"
    ranked = rank_all(
        materialize(read_snapshots(spark, snapshots_dir)),
        count_desc_order(),
        within=["window_end"],
    )
    csv_writer(ranked, header=True).save(path)
    return csv_reader(
        spark, f"{SNAPSHOT_SCHEMA}, rank bigint", header=True, multi_line=False
    ).load(path)
