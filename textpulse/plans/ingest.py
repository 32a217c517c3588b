"""Jobs that ingest labelled posts and pretrained vectors and export them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.runtime import new_scratch_path, spread
from textpulse.sources.dataset import export_dataset
from textpulse.sources.labelled_lines import ingest_lines
from textpulse.sources.tables import read_table
from textpulse.sources.vector_file import ingest_vector_lines


def training_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled and unlabelled posts to a CSV dataset directory and read them back losslessly.

    Returns one row per ``source`` and ``item_id``. Labels and texts are unchanged, except that empty strings become null.
    """
    dataset = export_dataset(
        spark, data_dir, f"{output_dir or new_scratch_path(spark, 'export')}/dataset"
    )
    train, test = (
        dataset.read(split).select(F.lit(split).alias("source"), "*")
        for split in ("train", "test")
    )
    return train.unionByName(test, allowMissingColumns=True).withColumnRenamed(
        "text", "sentiment_text"
    )


def labelled_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw Latin-1 CSV lines into typed labelled posts and quarantine invalid lines with a rejection reason.

    Returns one row per ``line_id`` with its ``status``. Only 'ok' rows have ``item_id``, ``label`` and ``text`` set.
    """
    lines = spread(read_table(spark, data_dir, "labelled_lines"))
    return ingest_lines(lines, output_dir or new_scratch_path(spark, "ingest"))


def word_vector_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the pretrained word-vector file into a table with one vector per word.

    Keeps the last valid line (a word followed by 200 finite numbers) for each word. Invalid lines are quarantined.
    """
    lines = spread(read_table(spark, data_dir, "vector_lines"))
    return ingest_vector_lines(lines, output_dir or new_scratch_path(spark, "vectors"))
