"""Streaming job that archives the raw feed, so that topic counting and scoring can be replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from textpulse.functions.clock import hour_start, hour_to_timestamp, format_utc_minute
from textpulse.sources.tables import SCHEMAS
from textpulse.streaming.job import StreamJob


class FeedArchive(StreamJob):
    """Appends every received record unchanged to Parquet partitions such as ``archive/arrival_hour=2024-02-29T06``.

    Spark's file sink commits each batch to a metadata log next to the data, so readers see every record exactly once.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.archive_dir = f"{output_dir}/archive"

    def _writer(self, stream: DataFrame, first_batch_no: int) -> DataStreamWriter:
        if first_batch_no:
            raise ValueError(
                "the file sink skips batch numbers it has seen, so a new checkpoint needs a new folder"
            )
        arrival_hour = F.translate(
            F.substring(format_utc_minute(F.col("received_at")), 1, 13), " ", "T"
        )
        writer = stream.withColumn("arrival_hour", arrival_hour).writeStream.format(
            "parquet"
        )
        return writer.partitionBy("arrival_hour").option("path", self.archive_dir)

    def posts(self) -> DataFrame:
        """Read the archived records."""
        return self.spark.read.schema(
            f"{SCHEMAS['stream_posts']}, arrival_hour string"
        ).parquet(self.archive_dir)

    def result(self) -> DataFrame:
        """Count the archived rows, distinct posts, null texts and text bytes per arrival hour."""
        return (
            self.posts()
            .withColumns(
                {
                    "hour_start": hour_to_timestamp(hour_start(F.col("received_at"))),
                    "size": F.octet_length("text"),
                }
            )
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("post_id").alias("n_posts"),
                F.count_if(F.col("size").isNull()).alias("n_null_texts"),
                F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"),
            )
        )
