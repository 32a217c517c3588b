"""Streaming job that reads one feed and writes trending topics and four prediction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.clock import parse_log_minute, minute_to_timestamp
from textpulse.functions.labels import POSITIVE
from textpulse.ml.releases import load_models
from textpulse.ml.serving import SentimentModels
from textpulse.operators.topics import DEFAULT_TOP_N, default_stop_words
from textpulse.runtime import cached, run_concurrently
from textpulse.sources.feeds import can_replay, open_feed
from textpulse.streaming.job import BATCH_INTERVAL, BatchwiseJob
from textpulse.streaming.sentiment import PredictionLogs
from textpulse.streaming.topics import TrendingTopics


class Analyzer(BatchwiseJob):
    """Runs :class:`PredictionLogs` and :class:`TrendingTopics` from a single streaming query.

    Two queries would read the source twice and, with a socket source, receive different posts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        models: SentimentModels,
        stop_words: DataFrame,
        depth: int | None = DEFAULT_TOP_N,
        max_lateness: int | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self.sentiment = PredictionLogs(spark, output_dir, models)
        self.topics = TrendingTopics(
            spark, output_dir, stop_words, depth, max_lateness=max_lateness
        )
        self.tables = self.topics.tables

    def process(self, batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda job: job.process(batch, batch_no),
                (self.sentiment, self.topics),
            )

    def result(self) -> DataFrame:
        """Summarize the written output per minute and model: post count, positive count and top topic."""
        sentiment_counts = (
            self.sentiment.result()
            .groupBy("year", "logged_time", "model")
            .agg(
                F.count("*").alias("n_posts"),
                F.count_if(F.col("prediction") == POSITIVE).alias("n_positive"),
            )
            .withColumn(
                "batch_end",
                minute_to_timestamp(
                    parse_log_minute(F.col("year"), F.col("logged_time"))
                ),
            )
        )
        top_topics = (
            self.topics.result()
            .filter("rank = 1")
            .toDF("batch_end", "rank", "top_word", "top_count")
        )
        return sentiment_counts.join(top_topics, "batch_end", "left").select(
            "batch_end", "model", "n_posts", "n_positive", "top_word", "top_count"
        )


def run_analyzer(
    spark: SparkSession,
    source: str,
    model_dir: str,
    output_dir: str,
    stop_words: DataFrame | None = None,
    depth: int | None = DEFAULT_TOP_N,
    interval: str | None = BATCH_INTERVAL,
    max_lateness: int | None = None,
) -> Analyzer:
    """Load the saved models and analyze a feed until stopped or, with no ``interval``, until no input remains.

    ``source`` is ``socket://HOST:PORT``, ``lines:PATH``, or a path to Parquet posts. ``depth`` and
    ``max_lateness`` are passed to :class:`TrendingTopics`.
    """
    stop_words = default_stop_words(spark) if stop_words is None else stop_words
    feed = open_feed(spark, source)
    job = Analyzer(
        spark,
        output_dir,
        load_models(spark, model_dir),
        stop_words,
        depth,
        max_lateness,
    )
    if interval is None:
        return job.catch_up(feed, can_replay(source))
    job.start(feed, interval, can_replay(source)).awaitTermination()
    return job
