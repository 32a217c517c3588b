"""Streaming monitors that detect feed health issues and signal when models need retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.clock import (
    MINUTES_PER_DAY,
    delay_seconds,
    hour_start,
    hour_to_timestamp,
    minute_end,
    minute_to_timestamp,
    invalid_timestamp_reason,
)
from textpulse.functions.text import classifier_tokens
from textpulse.operators import verdicts
from textpulse.operators.ranking import MAX_TABLE_DEPTH, count_desc_order, rank_top_n
from textpulse.operators.words import explode_tokens
from textpulse.runtime import broadcast_if_small, materialize
from textpulse.sources.keyed_table import Partitioning, summed_by
from textpulse.streaming.job import BatchwiseJob


class FeedHealthMonitor(BatchwiseJob):
    """Tracks per-minute feed metrics: volume, undated and late posts, and outages."""

    columns = ("posted_at", "received_at")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        schema = "minute bigint, n_rows bigint, n_undated bigint, n_late bigint, max_delay_seconds double"
        self.minutes = self._table(
            "minutes", schema, self._merge, Partitioning("minute", MINUTES_PER_DAY)
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        posted_at = F.col("posted_at")
        received_at = F.col("received_at")
        invalid_reason = invalid_timestamp_reason(posted_at, received_at)
        post_metrics_df = batch_df.select(
            minute_end(received_at).alias("minute"),
            F.lit(1).alias("n_rows"),
            invalid_reason.eqNullSafe("undated").cast("int").alias("n_undated"),
            invalid_reason.eqNullSafe("late").cast("int").alias("n_late"),
            delay_seconds(posted_at, received_at).alias("max_delay_seconds"),
        )
        self.minutes.upsert(self._merge(post_metrics_df), batch_no)

    def result(self) -> DataFrame:
        """Return one row per minute that has posts, including the number of preceding idle minutes."""
        # The unpartitioned window only processes one row per minute, regardless of feed volume.
        idle_minutes = F.coalesce(
            F.col("minute") - F.lag("minute").over(Window.orderBy("minute")) - 1,
            F.lit(0),
        )
        batch_end = minute_to_timestamp(F.col("minute")).alias("batch_end")
        return (
            self.minutes.read()
            .select(batch_end, "*", idle_minutes.alias("idle_minutes_before"))
            .drop("minute")
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_rows", "n_undated", "n_late")
        ]
        return df.groupBy("minute").agg(
            *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
        )


class VocabularyDriftMonitor(BatchwiseJob):
    """Tracks the feed's hourly out-of-vocabulary rate against ``known_words``, a feature model's vocabulary.

    The counts table has one row per hour and unknown word, plus one row per hour with a null word that aggregates
    the remaining counts.
    """

    columns = ("post_id", "received_at", "text")
    # Rows with the same key are duplicates. The text hash distinguishes posts when the feed has no IDs.
    _POST_KEY = ("post_id", "received_at", "text_hash")

    def __init__(
        self, spark: SparkSession, output_dir: str, known_words: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.known_words = known_words.select("word", F.lit(True).alias("known"))
        self._few_known_words = broadcast_if_small(self.known_words)
        schema = "hour bigint, unknown string, n_rows bigint, n_blind bigint, n_tokens bigint"
        self.counts = self._table(
            "counts", schema, summed_by("hour", "unknown"), Partitioning("hour", 6)
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        # Prepend a null sentinel token so that posts can be counted after the explode. A single pass over the text
        # counts unknown tokens per word and known tokens per post, which identifies posts with none (n_blind).
        tokens_with_sentinel = F.array_prepend(
            classifier_tokens(F.col("text")), F.lit(None).cast("string")
        )
        posts_df = batch_df.withColumns(
            {"hour": hour_start(F.col("received_at")), "text_hash": F.xxhash64("text")}
        )
        words_df = self._mark_known(
            explode_tokens(posts_df, tokens_with_sentinel, "hour", *self._POST_KEY)
        )
        is_unknown = F.col("word").isNotNull() & F.col("known").isNull()
        unknown_word_col = F.when(is_unknown, F.col("word")).alias("unknown")
        post_key_cols = [
            F.when(~is_unknown, F.col(name)).alias(name) for name in self._POST_KEY
        ]
        n_rows = F.count_if(F.col("word").isNull())
        counts_df = words_df.groupBy("hour", unknown_word_col, *post_key_cols).agg(
            n_rows.alias("n_rows"),
            F.when(F.count("known") == 0, n_rows).otherwise(0).alias("n_blind"),
            F.count("word").alias("n_tokens"),
        )
        self.counts.upsert(self.counts.merge(counts_df.drop(*self._POST_KEY)), batch_no)

    def _mark_known(self, words_df: DataFrame) -> DataFrame:
        """Add a ``known`` flag. If the vocabulary is too large to broadcast, broadcast the batch's top words."""
        if self._few_known_words is not None:
            return words_df.join(self._few_known_words, "word", "left")
        counts_df = words_df.groupBy("word").agg(F.count("*").alias("n"))
        top_words_df = rank_top_n(counts_df, count_desc_order(), MAX_TABLE_DEPTH).join(
            self.known_words, "word", "left"
        )
        flagged_df = words_df.join(
            F.broadcast(materialize(top_words_df.drop("n"))), "word", "left"
        )
        is_rare = F.col("word").isNotNull() & F.col("rank").isNull()
        rare_words_df = (
            flagged_df.filter(is_rare)
            .drop("known")
            .join(self.known_words, "word", "left")
        )
        return flagged_df.filter(~is_rare).unionByName(rare_words_df).drop("rank")

    def result(self) -> DataFrame:
        """Return hourly vocabulary drift metrics.

        These are the row and token counts, the count and share of unknown tokens, the number of rows with no known
        token, and the most frequent unknown word.
        """
        is_unknown = F.col("unknown").isNotNull()
        n_unknown = F.sum(F.when(is_unknown, F.col("n_tokens")).otherwise(0))
        top_unknown = F.min(
            F.when(is_unknown, F.struct(-F.col("n_tokens"), "unknown"))
        )["unknown"]
        return (
            self.counts.read()
            .groupBy(hour_to_timestamp(F.col("hour")).alias("hour_start"))
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_tokens").alias("n_tokens"),
                n_unknown.alias("n_unknown"),
                F.try_divide(n_unknown, F.sum("n_tokens")).alias("unknown_share"),
                F.sum("n_blind").alias("n_blind"),
                top_unknown.alias("top_unknown"),
            )
        )


class AccuracyMonitor(BatchwiseJob):
    """Incrementally updates each deployed classifier's accuracy as manual labels are added or revised.

    A batch only affects the posts it labels: their previous ground truth is retracted from the hourly counts and
    the updated ground truth is added. Predictions are extracted from the log once, on the first batch. Predictions
    and ground truth are partitioned by post ID range, so a batch reads only the partitions containing its posts.
    """

    columns = ("label_id", "post_id", "labelled_at", "label", "text")

    def __init__(
        self, spark: SparkSession, output_dir: str, prediction_log: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.prediction_log = prediction_log
        post_partitioning = Partitioning.by_id_range("post_id")
        self.truths = self._table(
            "truths", verdicts.TRUTH_SCHEMA, verdicts.truths, post_partitioning
        )
        self.verdicts = self._table(
            "verdicts",
            verdicts.VERDICT_SCHEMA,
            lambda df: df.distinct(),
            post_partitioning,
        )
        schema = "model string, hour bigint, n bigint, n_correct bigint"
        self.tallies = self._table(
            "tallies", schema, summed_by("model", "hour"), Partitioning("hour", 24)
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        labels_df = materialize(verdicts.truths(batch_df))
        previous_labels_df = verdicts.truths(
            self.truths.read_near(labels_df).join(labels_df, "post_id", "left_semi")
        )
        updated_labels_df = verdicts.truths(previous_labels_df.unionByName(labels_df))
        deltas_df = updated_labels_df.withColumn("n", F.lit(1)).unionByName(
            previous_labels_df.withColumn("n", F.lit(-1))
        )
        self.verdicts.upsert(verdicts.verdicts(self.prediction_log), 0)
        evaluated_df = deltas_df.join(
            self.verdicts.read_near(labels_df), "post_id"
        ).select(
            "model",
            hour_start(F.col("labelled_at")).alias("hour"),
            "n",
            F.when(F.col("prediction") == F.col("label"), F.col("n"))
            .otherwise(0)
            .alias("n_correct"),
        )
        # Upsert the counts first so that a batch retried after a failure still reads the previous labels.
        self.tallies.upsert(self.tallies.merge(evaluated_df), batch_no)
        self.truths.upsert(labels_df, batch_no)

    def result(self) -> DataFrame:
        """Return the evaluated and correct prediction counts and running accuracy per model and labelling hour."""
        cumulative_window = Window.partitionBy("model").orderBy("hour")
        accuracy = F.sum("n_correct").over(cumulative_window) / F.sum("n").over(
            cumulative_window
        )
        return (
            self.tallies.read()
            .filter("n > 0")
            .withColumns(
                {
                    "hour_start": hour_to_timestamp(F.col("hour")),
                    "running_accuracy": accuracy,
                }
            )
            .select("model", "hour_start", "n", "n_correct", "running_accuracy")
        )
