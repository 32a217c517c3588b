"""Streaming jobs that compute trending topics from a live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.clock import (
    hour_start,
    hour_to_timestamp,
    minute_to_timestamp,
    invalid_timestamp_reason,
)
from textpulse.operators import sketches, topics, windows
from textpulse.operators.ranking import (
    MAX_GROUP_DEPTH,
    count_desc_order,
    rank_all,
    rank_top_n,
)
from textpulse.runtime import cached, create_empty_df, create_small_df
from textpulse.sources import snapshots
from textpulse.sources.keyed_table import Partitioning, summed_by
from textpulse.streaming.job import BatchwiseJob

_PANES_SCHEMA = "minute bigint, word string, n bigint"
_HOURLY_PANE_PARTITIONING = Partitioning("minute", 60)


class _SnapshotJob(BatchwiseJob):
    """Base class for jobs that publish snapshots under ``topics`` and record progress after writing them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stop_words: DataFrame,
        window_minutes: int,
    ) -> None:
        super().__init__(spark, output_dir)
        self.stop_words = stop_words
        self.window_minutes = window_minutes
        self.snapshots_dir = f"{output_dir}/topics"
        self._progress = self._table(
            "published_until",
            "minute bigint",
            self._latest,
            Partitioning(),
            max_parts=1,
        )

    def published_until(self) -> int | None:
        """Return the minute index at which the latest snapshot ends, or ``None`` if none has been published."""
        row = self._progress.read().first()
        return row.minute if row else None

    def _mark_published(self, minute: int, batch_no: int) -> None:
        self._progress.upsert(
            create_small_df(self.spark, [(minute,)], self._progress.schema), batch_no
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.agg(F.max("minute").alias("minute"))


class TrendingTopics(_SnapshotJob):
    """Publishes per-minute snapshots of the window's top ``depth`` words, or all words if ``depth`` is ``None``.

    Each batch is merged into stored per-minute counts, and only snapshots that change or become due are written.
    A batch for the current minute writes one snapshot; a late row updates every snapshot that should include it.
    Snapshots for idle minutes are backfilled when the next post arrives.

    By default, all counts are retained to support arbitrarily late data. They are partitioned by hour, and a batch
    accesses only the partitions it needs. If ``max_lateness`` is set, a snapshot is finalized that many minutes
    after its window ends, and counts needed only by finalized snapshots are evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stop_words: DataFrame,
        depth: int | None = topics.DEFAULT_TOP_N,
        window_minutes: int = windows.WINDOW_MINUTES,
        max_lateness: int | None = None,
    ) -> None:
        super().__init__(spark, output_dir, stop_words, window_minutes)
        self.depth = depth
        self.max_lateness = max_lateness
        self.panes = self._table(
            "panes",
            _PANES_SCHEMA,
            summed_by("minute", "word"),
            _HOURLY_PANE_PARTITIONING,
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        published_until = self.published_until()
        keep_from = None
        with cached(batch_df):
            arrival_range = windows.get_arrival_minute_range(batch_df)
            publish_range = windows.get_windows_to_publish(
                arrival_range, published_until, self.window_minutes
            )
            if published_until is not None and self.max_lateness is not None:
                oldest_open_window_end = published_until - self.max_lateness
                publish_range = windows.MinuteRange(
                    max(publish_range.first, oldest_open_window_end), publish_range.last
                )
                keep_from = oldest_open_window_end - self.window_minutes + 1
            self.panes.upsert(
                topics.minute_panes(batch_df, self.stop_words), batch_no, keep_from
            )
        if publish_range.first <= publish_range.last:
            self._publish(publish_range)
        self._mark_published(arrival_range.last, batch_no)

    def _publish(self, publish_range: windows.MinuteRange) -> None:
        panes_df = self.panes.read_between(
            publish_range.first - self.window_minutes + 1, publish_range.last
        )
        if self.depth is None:
            counts_df = windows.count_words_per_window(
                panes_df, publish_range, self.window_minutes
            )
        else:
            counts_df = windows.rank_words_per_window(
                panes_df, publish_range, self.depth, self.window_minutes
            )
        counts_df = counts_df.withColumn(
            "window_end", minute_to_timestamp(F.col("window_end"))
        )
        if self.depth is None or self.depth > MAX_GROUP_DEPTH:
            snapshots.write_snapshots(counts_df, self.snapshots_dir)
        else:
            n_tasks = min(
                publish_range.last - publish_range.first + 1,
                self.spark.sparkContext.defaultParallelism,
            )
            snapshots.write_small_snapshots(counts_df, self.snapshots_dir, n_tasks)

    def result(self) -> DataFrame:
        """Read all published snapshots as ``(window_end, rank, word, n)``."""
        snapshots_df = snapshots.read_snapshots(self.spark, self.snapshots_dir)
        return rank_top_n(
            snapshots_df, count_desc_order(), self.depth, within=["window_end"]
        ).select("window_end", "rank", "word", "n")


class CurrentTopics(_SnapshotJob):
    """Publishes the full word ranking for the latest window after each batch and evicts older counts."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stop_words: DataFrame,
        window_minutes: int = windows.WINDOW_MINUTES,
    ) -> None:
        super().__init__(spark, output_dir, stop_words, window_minutes)
        self.panes = self._table(
            "live_panes",
            _PANES_SCHEMA,
            summed_by("minute", "word"),
            _HOURLY_PANE_PARTITIONING,
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        published_until = self.published_until()
        with cached(batch_df):
            latest_arrival = windows.get_arrival_minute_range(batch_df).last
            window_end = (
                latest_arrival
                if published_until is None
                else max(latest_arrival, published_until)
            )
            window_start = window_end - self.window_minutes
            recent_df = batch_df.filter(
                F.col("received_at") >= minute_to_timestamp(F.lit(window_start))
            )
            self.panes.upsert(
                topics.minute_panes(recent_df, self.stop_words),
                batch_no,
                keep_from=window_start + 1,
            )
        panes_df = self.panes.read_between(window_start + 1, window_end)
        counts_df = windows.count_words_per_window(
            panes_df, windows.MinuteRange(window_end, window_end), self.window_minutes
        )
        snapshots.write_ranked_list(
            counts_df.orderBy(count_desc_order()),
            self.snapshots_dir,
            snapshots.snapshot_name(window_end),
        )
        self._mark_published(window_end, batch_no)

    def result(self) -> DataFrame:
        """Read the latest snapshot as ``(word, n, rank, window_end)``."""
        window_end = self.published_until()
        if window_end is None:
            return create_empty_df(
                self.spark, "word string, n bigint, rank bigint, window_end timestamp"
            )
        snapshot_df = snapshots.read_ranked_list(
            self.spark, self.snapshots_dir, snapshots.snapshot_name(window_end)
        )
        return rank_all(snapshot_df, count_desc_order()).withColumn(
            "window_end", minute_to_timestamp(F.lit(window_end))
        )


class EventTimeTopics(BatchwiseJob):
    """Maintains the top topics by event time (``posted_at``) over six-hour windows that slide hourly.

    Lateness is measured against each post's own arrival time rather than a watermark, so results do not depend on
    processing order. Posts with an invalid timestamp are quarantined in ``set_aside`` along with the reason.
    """

    columns = ("post_id", "author_id", "posted_at", "received_at", "text")

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stop_words: DataFrame,
        depth: int = topics.DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, output_dir)
        self.stop_words = stop_words
        self.depth = depth
        schema = "hour bigint, word string, n bigint"
        self.hourly = self._table(
            "hourly", schema, summed_by("hour", "word"), Partitioning("hour", 6)
        )
        schema = "window_end bigint, rank int, word string, n bigint, batch_no bigint"
        self.rankings = self._table(
            "rankings", schema, self._latest_ranking, Partitioning("window_end", 24)
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(
            batch_df.withColumn(
                "reason",
                invalid_timestamp_reason(F.col("posted_at"), F.col("received_at")),
            )
        ) as flagged_df:
            invalid_df = flagged_df.filter("reason is not null")
            valid_df = flagged_df.filter("reason is null")
            invalid_df.write.mode("overwrite").parquet(
                f"{self.output_dir}/set_aside/batch_no={batch_no}"
            )
            self.hourly.upsert(
                topics.hourly_counts(valid_df, self.stop_words, time="posted_at"),
                batch_no,
            )
            hour = hour_start(F.col("posted_at"))
            min_hour, max_hour = valid_df.agg(F.min(hour), F.max(hour)).first()
        if min_hour is None:
            return
        window_hours = windows.WINDOW_HOURS
        hourly_df = self.hourly.read_between(
            min_hour - window_hours, max_hour + window_hours
        )
        affected_windows_df = topics.hourly_window_counts(hourly_df).filter(
            F.col("window_end").between(min_hour + 1, max_hour + window_hours)
        )
        ranked_df = rank_top_n(
            affected_windows_df, count_desc_order(), self.depth, within=["window_end"]
        )
        versioned_df = ranked_df.withColumns(
            {
                "rank": F.col("rank").cast("int"),
                "batch_no": F.lit(batch_no).cast("long"),
            }
        )
        self.rankings.upsert(versioned_df, batch_no)

    def result(self) -> DataFrame:
        """Return ``(window_end, rank, word, n)`` for all windows, including open ones."""
        return self.rankings.read().select(
            hour_to_timestamp(F.col("window_end")).alias("window_end"),
            "rank",
            "word",
            "n",
        )

    @staticmethod
    def _latest_ranking(df: DataFrame) -> DataFrame:
        latest_exprs = [
            F.max_by(name, "batch_no").alias(name) for name in ("word", "n", "batch_no")
        ]
        return df.groupBy("window_end", "rank").agg(*latest_exprs)


class WordTotals(BatchwiseJob):
    """Maintains a table of all-time topic counts by upserting each batch's word counts."""

    def __init__(
        self, spark: SparkSession, output_dir: str, stop_words: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.stop_words = stop_words
        schema = "word string, n bigint, first_seen timestamp, last_seen timestamp"
        self.totals = self._table(
            "totals", schema, self._merge, Partitioning.by_hash("word")
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        timestamp_cols = [
            F.col("received_at").alias(name) for name in ("first_seen", "last_seen")
        ]
        words_df = topics.explode_topic_words(
            batch_df, self.stop_words, F.lit(1).alias("n"), *timestamp_cols
        )
        self.totals.upsert(self._merge(words_df), batch_no)

    def result(self) -> DataFrame:
        """Return the all-time totals as ``(word, n, first_seen, last_seen)``."""
        return self.totals.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("n").alias("n"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )


class HeavyHitterTopics(BatchwiseJob):
    """Tracks heavy-hitter topics over six-hour windows that slide hourly, using one fixed-size sketch per hour."""

    def __init__(
        self, spark: SparkSession, output_dir: str, stop_words: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.stop_words = stop_words
        schema = sketches.word_sketch_schema(spark)
        self.sketches = self._table(
            "sketches", schema, sketches.merge_word_sketches, Partitioning("hour", 24)
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.sketches.upsert(
            sketches.build_frequent_word_sketches(batch_df, self.stop_words), batch_no
        )

    def result(self) -> DataFrame:
        """Return ``(window_end, word, n_estimate, n_total)`` for all windows, including open ones."""
        return sketches.find_heavy_hitters(self.sketches.read()).withColumn(
            "window_end", hour_to_timestamp(F.col("window_end"))
        )


def watermarked_topic_counts(
    stream: DataFrame,
    stop_words: DataFrame,
    length: str = "6 hours",
    slide: str = "1 hour",
    delay: str = "10 minutes",
) -> DataFrame:
    """Return a streaming DataFrame ``(window_end, word, n)`` backed by Spark's state store, for use with any sink.

    Best suited to large slide intervals, since each word is replicated into ``length / slide`` windows. Unlike the
    jobs above, it may drop rows that are read more than ``delay`` out of order.
    """
    words_df = topics.explode_topic_words(
        stream.withWatermark("received_at", delay), stop_words, "received_at"
    )
    counts_df = words_df.groupBy(F.window("received_at", length, slide), "word").agg(
        F.count("*").alias("n")
    )
    return counts_df.select(F.col("window.end").alias("window_end"), "word", "n")
