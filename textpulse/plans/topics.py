"""Topic reports over the archived feed, ``stream_posts``. None of them deduplicates redelivered posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.clock import hour_to_timestamp, minute_to_timestamp
from textpulse.operators import sketches, topics, windows
from textpulse.operators.ranking import count_desc_order, rank_all, rank_top_n
from textpulse.runtime import materialize, new_scratch_path
from textpulse.sources.snapshots import write_ranked_list
from textpulse.sources.tables import read_posts, read_table, read_topic_stop_words


def _read_feed_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_posts(spark, data_dir, "stream_posts"), read_topic_stop_words(
        spark, data_dir
    )


def _with_span_timestamps(spans: DataFrame) -> DataFrame:
    return spans.withColumns(
        {
            col_name: minute_to_timestamp(F.col(col_name))
            for col_name in ("first_end", "last_end")
        }
    )


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent topics in the whole feed, excluding mentions, entities and stop words."""
    counts = topics.topic_counts(*_read_feed_and_stop_words(spark, data_dir))
    return rank_top_n(counts, count_desc_order(), topics.DEFAULT_TOP_N).select(
        "rank", "word", "n"
    )


def topic_word_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and rank every topic word, and write the full list as ``(count,word)`` lines.

    Returns one row per ``word``, with its count ``n``, the number of posts ``n_rows`` containing it, and its ``rank``.
    """
    ranked = rank_all(
        topics.count_topic_frequencies(*_read_feed_and_stop_words(spark, data_dir)),
        count_desc_order(),
    )
    write_ranked_list(
        ranked, output_dir or new_scratch_path(spark, "topics"), "ranked_topics"
    )
    return ranked


def hourly_top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top ten topics from the archive for every six-hour window that ends on the hour."""
    counts = topics.hourly_window_counts(
        topics.hourly_counts(*_read_feed_and_stop_words(spark, data_dir))
    )
    ranked = rank_top_n(
        counts, count_desc_order(), topics.DEFAULT_TOP_N, within=["window_end"]
    )
    return ranked.select(
        hour_to_timestamp(F.col("window_end")).alias("window_end"), "rank", "word", "n"
    )


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts for a six-hour window that slides every minute, run-length encoded as spans.

    Each row means that ``word`` has count ``n`` in all windows ending from ``first_end`` to ``last_end``. Windows
    ending after the last post are included until the word expires.
    """
    return _with_span_timestamps(
        windows.compute_count_spans(
            topics.minute_panes(*_read_feed_and_stop_words(spark, data_dir))
        )
    )


def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each topic entered and left the six-hour top ten, and its best rank during that streak.

    Returns one row per ``word`` and streak from ``first_end`` to ``last_end``, with its duration ``n_minutes``,
    ``best_rank`` and ``peak_count``.
    """
    window_ends = windows.get_arrival_minute_range(
        read_table(spark, data_dir, "stream_posts")
    ) or windows.MinuteRange(0, 0)
    panes = materialize(
        topics.minute_panes(*_read_feed_and_stop_words(spark, data_dir))
    )
    return _with_span_timestamps(
        topics.compute_ranking_streaks(
            windows.rank_words_per_window(panes, window_ends, topics.DEFAULT_TOP_N)
        )
    )


def rising_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten topics per hour that most exceed their baseline from the previous six hours.

    ``excess`` is the hour's count ``n`` minus the count expected from the word's baseline share, so it favors
    spikes over consistently frequent words. An hour with no baseline data has no rows.
    """
    trending = topics.find_trending_words(
        topics.hourly_counts(*_read_feed_and_stop_words(spark, data_dir))
    )
    return trending.select(
        hour_to_timestamp(F.col("hour")).alias("hour_start"),
        "rank",
        "word",
        "n",
        "n_before",
        "excess",
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate stop words: those in the top 50 in at least 80% of the hours, such as the 'm' of "I'm".

    Returns one row per ``word``, with its number of hours in the top 50 ``n_hours``, its count ``n`` and its
    ``share`` of all topic word occurrences.
    """
    return topics.find_persistent_words(
        topics.hourly_counts(*_read_feed_and_stop_words(spark, data_dir))
    )


def topic_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-occurring words for each of the 100 most frequent topics.

    There is one row per ``topic`` and ``rank``, with the co-occurring word ``companion``, the number of posts
    ``n_together`` containing both, and its ``lift`` over the number expected if the words were independent.
    """
    return topics.top_cooccurring_words(*_read_feed_and_stop_words(spark, data_dir))


def approx_window_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post, author and topic word counts for each six-hour window that ends on the hour.

    Useful for sizing the topic job and measuring the feed's reach. ``n_rows`` is exact; the three estimates have a
    standard error of under 1%.
    """
    estimates = sketches.estimate_window_distinct_counts(
        *_read_feed_and_stop_words(spark, data_dir)
    )
    return estimates.withColumn("window_end", hour_to_timestamp(F.col("window_end")))
