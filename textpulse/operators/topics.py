"""Topic analysis for a feed: topic word extraction, counts over time, and derived reports."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.clock import hour_start, minute_end
from textpulse.functions.numbers import exact_product
from textpulse.functions.text import topic_tokens
from textpulse.operators.ranking import count_desc_order, rank_top_n
from textpulse.operators.windows import WINDOW_HOURS, explode_hourly_windows
from textpulse.operators.words import explode_tokens_with_first_flag, explode_tokens
from textpulse.runtime import broadcast_or_materialize, materialize

DEFAULT_TOP_N = 10

# Spark's English list starts with the classic 127 stop words; the rest are mostly contractions.
_N_CLASSIC_STOP_WORDS = 127


def default_stop_words(spark: SparkSession) -> DataFrame:
    """Return the built-in English stop words in a single ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")[:_N_CLASSIC_STOP_WORDS]
    return spark.range(1, numPartitions=1).select(F.explode(F.lit(words)).alias("word"))


def explode_topic_words(
    posts: DataFrame,
    stop_words: DataFrame,
    *keep_cols: Column | str,
    once_per_post: bool = False,
) -> DataFrame:
    """Explode ``text`` into one row per topic word, with ``keep_cols`` and ``word``."""
    tokens = topic_tokens(F.col("text"))
    words = explode_tokens(
        posts, F.array_distinct(tokens) if once_per_post else tokens, *keep_cols
    )
    return words.join(stop_words, "word", "left_anti")


def topic_counts(posts: DataFrame, stop_words: DataFrame, **keys: Column) -> DataFrame:
    """Count occurrences ``n`` of each topic word, optionally grouped by the named ``keys``."""
    words = explode_topic_words(
        posts, stop_words, *(key.alias(name) for name, key in keys.items())
    )
    return words.groupBy(*keys, "word").agg(F.count("*").alias("n"))


def minute_panes(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(minute, word, n)`` counts by arrival time, as input for the sliding-window operators."""
    return topic_counts(posts, stop_words, minute=minute_end(F.col("received_at")))


def hourly_counts(
    posts: DataFrame, stop_words: DataFrame, time: str = "received_at"
) -> DataFrame:
    """Return ``(hour, word, n)`` counts by the given timestamp column."""
    return topic_counts(posts, stop_words, hour=hour_start(F.col(time)))


def hourly_window_counts(hourly_df: DataFrame) -> DataFrame:
    """Roll up hourly counts to ``(window_end, word, n)`` for six-hour windows that end on the hour."""
    return (
        explode_hourly_windows(hourly_df.repartition("word"))
        .groupBy("window_end", "word")
        .agg(F.sum("n").alias("n"))
    )


def count_topic_frequencies(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each topic word's occurrence count ``n`` and document frequency ``n_rows``."""
    words = explode_tokens_with_first_flag(posts, topic_tokens(F.col("text"))).join(
        stop_words, "word", "left_anti"
    )
    return words.groupBy("word").agg(
        F.count("*").alias("n"), F.count_if("is_first").alias("n_rows")
    )


def find_trending_words(
    hourly_df: DataFrame, depth: int = DEFAULT_TOP_N, lookback_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return each hour's top words by ``excess`` over the count expected from their share of the lookback window."""
    lookback_window = Window.orderBy("hour").rangeBetween(-lookback_hours, -1)
    n_before = F.coalesce(
        F.sum("n").over(lookback_window.partitionBy("word")), F.lit(0)
    )
    counts = materialize(hourly_df.withColumn("n_before", n_before))
    volumes = (
        counts.groupBy("hour")
        .agg(F.sum("n").alias("volume"))
        .withColumn("volume_before", F.sum("volume").over(lookback_window))
        .filter(F.col("volume_before") > 0)
    )
    # Rank on the integer numerator instead of the quotient so that floating-point error cannot break ties.
    excess_numerator = exact_product(
        F.col("n"), F.col("volume_before")
    ) - exact_product(F.col("n_before"), F.col("volume"))
    trending = (
        counts.join(broadcast_or_materialize(volumes), "hour")
        .withColumn("surplus", excess_numerator)
        .filter(F.col("surplus") > 0)
    )
    excess = F.col("surplus").cast("double") / F.col("volume_before")
    return rank_top_n(
        trending, count_desc_order("surplus"), depth, within=["hour"]
    ).select("hour", "rank", "word", "n", "n_before", excess.alias("excess"))


def find_persistent_words(
    hourly_df: DataFrame, depth: int = 50, min_percent: int = 80
) -> DataFrame:
    """Return words that rank in the top ``depth`` in at least ``min_percent`` of the non-empty hours."""
    hourly_df = materialize(hourly_df)
    top_words = materialize(
        rank_top_n(hourly_df, count_desc_order(), depth, within=["hour"])
    )
    active_hours = top_words.agg(F.count_if(F.col("rank") == 1)).scalar()
    persistent_words = (
        top_words.groupBy("word")
        .agg(F.count("*").alias("n_hours"))
        .filter(F.col("n_hours") * 100 >= active_hours * min_percent)
    )
    return (
        hourly_df.join(broadcast_or_materialize(persistent_words), "word")
        .groupBy("word", "n_hours")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.col("n") / hourly_df.agg(F.sum("n")).scalar())
    )


def compute_ranking_streaks(rankings: DataFrame) -> DataFrame:
    """Collapse per-minute rankings into streaks of consecutive minutes in which each word is ranked."""
    # Gaps and islands: the minute minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.col("window_end") - F.row_number().over(
        Window.partitionBy("word").orderBy("window_end")
    )
    return (
        rankings.withColumn("spell", streak_id)
        .groupBy("word", "spell")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("n_minutes"),
            F.min("rank").alias("best_rank"),
            F.max("n").alias("peak_count"),
        )
        .drop("spell")
    )


def top_cooccurring_words(
    posts: DataFrame,
    stop_words: DataFrame,
    n_topics: int = 100,
    depth: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the words that co-occur in the most posts with each of the most frequent topics, and their lift.

    A post's words are paired only with the top topics it contains, not with every other word, so the cost
    is linear in the length of the post.
    """
    frequencies = materialize(count_topic_frequencies(posts, stop_words))
    top_topics = frequencies.orderBy(*count_desc_order()).limit(n_topics)
    topics = [row.word for row in top_topics.collect()]
    cooccurrences = (
        posts.select(F.array_distinct(topic_tokens(F.col("text"))).alias("words"))
        .select(
            "words", F.filter("words", lambda word: word.isin(topics)).alias("topics")
        )
        .select("topics", F.explode_outer("words").alias("word"))
        .join(stop_words, "word", "left_anti")
        .select("word", F.explode_outer("topics").alias("topic"))
        .filter(F.col("topic") != F.col("word"))
        .groupBy("topic", "word")
        .agg(F.count("*").alias("n_together"))
    )
    n_posts = posts.agg(F.count("*").cast("double")).scalar()
    lift = F.col("n_together") * n_posts / F.col("topic_rows") / F.col("n_rows")
    topic_post_counts = top_topics.select(
        F.col("word").alias("topic"), F.col("n_rows").alias("topic_rows")
    )
    top_pairs = rank_top_n(
        cooccurrences, count_desc_order("n_together"), depth, within=["topic"]
    ).join(topic_post_counts, "topic")
    return frequencies.join(broadcast_or_materialize(top_pairs), "word").select(
        "topic",
        "rank",
        F.col("word").alias("companion"),
        "n_together",
        lift.alias("lift"),
    )
