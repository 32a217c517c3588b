"""Approximate window statistics from fixed-size hourly sketches, merged into six-hour windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.clock import hour_start
from textpulse.operators.topics import explode_topic_words
from textpulse.operators.windows import explode_hourly_windows
from textpulse.runtime import create_empty_df

# 2**14 registers give a standard error of about 0.8%.
_HLL_BITS = 14

# A frequent-items sketch of this size overestimates a count by at most 0.043% of all occurrences and never
# underestimates it. The error bound still holds after sketches are merged.
_MAX_TRACKED_WORDS = 6000
HEAVY_HITTER_THRESHOLD = 0.0045


def estimate_window_distinct_counts(
    posts: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count rows exactly and estimate distinct posts, authors and topic words per hourly ``window_end``."""
    hour = hour_start(F.col("received_at")).alias("hour")
    post_sketches = posts.groupBy(hour).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("post_id", _HLL_BITS).alias("posts"),
        F.hll_sketch_agg("author_id", _HLL_BITS).alias("authors"),
    )
    words = explode_topic_words(posts, stop_words, hour)
    word_sketches = words.groupBy("hour").agg(
        F.hll_sketch_agg("word", _HLL_BITS).alias("words")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(f"{name}_estimate")
        for name in ("posts", "authors", "words")
    ]
    hourly_sketches = post_sketches.unionByName(word_sketches, allowMissingColumns=True)
    return (
        explode_hourly_windows(hourly_sketches)
        .groupBy("window_end")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def build_frequent_word_sketches(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(hour, sketch, n_total)``: a sketch of frequent topic words and the exact total per arrival hour."""
    words = explode_topic_words(
        posts, stop_words, hour_start(F.col("received_at")).alias("hour")
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), F.lit(_MAX_TRACKED_WORDS)
    )
    return words.groupBy("hour").agg(
        sketch.alias("sketch"), F.count("*").alias("n_total")
    )


def word_sketch_schema(spark: SparkSession) -> str:
    """Return the DDL schema of :func:`build_frequent_word_sketches`. The sketch type depends on the Spark version."""
    posts = create_empty_df(spark, "received_at timestamp, text string")
    stop_words = create_empty_df(spark, "word string")
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in build_frequent_word_sketches(posts, stop_words).dtypes
    )


def merge_word_sketches(sketches: DataFrame, key: str = "hour") -> DataFrame:
    """Merge frequent-word sketches into one per ``key``."""
    sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_WORDS)
    )
    return sketches.groupBy(key).agg(
        sketch.alias("sketch"), F.sum("n_total").alias("n_total")
    )


def find_heavy_hitters(sketches: DataFrame) -> DataFrame:
    """Return every word with at least 0.5% of occurrences per hourly ``window_end``, and none with under 0.4%."""
    frequent_words = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(_MAX_TRACKED_WORDS)
    )
    return (
        merge_word_sketches(explode_hourly_windows(sketches), "window_end")
        .select(
            "window_end",
            F.inline(frequent_words).alias("word", "n_estimate"),
            "n_total",
        )
        .filter(F.col("n_estimate") >= F.col("n_total") * HEAVY_HITTER_THRESHOLD)
    )
