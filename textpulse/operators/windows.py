"""Six-hour sliding windows over counts pre-aggregated by minute or by hour.

Spark's ``window()`` would copy every word 360 times for a window that slides by the minute. These operators
start from *panes* instead: rows ``(minute, word, n)``, where ``minute`` is the index of the minute's end. A
pane belongs to the windows that end from ``minute`` through ``minute + length - 1``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.clock import minute_end
from textpulse.operators.ranking import count_desc_order, rank_top_n
from textpulse.runtime import broadcast_or_materialize, materialize

WINDOW_HOURS = 6
WINDOW_MINUTES = 60 * WINDOW_HOURS

# Up to this many windows, ranking every word is cheaper than pruning candidates first.
_PRUNING_WINDOW_THRESHOLD = 5


class MinuteRange(NamedTuple):
    """An inclusive range of minute indices."""

    first: int
    last: int


def get_minute_range(df: DataFrame, minute: Column) -> MinuteRange | None:
    """Return the minimum and maximum of ``minute``, or ``None`` for empty input."""
    first, last = df.agg(F.min(minute), F.max(minute)).first()
    return None if first is None else MinuteRange(first, last)


def get_arrival_minute_range(posts: DataFrame) -> MinuteRange | None:
    """Return the range from the earliest to the latest arrival minute, each indexed by its end."""
    return get_minute_range(posts, minute_end(F.col("received_at")))


def get_windows_to_publish(
    arrival_range: MinuteRange, last_published: int | None, length: int = WINDOW_MINUTES
) -> MinuteRange:
    """Return the window ends that a batch updates or that are newly due, given the last published window end."""
    if last_published is None:
        return arrival_range
    latest_end = max(arrival_range.last, last_published)
    return MinuteRange(
        min(arrival_range.first, last_published + 1),
        min(arrival_range.last + length - 1, latest_end),
    )


def explode_hourly_windows(
    hourly_df: DataFrame, hours: int = WINDOW_HOURS
) -> DataFrame:
    """Explode each row into one row per window covering its ``hour``, adding ``window_end`` as an hour index."""
    return hourly_df.withColumn(
        "window_end", F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours))
    )


def explode_minute_windows(
    panes: DataFrame, window_ends: MinuteRange, length: int = WINDOW_MINUTES
) -> DataFrame:
    """Explode each row into one row per window in ``window_ends`` covering its ``minute``, adding ``window_end``.

    Intended for tables with few rows per minute. For words, use :func:`rank_words_per_window`.
    """
    return _explode_minute_range(
        panes,
        F.col("minute"),
        F.col("minute") + length - 1,
        F.lit(window_ends.first),
        F.lit(window_ends.last),
    )


def compute_count_spans(panes: DataFrame, length: int = WINDOW_MINUTES) -> DataFrame:
    """Return per-window word counts, run-length encoded as maximal spans ``(word, first_end, last_end, n)``.

    A pane adds a positive delta when it enters the window and a negative one ``length`` minutes later, so the
    counts are a running sum. Even the most frequent word contributes at most one delta per minute.
    """
    entry_delta = F.struct(
        F.col("minute").alias("first_end"), F.col("n").alias("change")
    )
    exit_delta = F.struct(
        (F.col("minute") + length).alias("first_end"), (-F.col("n")).alias("change")
    )
    deltas = (
        panes.repartition("word")
        .select("word", F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("word", "first_end")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
    word_window = Window.partitionBy("word").orderBy("first_end")
    return deltas.select(
        "word",
        "first_end",
        (F.lead("first_end").over(word_window) - 1).alias("last_end"),
        F.sum("change")
        .over(word_window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("n"),
    ).filter(F.col("n") > 0)


def count_words_per_window(
    panes: DataFrame, window_ends: MinuteRange, length: int = WINDOW_MINUTES
) -> DataFrame:
    """Return ``(window_end, word, n)`` for every word of each window in ``window_ends``."""
    panes = _filter_panes_for_windows(panes, window_ends, length)
    if window_ends.first == window_ends.last:
        return panes.groupBy(
            F.lit(window_ends.last).cast("long").alias("window_end"), "word"
        ).agg(F.sum("n").alias("n"))
    return _explode_spans(
        compute_count_spans(panes, length),
        F.lit(window_ends.first),
        F.lit(window_ends.last),
    )


def rank_words_per_window(
    panes: DataFrame, window_ends: MinuteRange, depth: int, length: int = WINDOW_MINUTES
) -> DataFrame:
    """Return the exact top ``depth`` words of each window in ``window_ends``, as ``(window_end, word, n, rank)``.

    Above the pruning threshold, only words that can reach the top ``depth`` are counted per minute, so that step
    does not grow with the vocabulary. ``panes`` is then read twice and should be materialized.
    """
    if window_ends.last - window_ends.first < _PRUNING_WINDOW_THRESHOLD:
        counts = count_words_per_window(panes, window_ends, length)
    else:
        panes = _filter_panes_for_windows(panes, window_ends, length)
        candidates = broadcast_or_materialize(
            _find_top_k_candidates(panes, window_ends, depth, length)
        )
        since, until = F.col("since"), F.col("until")
        candidate_panes = panes.join(candidates, "word").filter(
            F.col("minute").between(since - length + 1, until)
        )
        counts = _explode_spans(
            compute_count_spans(candidate_panes, length).join(candidates, "word"),
            since,
            until,
        )
    return rank_top_n(counts, count_desc_order(), depth, within=["window_end"])


def _filter_panes_for_windows(
    panes: DataFrame, window_ends: MinuteRange, length: int
) -> DataFrame:
    return panes.filter(
        F.col("minute").between(window_ends.first - length + 1, window_ends.last)
    )


def _explode_spans(spans: DataFrame, since: Column, until: Column) -> DataFrame:
    return _explode_minute_range(
        spans, F.col("first_end"), F.col("last_end"), since, until
    ).select("window_end", "word", "n")


def _explode_minute_range(
    df: DataFrame, first: Column, last: Column, since: Column, until: Column
) -> DataFrame:
    """Explode each row into one row per minute in ``[first, last]``, clipped to ``[since, until]``."""
    first = F.greatest(first, since)
    last = F.least(last, until)
    return df.filter(first <= last).withColumn(
        "window_end", F.explode(F.sequence(first, last))
    )


def _find_top_k_candidates(
    panes: DataFrame, window_ends: MinuteRange, depth: int, length: int
) -> DataFrame:
    """Return the words that may rank in the top ``depth``, with their candidate window ends ``since`` to ``until``.

    Window ends are grouped into blocks. Within a block, a word's count is bounded below by the occurrences in all
    of the block's windows, and above by those in any of them. A word whose upper bound is below the ``depth``-th
    largest lower bound is outranked by ``depth`` others in each of those windows, so it can be pruned safely.
    """
    block_size = max(1, length // 6)
    # Minutes are offsets from the first window end. Each chunk of panes ends where a block starts.
    offset = F.col("minute") - window_ends.first
    max_offset = window_ends.last - window_ends.first
    chunks = (
        panes.repartition("word")
        .groupBy("word", F.ceil(offset / block_size))
        .agg(
            F.sum("n").alias("n"),
            F.min(offset).alias("earliest"),
            F.max(offset).alias("latest"),
        )
    )
    overlapping_blocks = F.sequence(
        F.floor(F.greatest(F.col("earliest"), F.lit(0)) / block_size),
        F.floor(F.least(F.col("latest") + length - 1, F.lit(max_offset)) / block_size),
    )
    block_start = F.col("block") * block_size
    block_end = F.least(block_start + block_size - 1, F.lit(max_offset))
    in_all_windows = (F.col("latest") <= block_start) & (
        F.col("earliest") + length > block_end
    )
    bounds = materialize(
        chunks.withColumn("block", F.explode(overlapping_blocks))
        .groupBy("word", "block")
        .agg(
            F.sum("n").alias("most"),
            F.sum(F.when(in_all_windows, F.col("n"))).alias("least"),
        )
    )
    cutoffs = (
        rank_top_n(
            bounds.filter(F.col("least") > 0),
            [F.desc("least")],
            depth,
            within=["block"],
        )
        .filter(F.col("rank") == depth)
        .select("block", F.col("least").alias("cutoff"))
    )
    return (
        bounds.join(broadcast_or_materialize(cutoffs), "block", "left")
        .filter(F.col("most") >= F.coalesce("cutoff", F.lit(0)))
        .groupBy("word")
        .agg(
            (F.min(block_start) + window_ends.first).alias("since"),
            (F.max(block_end) + window_ends.first).alias("until"),
        )
    )
