"""Operators that explode posts into tokens and compute word statistics for the training corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.labels import NEGATIVE, POSITIVE
from textpulse.functions.text import classifier_tokens, tokenize

# Words below this count are too rare for training or reporting.
MIN_COUNT = 5


def explode_tokens(
    posts: DataFrame, tokens: Column, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per token, with ``keep_cols`` and ``word``."""
    return posts.select(*keep_cols, F.explode(tokens).alias("word"))


def explode_tokens_with_first_flag(
    posts: DataFrame, tokens: Column, *keep_cols: str
) -> DataFrame:
    """Like :func:`explode_tokens`, with ``is_first`` true once for each distinct word of a post.

    One aggregation can then count both occurrences and posts, without a distinct count over post ids.
    """
    exploded = posts.select(*keep_cols, F.sort_array(tokens).alias("sorted")).select(
        # posexplode_outer keeps Spark from tokenizing each text a second time just to filter out empty arrays.
        "*",
        F.posexplode_outer("sorted").alias("position", "word"),
    )
    is_first = ~F.col("word").eqNullSafe(F.get("sorted", F.col("position") - 1))
    return exploded.filter(F.col("word").isNotNull()).select(
        *keep_cols, "word", is_first.alias("is_first")
    )


def count_tokens_per_post(
    posts: DataFrame, tokens: Column, *keep_cols: str
) -> DataFrame:
    """Return one row per post and distinct token, with ``keep_cols``, ``word`` and its term frequency ``n``.

    Counts are the run lengths of the post's sorted tokens, which needs no shuffle and only one post in memory.
    """
    sorted_tokens = F.col("sorted")
    run_starts = F.col("starts")
    run_start_markers = F.transform(
        sorted_tokens,
        lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_tokens, i - 1)), i),
    )
    runs = (
        posts.select(*keep_cols, F.sort_array(tokens).alias("sorted"))
        .withColumn("starts", F.array_compact(run_start_markers))
        .select("*", F.posexplode_outer(run_starts).alias("run", "start"))
        .filter(F.col("start").isNotNull())
    )
    run_end = F.coalesce(F.get(run_starts, F.col("run") + 1), F.size(sorted_tokens))
    return runs.select(
        *keep_cols,
        F.get(sorted_tokens, F.col("start")).alias("word"),
        (run_end - F.col("start")).alias("n"),
    )


def build_corpus(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test texts as ``(source, item_id, text)``, keeping duplicates."""
    return train.select(F.lit("train").alias("source"), "item_id", "text").unionByName(
        test.select(F.lit("test").alias("source"), "item_id", "text")
    )


def count_corpus_words(corpus: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return each word's count by source, its document frequency, and whether it is frequent enough to embed."""
    words = explode_tokens_with_first_flag(
        corpus, classifier_tokens(F.col("text")), "source"
    )
    return words.groupBy("word").agg(
        F.count_if(F.col("source") == "train").alias("n_train"),
        F.count_if(F.col("source") == "test").alias("n_test"),
        F.count_if("is_first").alias("n_texts"),
        (F.count("*") >= min_count).alias("learnable"),
    )


def compute_word_polarity(labelled: DataFrame, min_posts: int = MIN_COUNT) -> DataFrame:
    """Compute each word's likelihood ratio for positive versus negative posts, with add-one smoothing."""
    n_positive, n_negative = (
        F.count_if(F.col("label") == label) for label in (POSITIVE, NEGATIVE)
    )
    totals = labelled.agg(
        F.struct(n_positive.alias("positive"), n_negative.alias("negative"))
    ).scalar()
    positive_rate = (F.col("n_positive") + 1) / (F.col("totals.positive") + 2)
    negative_rate = (F.col("n_negative") + 1) / (F.col("totals.negative") + 2)
    return (
        explode_tokens(
            labelled, F.array_distinct(classifier_tokens(F.col("text"))), "label"
        )
        .groupBy("word")
        .agg(n_positive.alias("n_positive"), n_negative.alias("n_negative"))
        .filter(F.col("n_positive") + F.col("n_negative") >= min_posts)
        .withColumn("totals", totals)
        .select(
            "word",
            "n_positive",
            "n_negative",
            (positive_rate / negative_rate).alias("ratio"),
        )
    )


def compute_length_percentiles(
    corpus: DataFrame, per_mille: Sequence[int], limit: int
) -> DataFrame:
    """Compute token-length percentiles of the raw texts per ``source``, and the count ``n_over`` exceeding ``limit``.

    Lengths have low cardinality, so an exact histogram is smaller than a quantile sketch would be.
    """
    length, n = F.col("length"), F.col("n")
    source_window = Window.partitionBy("source")
    histogram = (
        corpus.groupBy("source", F.size(tokenize(F.col("text"))).alias("length"))
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "n_up_to": F.sum(n).over(source_window.orderBy(length)),
                "n_rows": F.sum(n).over(source_window),
                "n_over": F.sum(F.when(length > limit, n).otherwise(0)).over(
                    source_window
                ),
            }
        )
    )
    return (
        histogram.withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .filter(F.col("n_up_to") * 1000 >= F.col("per_mille") * F.col("n_rows"))
        .groupBy("source", "per_mille")
        .agg(
            F.min(length).alias("length"),
            F.max("n_rows").alias("n_rows"),
            F.max("n_over").alias("n_over"),
        )
    )
