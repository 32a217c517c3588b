"""Label filtering and label statistics for the training posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.labels import CLASSES, label_to_class_index
from textpulse.functions.numbers import finite_number
from textpulse.runtime import collect_bounded, materialize


def filter_labelled_rows(
    posts: DataFrame, classes: Sequence[float] = CLASSES
) -> DataFrame:
    """Keep posts whose ``sentiment`` parses to one of ``classes``, replacing it with the class index ``label``."""
    labelled = posts.withColumn(
        "label", label_to_class_index(F.col("sentiment"), classes)
    ).drop("sentiment")
    return labelled.filter(F.col("label").isNotNull())


def distinct_labels(posts: DataFrame, limit: int) -> tuple[float, ...]:
    """Return the distinct numeric ``sentiment`` values in ascending order. Fail if there are more than ``limit``."""
    labels = (
        posts.select(finite_number(F.col("sentiment")).alias("label"))
        .dropna()
        .distinct()
    )
    return tuple(
        sorted(
            collect_bounded(labels, limit, "the list of labels")["label"].to_pylist()
        )
    )


def count_by_label(posts: DataFrame) -> DataFrame:
    """Count texts per numeric ``sentiment`` value. Unparseable values are grouped under a null label."""
    label = finite_number(F.col("sentiment")).alias("label")
    counts = materialize(posts.groupBy(label).agg(F.count("*").alias("n_texts")))
    totals = counts.agg(
        F.struct(F.sum("n_texts").alias("n_texts"), F.count("label").alias("n_classes"))
    ).scalar()
    return counts.withColumn("totals", totals).select(
        "label",
        "n_texts",
        (F.col("n_texts") / F.col("totals.n_texts")).alias("share"),
        F.coalesce(F.col("label").isin(*CLASSES), F.lit(False)).alias("usable"),
        "totals.n_classes",
    )
