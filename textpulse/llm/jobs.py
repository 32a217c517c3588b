"""Predefined corpus jobs that run on a data directory.

The inputs are ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, quality, toxic``) and
``embeddings`` (``vec_id, embedding, label``), each stored as a file or directory named ``<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.byte_bpe import ByteBpe
from textpulse.llm.embedding_dedup import find_embedding_duplicates
from textpulse.llm.exact_dedup import find_exact_duplicates
from textpulse.llm.learning import TextClassifier, sample_labelled_texts
from textpulse.llm.licenses import scan_licenses
from textpulse.llm.mixing import MixPlan, Weights, plan_mix
from textpulse.llm.quality import QualityModel, fit_quality
from textpulse.llm.simhash import find_simhash_duplicates
from textpulse.llm.substring_dedup import remove_duplicate_substrings
from textpulse.llm.toxicity import fit_toxicity
from textpulse.runtime import spread

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SCORE_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, partitioned so that text processing uses all cores."""
    return spread(read_table(spark, data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 4-word shingles are within a Hamming distance of 4.

    Returns ``(doc_id, fingerprint, component_id, kept)``, with the fingerprint as 16 hexadecimal digits.
    """
    groups = find_simhash_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after collapsing each run of whitespace to a single space.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. The digest lets downstream systems reference the
    normalized text; it is not used for grouping.
    """
    return find_exact_duplicates(
        read_documents(spark, data_dir),
        derive={"text_sha256": lambda text: F.sha2(text, 256)},
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``.
    """
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document. Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``."""
    return tokenize_with_checksums(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for ``labels.toxic`` on 75% of the ids and score every document.

    Returns ``(doc_id, held_out, score, predicted)``.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(2, of=4)
    sample = sample_labelled_texts(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    return _score_documents(docs, fit_toxicity(sample), held_out)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common license notices in every document.

    Returns ``(doc_id, n_licenses, licenses, containment, first_word)``. ``licenses`` is a comma-separated list of
    names. ``containment`` and ``first_word`` are the best match's score and position, or null if nothing matches.
    """
    max_containment = F.array_max(F.col("matches.containment"))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        max_containment.alias("containment"),
        F.get(
            F.filter("matches", lambda match: match["containment"] == max_containment),
            0,
        )["first_word"].alias("first_word"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`plan_default_mix` samples from each document.

    Returns ``(doc_id, size, source_size, target, taken, source)``.
    """
    return plan_default_mix(read_documents(spark, data_dir)).report().drop("shards")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least 0.98.

    Returns ``(vec_id, n_links, component_id, kept)``.
    """
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`quality_model` and score every document. Returns ``(doc_id, held_out, score, predicted)``."""
    return _score_documents(
        read_table(spark, data_dir, "documents"),
        quality_model(spark, data_dir),
        _is_held_out(0, of=5),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier for ``labels.quality`` on 80% of the ids."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(0, of=5))
    return fit_quality(
        sample_labelled_texts(
            read_table(spark, data_dir, "documents"), labels, "quality"
        )
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the total word count, with source weights cycling 3, 1, 2 and at most two epochs."""

    def assign_weights(sources: Sequence[str | None]) -> Weights:
        return dict(zip(sources, cycle((3, 1, 2))))

    return plan_mix(docs, assign_weights, total_share=1.5, max_epochs=2)


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)`` per row; token ids are 32-bit little-endian."""
    round_trip_df = docs.select(
        "doc_id", load_default_tokenizer(tokenizer_dir).round_trip("text").alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are held out, since they cannot be labelled."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(True))


def _score_documents(
    docs: DataFrame, model: TextClassifier, held_out: Column
) -> DataFrame:
    scores = spread(docs).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
