"""Convert raw documents to shuffled token ids: filter by quality, remove exact and near duplicates, mix, tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last preserve the input columns, regardless of their names. Every stage treats null text
as empty, processes texts of any length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.llm import jobs
from textpulse.llm.exact_dedup import drop_exact_duplicates
from textpulse.llm.frames import materialize
from textpulse.llm.simhash import drop_near_duplicates
from textpulse.runtime import spread


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``documents`` in ``sf_dir``. Keep all rows if none are labelled."""
    return spread(docs).filter(
        jobs.quality_model(spark, sf_dir).score("text") >= jobs.SCORE_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the lowest ``doc_id``. Rows with a null id are kept."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of SimHash near duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mix into shuffled shards. A document sampled twice yields two rows with its ``doc_id``."""
    return jobs.plan_default_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``."""
    return jobs.tokenize_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
