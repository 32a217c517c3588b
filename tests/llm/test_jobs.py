"""Test the built-in corpus jobs and the pipeline on sample tables and edge-case rows."""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_dir
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows, sample_dir
from textpulse.llm import jobs, jobs_sql
from textpulse.llm.__main__ import main
from textpulse.llm.frames import materialize
from textpulse.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def tables() -> str:
    return sample_dir("sf0.01")


def test_exact_dedup_matches_sql(spark, tables):
    assert_matches_sql(jobs.exact_dedup(spark, tables), jobs_sql.EXACT_DEDUP, tables)


def test_embedding_near_dedup_matches_sql(spark, tables, tmp_path):
    vectors = jobs.read_table(spark, tables, "embeddings").withColumn(
        "step", F.explode(F.lit([0, 1, 2]))
    )
    shifted = F.transform(
        "embedding",
        lambda value: (value + F.col("step") * F.col("vec_id") / 15_000).cast("float"),
    )
    vectors = vectors.withColumns(
        {"embedding": shifted, "vec_id": 3 * F.col("vec_id") + F.col("step")}
    )
    vectors.drop("step").write.parquet(str(tmp_path / "embeddings.parquet"))
    result = jobs.embedding_near_dedup(spark, str(tmp_path))
    assert_matches_sql(result, jobs_sql.EMBEDDING_NEAR_DEDUP, str(tmp_path))
    assert collect_sorted_rows(result.select("n_links").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("job", "label", "fold", "n_folds"),
    [(jobs.toxicity_scores, "toxic", 2, 4), (jobs.quality_scores, "quality", 0, 5)],
)
def test_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, tmp_path, job, label, fold, n_folds
):
    sf_dir = sample_dir("sf0.1")
    scores = collect_sorted_rows(job(spark, sf_dir))
    labels = pq.read_table(f"{sf_dir}/labels.parquet").to_pandas()
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, held_out, _, _ in scores
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )
    predicted = labels["doc_id"].map(
        {doc_id: predicted for doc_id, held_out, _, predicted in scores if held_out}
    )
    assert (
        min(
            (predicted == labels[label])[predicted.notna()]
            .groupby(labels[label])
            .mean()
        )
        >= 0.93
    )

    labels.loc[predicted.notna(), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = jobs.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row[2] for row in collect_sorted_rows(job(spark, str(tmp_path)))
    ] == pytest.approx([row[2] for row in scores])


def test_license_scan_flags_only_documents_with_a_notice(spark, tables):
    flagged = jobs.license_scan(spark, tables).select("doc_id", F.col("n_licenses") > 0)
    has_notice = F.col("text").rlike("License|All rights reserved")
    assert collect_sorted_rows(flagged) == collect_sorted_rows(
        jobs.read_table(spark, tables, "documents").select("doc_id", has_notice)
    )


def test_default_mix_cycles_weights_over_sorted_sources_with_nulls_last(spark):
    sources = ["B", "a", "～", "\U0001f600", None]
    docs = documents(
        spark,
        [(doc_id, "word", None, sources[doc_id % 5]) for doc_id in range(500)],
        DOCUMENTS_SCHEMA,
    )
    source_totals = (
        jobs.plan_default_mix(docs)
        .report()
        .groupBy("source")
        .agg(F.max("target"), F.sum("taken"))
        .collect()
    )
    assert {source: target for source, target, _ in source_totals} == dict(
        zip(sources, [200, 87.5, 175, 200, 87.5])
    )
    assert all(
        abs(sampled_size - target) <= 0.5 for _, target, sampled_size in source_totals
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.suffix_array_dedup,
        jobs.source_mix,
        jobs.license_scan,
        jobs.simhash_near_dedup,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, job):
    result = job(spark, sample_dir("sf0.001"))
    expected = sort_rows(map(tuple, result.collect()))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_rows(map(tuple, result.collect())) == expected


def test_cli_writes_digests_of_operator_output(spark, tmp_path):
    tokenizer = jobs.load_default_tokenizer(tokenizer_dir())
    text = generate_text(0)
    docs = documents(spark, [(1, text), (2, f"{text}!"), (3, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    def run_job(job: str) -> list[tuple]:
        main([job, str(tmp_path), str(tmp_path / job)])
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / job)))

    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    n_bytes, (ids,) = (
        len(text.encode()),
        docs.where("doc_id = 1").select(tokenizer.encode("text")).first(),
    )
    assert run_job("suffix_array_dedup")[1:] == [
        (2, n_bytes + 1, n_bytes, 1, sha256_hex(b"!")),
        (3, 0, 0, 0, sha256_hex(b"")),
    ]
    assert run_job("simhash_near_dedup")[2] == (3, "0" * 16, 3, True)
    packed_ids = struct.pack(f"<{len(ids)}I", *ids)
    assert run_job("byte_bpe_round_trip")[0] == (
        1,
        len(ids),
        sha256_hex(packed_ids),
        sha256_hex(text.encode()),
    )


def test_each_stage_processes_previous_stage_output(spark, tables):
    tokenizer_dir()
    stage_dfs = [jobs.read_table(spark, tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tables), name))
    assert all(docs.dtypes == stage_dfs[0].dtypes for docs in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(docs.select("doc_id", "text")) for docs in stage_dfs[:-1]
    )

    filtered_by_id = dict(filtered)
    labels = collect_sorted_rows(
        jobs.read_table(spark, tables, "labels").select("doc_id", "quality")
    )
    assert sum(
        (doc_id in filtered_by_id) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
    assert exact_deduped == sorted(
        {
            " ".join(text.split()): (doc_id, text)
            for doc_id, text in reversed(filtered)
        }.values()
    )
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered) < set(
        raw
    ) and len(near_deduped) > 0.9 * len(exact_deduped)
    n_words = [
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    ]
    assert (
        n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.005)
        and max(Counter(mixed).values()) == 2
    )
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    ]
    assert (
        collect_sorted_rows(stage_dfs[-1].select("doc_id", "decoded_sha256")) == digests
    )
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, tables)
    ) == collect_sorted_rows(stage_dfs[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, tmp_path, name, stage
):
    tokenizer_dir()
    labels = create_small_df(
        spark, [(0, 1), (1, None), (None, 0), (4, 1)], "doc_id long, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [
        (doc_id, text, None, "web" if doc_id % 2 else None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    docs = documents(
        spark, [*rows, *rows[-2:], (None, None, None, None)], DOCUMENTS_SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = materialize(stage(spark, docs, str(tmp_path)), name)
    assert result.count() > 5 and (name == "byte_bpe" or result.dtypes == docs.dtypes)
    assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
