"""Tests for idempotent upserts and the session helpers they depend on."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from textpulse import runtime

SCHEMA = "word string, n bigint"


def counts(spark, **word_counts: int):
    return runtime.create_small_df(spark, word_counts.items(), SCHEMA)


def parse_batch_ids(batch_dirs) -> list[int]:
    return sorted(int(Path(batch_dir).name.split("-")[1]) for batch_dir in batch_dirs)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_DIR_KEY: "hdfs:///scratch/"}
    )
    assert runtime.new_scratch_path(configured_session, "job").startswith(
        "hdfs:///scratch/textpulse/job-"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(3), 3, "the list").num_rows == 3
    with pytest.raises(ValueError, match="the list has more than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "the list")
