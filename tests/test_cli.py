"""End-to-end CLI tests, from raw input files to consolidated outputs."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import (
    copy_with_modified_columns,
    assert_same_table,
    negated_weights,
    run_sql,
    text_of,
)
from textpulse import cli
from textpulse.plans.logs_sql import RESCORE_LOG_UPSERT

pytestmark = pytest.mark.usefixtures("spark")


def main(*args) -> None:
    cli.main([str(arg) for arg in args])


def test_run_prints_or_writes_result(data_dir, tmp_path, capsys):
    main("run", "top_topics", data_dir)
    assert "flitholk" in capsys.readouterr().out
    main("run", "review_sample", data_dir, "--output-dir", tmp_path)
    assert pq.read_table(tmp_path / "review_sample.parquet").num_rows == 100
    header = "sample_no,post_id,text,logistic,svc,perceptron,random_forest"
    assert text_of(tmp_path / "sample.csv").startswith(f"{header}\n1,")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main("run", "--help")
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_analyze_then_consolidate(data_dir, tmp_path):
    (tmp_path / "lines.txt").write_text("the flitholk, twice flitholk\n")
    main(
        "analyze",
        f"lines:{tmp_path}/lines.txt",
        data_dir,
        tmp_path / "live",
        "--catch-up",
        "--depth",
        0,
    )
    main("consolidate", tmp_path / "live", tmp_path / "merged")
    assert ',"the flitholk, twice flitholk",' in text_of(
        tmp_path / "merged/predictions.csv/model=random_forest"
    )
    topics = [
        line.partition(",")[2]
        for line in text_of(tmp_path / "merged/topics.csv").splitlines()
    ]
    assert topics == ["word,n,rank", "flitholk,2,1", "twice,1,2"]


def test_stale_state_lists_state_from_previous_run(data_dir, tmp_path, capsys):
    (tmp_path / "lines").mkdir()
    for name in ("first", "second"):
        (tmp_path / "lines" / name).write_text(name)
        main(
            "analyze",
            f"lines:{tmp_path}/lines",
            data_dir,
            tmp_path / "live",
            "--catch-up",
        )
    main("stale-state", tmp_path / "live")
    assert capsys.readouterr().out.split() == [
        str(*(tmp_path / "live/published_until").glob("batch-0-*"))
    ]


def test_ingest_commands_write_valid_rows_and_quarantine_invalid_rows(tmp_path):
    # The last line of each file is intentionally malformed.
    (tmp_path / "posts.csv").write_text(
        "ItemID,Sentiment,SentimentText\n1,1,fine\n2,maybe,unsure\n"
    )
    (tmp_path / "vectors.txt").write_text("good 3 4\nshort 1\n")
    main("ingest-labelled", tmp_path / "posts.csv", tmp_path / "posts")
    main(
        "ingest-vectors", tmp_path / "vectors.txt", tmp_path / "words", "--dimension", 2
    )
    assert pq.read_table(tmp_path / "posts/accepted")["text"].to_pylist() == ["fine"]
    assert pq.read_table(tmp_path / "words/vectors")["vector"].to_pylist() == [[3, 4]]
    assert pq.read_table(tmp_path / "words/quarantine")["line_no"].to_pylist() == [2]


def test_rescoring_applies_model_change_and_is_idempotent(data_dir, tmp_path):
    def rescore(input_dir: str) -> tuple[list, list]:
        main("run", "rescore_log_upsert", input_dir, "--output-dir", tmp_path / "out")
        result = pq.read_table(tmp_path / "out/rescore_log_upsert.parquet")
        assert_same_table(result, run_sql(RESCORE_LOG_UPSERT, input_dir))
        predictions = result.sort_by(
            [("post_id", "ascending"), ("model", "ascending")]
        )["prediction"].to_pylist()
        return predictions, sorted((tmp_path / "out/current_predictions").rglob("*"))

    modified_dir = copy_with_modified_columns(
        data_dir, tmp_path / "tables", "saved_layers", weights=negated_weights
    )
    before = rescore(data_dir)
    after = rescore(modified_dir)
    rerun = rescore(modified_dir)
    assert before[0] != after[0] and after == rerun
