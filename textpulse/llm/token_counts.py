"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

A delta is a document's counts with a sign: +1 for an insert and -1 for a delete. An update is a delete plus an insert.
All totals are additive, so the cost of a batch depends on its own deltas rather than on the size of the corpus.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from textpulse.llm.texts import null_to_empty
from textpulse.runtime import create_empty_df
from textpulse.sources import folders

GROUP_KEYS = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"

_MEASURES = ("n_docs", "n_tokens", "n_bytes")
_BATCH_ID_PATTERN = r"[A-Za-z0-9_.-]{1,128}"


def count_tokens(
    docs_df: DataFrame,
    tokenizers: Mapping[str, Callable[[Column], Column]],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``(id_col, source, lang, n_bytes, tokenizer_version, n_tokens)`` for each input row and tokenizer.

    ``tokenizers`` maps each version name to a token-counting function, such as ``ByteBpe.count``. Null text counts as
    a document with zero tokens, rows are not deduplicated, and other columns are ignored.
    """
    text = null_to_empty(text_col)
    counts_by_version = F.create_map(
        *(
            expr
            for version, count_fn in tokenizers.items()
            for expr in (F.lit(version), count_fn(text))
        )
    )
    counts_df = docs_df.select(
        id_col,
        source_col,
        lang_col,
        F.octet_length(text).cast("long"),
        counts_by_version,
    )
    counts_df = counts_df.toDF(id_col, "source", "lang", "n_bytes", "counts")
    return counts_df.select(
        "*", F.explode("counts").alias("tokenizer_version", "n_tokens")
    ).drop("counts")


def build_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Build positive deltas from the counts of inserted documents."""
    return _build_signed_deltas(counts_df, 1)


def build_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents, given the counts they were inserted with."""
    return _build_signed_deltas(counts_df, -1)


def build_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. Source, language and tokenizer version may also change."""
    return build_delete_deltas(before_df).unionByName(build_insert_deltas(after_df))


class _Commit(NamedTuple):
    number: int
    batch_id: str
    folder: str


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored in a directory and updated by batches of deltas. Supports one writer at a time.

    Each commit writes a snapshot of the totals to a new directory named after its batch. It becomes visible once Spark
    writes the ``_SUCCESS`` marker, so the totals and the batch id are published atomically. Nothing is overwritten.
    If an attempt that was presumed failed completes alongside its retry, the two are treated as a single commit.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return [commit.batch_id for commit in self._commits()]

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return the latest totals, or the snapshot committed by batch ``as_of``, with :data:`TOTALS_SCHEMA`.

        A null source or language is a valid group key. Groups with no remaining documents are omitted.
        """
        paths_by_batch = {commit.batch_id: commit.folder for commit in self._commits()}
        if as_of is None and not paths_by_batch:
            return create_empty_df(self.spark, TOTALS_SCHEMA)
        snapshot_path = paths_by_batch[
            next(reversed(paths_by_batch)) if as_of is None else str(as_of)
        ]
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            folders.escape_glob(snapshot_path)
        )

    def commit(self, batch_id: str | int, deltas_df: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return ``True`` if it is new, or ``False`` if already committed.

        Batch ids may arrive in any order, and a batch may be empty. A batch that deletes more than a group contains
        fails and leaves the totals unchanged.
        """
        if not re.fullmatch(_BATCH_ID_PATTERN, batch_id := str(batch_id)):
            raise ValueError(f"a batch id must match {_BATCH_ID_PATTERN}")
        if batch_id in (committed_ids := self.batches()):
            return False
        merged = (
            self.totals()
            .unionByName(deltas_df.select(*GROUP_KEYS, *_MEASURES))
            .groupBy(*GROUP_KEYS)
        )
        merged = merged.agg(*(F.sum(name).alias(name) for name in _MEASURES))
        is_invalid = (F.least(*_MEASURES) < 0) | (
            (F.col("n_docs") == 0) & (F.greatest(*_MEASURES) > 0)
        )
        error_message = F.concat(
            F.lit(f"batch {batch_id} deletes what was never inserted in "),
            F.to_json(F.struct(*GROUP_KEYS)),
        )
        totals_df = merged.filter(
            F.when(is_invalid, F.raise_error(error_message)).otherwise(
                F.col("n_docs") > 0
            )
        )
        writer = totals_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self.path}/commit-{len(committed_ids)}-{uuid.uuid4().hex}-{batch_id}"
        )
        return True

    def follow(self, deltas_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        """Return an unstarted stream writer that commits each micro-batch of deltas exactly once.

        Batch ids include the query id stored in ``checkpoint_path``, so a new stream is not mistaken for a replay.
        """

        def commit_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            TokenRollup(batch_df.sparkSession, self.path).commit(
                f"{query_id}.{epoch_id}", batch_df
            )

        return deltas_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).foreachBatch(commit_micro_batch)

    def _commits(self) -> list[_Commit]:
        success_markers = folders.glob_paths(self.spark, self.path, "commit-*/_SUCCESS")
        matches = [
            re.fullmatch(
                rf"(.*/commit-(\d+)-[0-9a-f]{{32}}-({_BATCH_ID_PATTERN}))/_SUCCESS",
                path,
            )
            for path in success_markers
        ]
        attempts = sorted(
            _Commit(int(match[2]), match[3], match[1]) for match in matches if match
        )
        commits = list(
            {
                (attempt.number, attempt.batch_id): attempt for attempt in attempts
            }.values()
        )
        if [commit.number for commit in commits] != list(range(len(commits))):
            raise RuntimeError(
                f"the commits in {self.path} are not one sequence: one is lost, or two writers met"
            )
        return commits


def _build_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    amounts = (
        F.lit(1),
        F.coalesce("n_tokens", F.lit(0)),
        F.coalesce("n_bytes", F.lit(0)),
    )
    measures = (
        (sign * amount).cast("long").alias(name)
        for name, amount in zip(_MEASURES, amounts, strict=True)
    )
    return counts_df.select(
        *(F.col(key).cast("string") for key in GROUP_KEYS), *measures
    )
