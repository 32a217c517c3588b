"""Remove substrings that also occur in an earlier document, using a suffix array (Lee et al., "Deduplicating Training
Data Makes Language Models Better", 2022).

Suffixes with a common prefix of ``min_bytes`` bytes are adjacent in the suffix array, which is built in independent
buckets. Each suffix is bucketed by its *anchor* (a minimizer): the minimum hash over the short substrings of its first
``min_bytes`` bytes. Suffixes with the same prefix therefore have the same anchor. Consecutive suffixes assigned to the
same bucket are shuffled together as one *piece* of text.

1. Hash-partition the documents into blocks. This is the only shuffle of full texts; steps 2, 3 and 6 all reuse it.
2. Count the anchors and assign buckets to those found in multiple documents; no others can produce a duplicate.
   Anchors first seen in the same page of text share a bucket, so that a copied passage stays in long pieces. A *hot*
   anchor is salted across a number of buckets that depends on its frequency.
3. Extract the pieces from each block.
4. Sort each bucket with deep-shallow suffix sorting. A suffix that ties with one from an earlier document starts a
   duplicate.
5. Repartition the first occurrences from salted buckets by their bytes, and sort them in the same way.
6. Merge each block's duplicates into spans and remove them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from textpulse.llm.deep_shallow import compute_suffix_ranks
from textpulse.llm.frames import hash_bucket, get_shuffle_partitions
from textpulse.llm.texts import (
    to_byte_buffer,
    expand_ranges,
    from_bytes,
    sliding_uint64,
    sizes_to_offsets,
    null_to_empty,
    mix_hash64,
    slice_by_size,
)

_PAGE_BYTES = 512
_ANCHORS_PER_COUNT_SHARD = 1 << 20
_POSITIONS_PER_BATCH = 1 << 15
_SORT_BYTES = 1 << 21
_INT64_MAX = np.iinfo(np.int64).max

_ANCHOR_COUNTS_SCHEMA = "shard int, block int, tails array<int>, pages array<short>, n_docs array<byte>, n_uses array<short>"
_SHARED_ANCHORS_SCHEMA = (
    "block int, shard int, tails array<int>, buckets array<int>, salted array<boolean>"
)
# A run of suffixes that start duplicates. If ``like`` is set, it is the block offset of a matching run, and each
# suffix is a duplicate only if its counterpart in that run is.
_REPEATS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "start": pa.int64(),
        "n_suffixes": pa.int64(),
        "like": pa.int64(),
    }
)
_PIECES_SCHEMA = pa.schema(
    [
        *_REPEATS_SCHEMA,
        ("bucket", pa.int64()),
        ("salted", pa.bool_()),
        ("id", pa.int64()),
        ("bytes", pa.binary()),
    ]
)
_RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 50,
    block_bytes: int = 1 << 22,
    bucket_uses: int = 1024,
) -> DataFrame:
    """Deduplicate substrings across documents, returning ``(id_col, n_bytes, spans, kept)`` for each input row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs in a document
    with a smaller id. ``spans`` lists the maximal removed ranges as ``(start, end)`` byte offsets, end exclusive.
    ``kept`` holds the remaining bytes; it is binary because a span boundary may fall inside a character.

    Other input columns are ignored, and null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last. ``block_bytes`` is the average amount of text a task holds in memory,
    and an anchor is salted if it occurs more than ``bucket_uses`` times. Neither setting affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("id"),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs_df.sparkSession)
    anchor_bytes = max(8, min(32, min_bytes // 2 - 1))
    n_anchors = 2 * n_bytes / (min_bytes - anchor_bytes + 2)
    steps = _DedupSteps(
        min_bytes,
        anchor_bytes,
        max(n_partitions, math.ceil(n_anchors / _ANCHORS_PER_COUNT_SHARD)),
        bucket_uses,
    )

    def group_by_block() -> GroupedData:
        block_id = hash_bucket(
            max(n_partitions, math.ceil(n_bytes / block_bytes)), "id", "text"
        )
        return (
            texts_df.select(block_id, "id", "text")
            .toDF("block", "id", "text")
            .groupBy("block")
        )

    def sort_buckets(df: DataFrame) -> DataFrame:
        fallback_bucket = F.when(
            F.col("bytes").isNull(), F.xxhash64("block", "start")
        ).otherwise(F.xxhash64("bytes"))
        df = df.withColumn("bucket", F.coalesce("bucket", fallback_bucket)).repartition(
            "bucket"
        )
        return df.sortWithinPartitions("bucket", "id").mapInArrow(
            steps.sort_buckets, from_arrow_schema(_PIECES_SCHEMA)
        )

    anchor_counts_df = group_by_block().applyInArrow(
        lambda table: steps.count_anchors(table), _ANCHOR_COUNTS_SCHEMA
    )
    shared_by_block = (
        anchor_counts_df.groupBy("shard")
        .applyInArrow(lambda table: steps.find_shared(table), _SHARED_ANCHORS_SCHEMA)
        .groupBy("block")
    )
    pieces_df = (
        group_by_block()
        .cogroup(shared_by_block)
        .applyInArrow(
            lambda left, right: steps.cut_pieces(left, right),
            from_arrow_schema(_PIECES_SCHEMA),
        )
    )
    duplicates_by_block = (
        sort_buckets(sort_buckets(pieces_df))
        .select(_REPEATS_SCHEMA.names)
        .groupBy("block")
    )
    result_df = (
        group_by_block()
        .cogroup(duplicates_by_block)
        .applyInArrow(
            lambda left, right: steps.cut_repeats(left, right), _RESULT_SCHEMA
        )
    )
    return result_df.withColumnRenamed("id", id_col)


class _TextBlock(NamedTuple):
    """A block's texts, concatenated in a deterministic order so that offsets are the same in every step."""

    number: int
    ids: pa.Array
    text: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> _TextBlock:
        docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
        return cls(
            docs["block"][0].as_py(),
            docs["id"].combine_chunks(),
            *to_byte_buffer(docs["text"].combine_chunks()),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side logic for each step. An anchor packs a shard id (high bits) and a 32-bit hash tail (low bits)."""

    min_bytes: int
    anchor_bytes: int
    n_shards: int
    bucket_uses: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Return the block's anchors by shard, with their first page, document count (capped at 2) and frequency."""
        block = _TextBlock.of(docs)
        anchors, starts, counts = self._runs(block)
        group_starts = _find_run_starts(anchors)
        doc_idx = block.row_at(starts)
        n_docs = 1 + (
            np.minimum.reduceat(doc_idx, group_starts)
            != np.maximum.reduceat(doc_idx, group_starts)
        )
        # A run can only be longer than ``min_bytes`` if its anchor recurs within it.
        n_occurrences = np.add.reduceat(1 + counts // self.min_bytes, group_starts)
        shards, list_columns = _collect_lists_by_key(
            anchors[group_starts] >> 32,
            tails=anchors[group_starts].astype(np.int32),
            pages=(np.minimum.reduceat(starts, group_starts) // _PAGE_BYTES).astype(
                np.int16
            ),
            n_docs=n_docs.astype(np.int8),
            n_uses=np.minimum(n_occurrences, np.iinfo(np.int16).max).astype(np.int16),
        )
        return pa.table(
            {
                "shard": shards,
                "block": np.full_like(shards, block.number),
                **list_columns,
            }
        )

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        """Return this shard's anchors that occur in multiple documents, with their buckets, grouped by block."""
        tails, pages, n_docs, n_occurrences = (
            _flatten_lists(anchor_counts[name])
            for name in ("tails", "pages", "n_docs", "n_uses")
        )
        unique_tails, anchor_idx = np.unique(tails, return_inverse=True)
        shared_idx = np.flatnonzero((np.bincount(anchor_idx, n_docs) > 1)[anchor_idx])
        n_occurrences = np.bincount(anchor_idx, n_occurrences)[anchor_idx[shared_idx]]
        anchor_idx = anchor_idx[shared_idx]
        block_ids = _repeat_per_tail(anchor_counts, "block")[shared_idx]
        first_page = np.full(len(unique_tails), _INT64_MAX)
        np.minimum.at(
            first_page, anchor_idx, block_ids << 16 | pages[shared_idx].view(np.uint16)
        )
        # Round the salt count up to a power of four, so that anchors from the same passage usually get the same count.
        n_salts = 4 ** np.ceil(
            np.log2(np.maximum(1, n_occurrences / self.bucket_uses)) / 2
        ).astype(np.int64)
        buckets = (
            mix_hash64(first_page[anchor_idx].view(np.uint64)).view(np.int64)
            + block_ids % n_salts
        )
        block_ids, list_columns = _collect_lists_by_key(
            block_ids,
            tails=tails[shared_idx],
            buckets=buckets.astype(np.int32),
            salted=n_salts > 1,
        )
        return pa.table(
            {
                "block": block_ids,
                "shard": np.full_like(block_ids, anchor_counts["shard"][0].as_py()),
                **list_columns,
            }
        )

    def cut_pieces(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract the suffix runs of shared anchors, merging adjacent runs for the same bucket into one piece."""
        block = _TextBlock.of(docs)
        anchor_keys = _repeat_per_tail(shared_anchors, "shard") << 32 | _flatten_lists(
            shared_anchors["tails"]
        ).view(np.uint32)
        anchors, starts, counts = self._runs(block)
        match_starts, match_ends = (
            np.searchsorted(anchors, anchor_keys, side) for side in ("left", "right")
        )
        matched_idx = expand_ranges(match_starts, match_ends - match_starts)
        bucket_columns = (
            np.repeat(_flatten_lists(shared_anchors[name]), match_ends - match_starts)
            for name in ("buckets", "salted")
        )
        runs = np.stack([starts[matched_idx], counts[matched_idx], *bucket_columns])
        starts, counts, buckets, salted = runs = runs[:, np.argsort(runs[0])]
        group_starts = _find_run_starts(
            starts - sizes_to_offsets(counts)[:-1], buckets, salted
        )
        (starts, _, buckets, salted), counts = runs[:, group_starts], np.add.reduceat(
            counts, group_starts
        )
        return _build_padded_table(
            block=np.full(len(starts), block.number),
            start=starts,
            n_suffixes=counts,
            bucket=buckets,
            salted=salted > 0,
            id=block.ids.take(block.row_at(starts)).fill_null(_INT64_MAX),
            bytes=_extract_substrings(block.text, starts, counts + self.min_bytes - 1),
        )

    def sort_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Suffix-sort pieces in chunks. Input must be ordered by bucket and id; rows with null bytes pass through.

        A bucket may span several chunks. Only its pieces that contain a first occurrence are carried over, so memory
        use does not grow with the number of duplicates.
        """
        carryover = _PIECES_SCHEMA.empty_table()
        for batch in (batch.cast(_PIECES_SCHEMA) for batch in batches):
            yield batch.filter(batch["bytes"].is_null())
            pieces = pa.table(batch.filter(batch["bytes"].is_valid()))
            for chunk in slice_by_size(
                pieces["n_suffixes"].to_numpy(), _SORT_BYTES // self.min_bytes
            ):
                results, carryover = self._sort(
                    pa.concat_tables([carryover, pieces[chunk]]), carryover.num_rows
                )
                yield from results.combine_chunks().to_batches()

    def cut_repeats(self, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove duplicate spans from the block, returning each document's removed spans and remaining bytes."""
        block = _TextBlock.of(docs)
        starts, ends = (
            np.flatnonzero(
                np.diff(_repeat_start_mask(duplicates, len(block.text)), prepend=False)
            )
            .reshape(-1, 2)
            .T
        )
        ends = ends + self.min_bytes - 1
        doc_idx = block.row_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_idx = doc_idx[is_span_start]

        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.text)
        )
        remaining = block.text[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        n_bytes = np.diff(block.offsets)
        span_offsets = np.searchsorted(doc_idx, np.arange(len(block.offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - block.offsets[doc_idx], ends - block.offsets[doc_idx]],
            ["start", "end"],
        )
        return pa.table(
            {
                "id": block.ids,
                "n_bytes": n_bytes,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": from_bytes(
                    remaining,
                    n_bytes - np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
                ),
            }
        )

    def _sort(self, pieces: pa.Table, n_carryover: int) -> tuple[pa.Table, pa.Table]:
        """Return the duplicates and unresolved suffixes after the first ``n_carryover`` pieces, and the next carryover."""
        block_ids, starts, counts, buckets, salted, doc_ids = (
            pieces[name].to_numpy()
            for name in ("block", "start", "n_suffixes", "bucket", "salted", "id")
        )
        text, offsets = to_byte_buffer(pieces["bytes"].combine_chunks())
        suffixes = expand_ranges(offsets[:-1], counts)
        block_positions = expand_ranges(starts, counts)
        piece_idx = np.repeat(np.arange(len(counts)), counts)
        suffix_idx = np.arange(len(suffixes))
        ranks = compute_suffix_ranks(text, suffixes, self.min_bytes, buckets[piece_idx])
        first_idx = np.full(len(ranks), _INT64_MAX)
        np.minimum.at(first_idx, ranks, suffix_idx)
        first_idx = first_idx[ranks]

        is_duplicate = (piece_idx >= n_carryover) & (
            doc_ids[piece_idx[first_idx]] < doc_ids[piece_idx]
        )
        is_unresolved = (piece_idx >= n_carryover) & salted[piece_idx] & ~is_duplicate
        is_backref = (
            is_unresolved
            & (first_idx != suffix_idx)
            & (block_ids[piece_idx[first_idx]] == block_ids[piece_idx])
        )
        next_pass_idx = np.flatnonzero(is_unresolved & ~is_backref)
        results = [
            _encode_suffix_runs(
                block_ids[piece_idx[is_duplicate]], start=block_positions[is_duplicate]
            ),
            _encode_suffix_runs(
                block_ids[piece_idx[is_backref]],
                start=block_positions[is_backref],
                like=block_positions[first_idx[is_backref]],
            ),
            _build_padded_table(
                block=block_ids[piece_idx[next_pass_idx]],
                start=block_positions[next_pass_idx],
                n_suffixes=np.ones_like(next_pass_idx),
                salted=np.zeros(len(next_pass_idx), bool),
                id=doc_ids[piece_idx[next_pass_idx]],
                bytes=_extract_substrings(
                    text,
                    suffixes[next_pass_idx],
                    np.full(len(next_pass_idx), self.min_bytes),
                ),
            ),
        ]
        return pa.concat_tables(results), pieces.take(
            np.unique(piece_idx[first_idx[buckets[piece_idx] == buckets[-1]]])
        )

    def _runs(self, block: _TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and length of each run of suffixes that share an anchor, sorted by anchor."""
        has_full_window = np.ones(len(block.text), bool)
        n_short_suffixes = np.minimum(np.diff(block.offsets), self.min_bytes - 1)
        has_full_window[
            expand_ranges(block.offsets[1:] - n_short_suffixes, n_short_suffixes)
        ] = False
        runs = [np.zeros((3, 0), np.int64)]
        for batch_start in range(
            0, len(block.text) - self.min_bytes + 1, _POSITIONS_PER_BATCH
        ):
            minimizers = self._least_hashes(
                block.text[
                    batch_start : batch_start
                    + _POSITIONS_PER_BATCH
                    + self.min_bytes
                    - 1
                ]
            )
            is_valid = has_full_window[batch_start : batch_start + len(minimizers)]
            starts = _find_run_starts(minimizers, is_valid)
            hashes = mix_hash64(minimizers[starts])
            anchors = ((hashes >> 32) % self.n_shards << 32 | hashes & 0xFFFFFFFF).view(
                np.int64
            )
            runs.append(
                np.stack(
                    [
                        anchors,
                        batch_start + starts,
                        np.diff(starts, append=len(minimizers)),
                    ]
                )[:, is_valid[starts]]
            )
        anchors, starts, counts = np.concatenate(runs, axis=1)
        order = np.argsort(anchors)
        return anchors[order], starts[order], counts[order]

    def _least_hashes(self, text: np.ndarray) -> np.ndarray:
        """Return the minimum hash over the ``anchor_bytes``-byte substrings of each ``min_bytes``-byte window."""
        word_hashes = mix_hash64(sliding_uint64(text))
        hashes = np.zeros(len(text) - self.anchor_bytes + 1, np.uint64)
        for offset in (*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8):
            hashes = mix_hash64(hashes + word_hashes[offset : offset + len(hashes)])
        covered = 1
        window = self.min_bytes - self.anchor_bytes + 1
        while step := min(covered, window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes


def _repeat_start_mask(duplicates: pa.Table, n_positions: int) -> np.ndarray:
    """Return a boolean mask of the block positions where a duplicate starts."""
    mask = np.zeros(n_positions, bool)
    sorted_runs = duplicates.sort_by("like", null_placement="at_start").select(
        ["start", "n_suffixes", "like"]
    )
    for start, count, ref_start in zip(*sorted_runs.to_pydict().values(), strict=True):
        mask[start : start + count] = (
            True if ref_start is None else mask[ref_start : ref_start + count]
        )
    return mask


def _encode_suffix_runs(block_ids: np.ndarray, **positions: np.ndarray) -> pa.Table:
    """Run-length encode suffixes, with one row per run within a block in which all ``positions`` increase by one."""
    run_starts = _find_run_starts(
        block_ids,
        *(values - np.arange(len(block_ids)) for values in positions.values()),
    )
    start_columns = {name: values[run_starts] for name, values in positions.items()}
    return _build_padded_table(
        block=block_ids[run_starts],
        n_suffixes=np.diff(run_starts, append=len(block_ids)),
        **start_columns,
    )


def _build_padded_table(**columns: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Table:
    """Build a table with :data:`_PIECES_SCHEMA`, filling missing columns with nulls."""
    return pa.table(
        [
            columns.get(name, pa.nulls(len(columns["block"])))
            for name in _PIECES_SCHEMA.names
        ],
        schema=_PIECES_SCHEMA,
    )


def _extract_substrings(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.ChunkedArray:
    arrays = (
        from_bytes(text[expand_ranges(starts[chunk], sizes[chunk])], sizes[chunk])
        for chunk in slice_by_size(sizes, _SORT_BYTES)
    )
    return pa.chunked_array(arrays, pa.binary())


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _collect_lists_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Group consecutive equal keys, returning the group keys and each column collected into one list per group."""
    group_starts = _find_run_starts(keys)
    offsets = np.append(group_starts, len(keys))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return keys[group_starts].astype(np.int32), list_columns


def _flatten_lists(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _repeat_per_tail(table: pa.Table, col_name: str) -> np.ndarray:
    """Repeat each value of a column once per element of that row's ``tails`` list."""
    return np.repeat(
        table[col_name].to_numpy().astype(np.int64),
        pc.list_value_length(table["tails"]).to_numpy(),
    )
