"""Exact nearest-neighbour search by cosine similarity, for inspecting a feature model's word vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.ml import ragged
from textpulse.ml.word_vectors import WordVectors
from textpulse.operators.ranking import rank_top_n
from textpulse.runtime import compute_shard_count

# Limit each vector block and each task's in-memory similarity matrix to about 32 MB.
_MAX_BLOCK_VALUES = _COSINES_AT_ONCE = 1 << 22
_SINGLE_BLOCK_MAX_WORDS = 1000

# Similarities equal to this many decimals are treated as ties, so floating-point error does not affect ranking.
_TIE_DECIMALS = 13


def find_nearest_words(
    vectors: WordVectors, k: int = 5, max_block_size: int | None = None
) -> DataFrame:
    """Return ``(word, rank, neighbour, cosine)`` for each word's ``k`` nearest neighbours, excluding zero vectors.

    Words are hash-partitioned into blocks, and each task compares a pair of blocks (a tile) by matrix product. Only
    each word's top ``k`` per tile are emitted, so the cross join is never materialized and no task holds the table.
    Each vector is shuffled twice per block, so blocks grow with the table, up to ``max_block_size`` words (by
    default, as many as fit in a task).
    """
    dimension = vectors.dimension
    max_block_size = max_block_size or math.ceil(_MAX_BLOCK_VALUES / max(1, dimension))
    n_blocks = compute_shard_count(
        vectors.n_words, _SINGLE_BLOCK_MAX_WORDS, max_block_size
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = pc.field("asks")
        return pa.concat_tables(
            _iter_best_matches(
                tile.filter(is_query),
                tile.filter(~is_query).sort_by("word"),
                dimension,
                k,
            )
        )

    own = F.pmod(F.xxhash64("word"), F.lit(n_blocks)).cast("int")
    other = F.col("other")
    roles = F.stack(F.lit(2), F.lit(True), own, other, F.lit(False), other, own).alias(
        "asks", "asking", "answering"
    )
    tiles = (
        vectors.table.filter(F.exists("vector", lambda value: value != 0))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .select("word", "vector", roles)
        .groupBy("asking", "answering")
    )
    matches = tiles.applyInArrow(
        search_tile, "word string, neighbour string, cosine double"
    )
    similarity_order = [F.round("cosine", _TIE_DECIMALS).desc(), F.asc("neighbour")]
    return rank_top_n(matches, similarity_order, k, within=["word"]).select(
        "word", "rank", "neighbour", "cosine"
    )


def _iter_best_matches(
    queries: pa.Table, candidates: pa.Table, dimension: int, k: int
) -> Iterator[pa.Table]:
    """Yield the top matches for each batch of query words. ``candidates`` must be sorted by word in byte order."""
    matrix = _to_unit_vectors(candidates, dimension).T
    step = math.ceil(_COSINES_AT_ONCE / max(1, candidates.num_rows))
    for offset in range(0, max(1, queries.num_rows), step):
        batch = queries.slice(offset, step)
        yield _select_top_k(
            _to_unit_vectors(batch, dimension) @ matrix, batch, candidates, k
        )


def _select_top_k(
    cosines: np.ndarray, queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    scores = cosines.round(_TIE_DECIMALS)
    rows = np.arange(queries.num_rows)
    # Select k + 1 candidates because a word may match itself.
    top_indices = np.empty((min(k + 1, candidates.num_rows), len(rows)), np.intp)
    for indices_at_rank in top_indices:
        indices_at_rank[:] = scores.argmax(axis=1)
        scores[rows, indices_at_rank] = -np.inf
    row_idx = np.tile(rows, len(top_indices))
    col_idx = top_indices.ravel()
    matches = {
        "word": queries["word"].take(row_idx),
        "neighbour": candidates["word"].take(col_idx),
    }
    return pa.table({**matches, "cosine": cosines[row_idx, col_idx]}).filter(
        pc.field("word") != pc.field("neighbour")
    )


def _to_unit_vectors(words: pa.Table, dimension: int) -> np.ndarray:
    matrix = ragged.to_matrix(words["vector"], dimension).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
