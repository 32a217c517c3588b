"""Sum the word vectors of each post, for a vector table of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.functions.numbers import all_finite
from textpulse.ml import ragged
from textpulse.operators.ranking import count_desc_order, rank_top_n
from textpulse.operators.words import explode_tokens
from textpulse.runtime import broadcast_or_materialize, materialize

# 128 MiB of float32 values per Python worker.
MAX_BROADCAST_VALUES = 2**25

_TOKENS_PER_CHUNK = 2048


class VectorSums(NamedTuple):
    """Word vector sums for a batch of posts, with their total and in-vocabulary token counts."""

    sums: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray

    def means(self) -> np.ndarray:
        """Return the mean word vectors. Out-of-vocabulary tokens count as zero vectors."""
        return self.sums / np.maximum(self.n_tokens, 1)[:, None]

    def features(self) -> np.ndarray:
        """Return the L2-normalized sums. Zero vectors are left unchanged."""
        norms = np.sqrt(np.einsum("ij,ij->i", self.sums, self.sums))
        return self.sums / np.where(norms > 0, norms, 1)[:, None]


def _sum_token_vectors(matrix: np.ndarray, token_ids: ragged.RaggedArray) -> np.ndarray:
    """Sum the matrix rows for each post's token IDs. Equal-length posts are batched into dense blocks for speed."""
    sums = np.zeros((len(token_ids.lengths), matrix.shape[1]))
    starts = token_ids.starts
    for length in np.unique(token_ids.lengths[token_ids.lengths > 0]):
        rows = np.flatnonzero(token_ids.lengths == length)
        step = max(1, _TOKENS_PER_CHUNK // length)
        for chunk in np.split(rows, range(step, len(rows), step)):
            block = token_ids.values[np.arange(length)[:, None] + starts[chunk]]
            for sub_block in np.split(
                block, range(_TOKENS_PER_CHUNK, length, _TOKENS_PER_CHUNK)
            ):
                sums[chunk] += matrix.take(sub_block, axis=0).sum(
                    axis=0, dtype=np.float64
                )
    return sums


def _compute_vector_sums(
    tokens: pa.Array,
    vocab: pa.Array,
    matrix: np.ndarray,
    joined: pa.Array | None = None,
) -> VectorSums:
    """Sum the vectors of each post's tokens found in ``vocab``, plus any additional vectors in ``joined``."""
    token_ids = ragged.tokens_to_indices(tokens, vocab)
    sums = _sum_token_vectors(matrix, token_ids)
    n_known = token_ids.lengths
    if joined is not None:
        vectors = ragged.to_matrix(pc.list_flatten(joined), matrix.shape[1])
        joined_ids = ragged.RaggedArray(
            np.arange(len(vectors)),
            pc.list_value_length(joined).fill_null(0).to_numpy(),
        )
        sums = sums + _sum_token_vectors(vectors, joined_ids)
        n_known = n_known + joined_ids.lengths
    return VectorSums(
        sums,
        pc.list_value_length(tokens).to_numpy().astype(np.int32),
        n_known.astype(np.int32),
    )


class WordVectors:
    """A ``(word, vector)`` lookup table with one row per word.

    A table of up to ``max_broadcast_values`` values is broadcast, so posts are featurized without a shuffle.
    For larger tables, only the most frequent words in the posts are broadcast. The remaining tokens are few and
    have no hot keys, so their vectors are looked up with a join. Both strategies give the same result.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_values: int = MAX_BROADCAST_VALUES
    ) -> None:
        self.table = table.select("word", "vector")
        self.n_words, self.checksum, n_finite, self.dimension, max_dimension = (
            self.table.agg(
                F.count("*"),
                F.bit_xor(F.xxhash64("word", "vector")),
                F.count_if(all_finite(F.col("vector"))),
                F.min(F.size("vector")),
                F.max(F.size("vector")),
            ).first()
        )
        if (
            not self.n_words
            or n_finite < self.n_words
            or self.dimension != max_dimension
        ):
            raise ValueError(
                "a feature model needs word vectors, all of them finite and of one length"
            )
        self._max_broadcast_words = max(1, max_broadcast_values // self.dimension)

    @property
    def needs_join(self) -> bool:
        """Whether the table is too large to broadcast in full, so featurizing posts requires a shuffle."""
        return self.n_words > self._max_broadcast_words

    def derive(
        self,
        posts: DataFrame,
        tokens_col: str,
        schema: StructType,
        compute_fn: Callable[[VectorSums], Sequence],
    ) -> DataFrame:
        """Add the columns in ``schema`` to the posts by applying ``compute_fn`` to each batch's vector sums.

        ``compute_fn`` runs in the same UDF as the summation, so a classifier's features never leave the task.
        """
        passthrough_cols = [name for name in posts.columns if name not in schema.names]
        if self.needs_join:
            posts, vectors_bc = self._join_rare_words(posts, tokens_col)
            input_cols = [tokens_col, "_joined"]
        else:
            vectors_bc, input_cols = self._whole_table, [tokens_col]

        @F.arrow_udf(schema)
        def derive_columns(token_lists: pa.Array, *joined: pa.Array) -> pa.Array:
            columns = compute_fn(
                _compute_vector_sums(token_lists, *vectors_bc.value, *joined)
            )
            return pa.StructArray.from_arrays(columns, names=schema.names)

        return posts.withColumn("_derived", derive_columns(*input_cols)).select(
            *passthrough_cols, "_derived.*"
        )

    @cached_property
    def _whole_table(self) -> Broadcast:
        return self._broadcast(self.table)

    def _broadcast(self, bounded_df: DataFrame) -> Broadcast:
        table = bounded_df.toArrow()
        vocab_and_matrix = table["word"].combine_chunks(), ragged.to_matrix(
            table["vector"], self.dimension
        )
        return self.table.sparkSession.sparkContext.broadcast(vocab_and_matrix)

    def _join_rare_words(
        self, posts: DataFrame, tokens_col: str
    ) -> tuple[DataFrame, Broadcast]:
        """Return the posts with rare-token vectors in ``_joined``, and a broadcast of the frequent words' vectors."""
        indexed = materialize(posts.withColumn("_row", F.monotonically_increasing_id()))
        exploded = explode_tokens(indexed, F.col(tokens_col), "_row")
        counts = exploded.groupBy("word").agg(F.count("*").alias("n"))
        frequent = broadcast_or_materialize(
            rank_top_n(counts, count_desc_order(), self._max_broadcast_words).select(
                "word"
            )
        )
        rare = exploded.join(frequent, "word", "left_anti").join(self.table, "word")
        rare_per_post = rare.groupBy("_row").agg(
            F.collect_list("vector").alias("_joined")
        )
        return indexed.join(rare_per_post, "_row", "left"), self._broadcast(
            self.table.join(frequent, "word")
        )
