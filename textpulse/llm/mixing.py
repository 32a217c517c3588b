"""Mix sources according to target weights into shuffled, equally sized shards.

Each source's documents are concatenated in a seeded random order, repeated for each additional epoch, until the
source's target size is reached. This stream is split into fixed-size blocks, and each document is assigned in full to
the block that contains its midpoint. The number of blocks is the source's quota.

A binary tree then splits the quotas across shards. Each node samples its left child's allocation from a multivariate
hypergeometric distribution, which is equivalent to a global shuffle of all blocks and preserves the quotas exactly.
Each node is seeded by its position in the tree, so every shard can compute its allocation independently. An allocation
is a range within a seeded permutation of each source's blocks. Finally, documents are shuffled within each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.llm.frames import index_array, get_shuffle_partitions, materialize
from textpulse.llm.texts import expand_ranges, mix_hash64, word_count
from textpulse.runtime import collect_bounded, create_small_df

MAX_SOURCES = 500_000

# NumPy's hypergeometric sampler needs a population below one billion. The block size grows to stay within this limit.
_MAX_BLOCKS = 900_000_000
_FEISTEL_ROUNDS = 6

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix; see :func:`plan_mix`.

    ``units`` holds each distinct document and its size, ``targets`` holds each source's size and target, and ``draws``
    holds one ``(key, epoch, block, shard)`` row for each time a document is sampled.
    """

    docs: DataFrame
    key: Column
    id_col: str
    units: DataFrame
    targets: DataFrame
    draws: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Return ``(id, size, source_size, target, taken, source, shards)`` per input row; ``taken`` includes repeats."""
        shards_by_doc = self.draws.groupBy("key").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        return (
            self.units.join(shards_by_doc, "key", "left")
            .join(
                F.broadcast(self.targets),
                F.col("key.source").eqNullSafe(F.col("source")),
            )
            .withColumn("row_no", F.explode(index_array(F.col("n_rows"))))
            .select(
                F.col("key.id").alias(self.id_col),
                "size",
                "source_size",
                "target",
                (F.col("size") * F.size(shards)).alias("taken"),
                "source",
                shards.alias("shards"),
            )
        )

    def documents(self, shard_col: str | None = None) -> DataFrame:
        """Return each input row once per time it is sampled. Each shard is one partition, in shuffled order.

        If ``shard_col`` is set, the shard number is stored in that column, replacing any input column of the same name.
        """
        df = self.docs.select(self.key.alias("key"), F.struct("*").alias("row")).join(
            self.draws, "key"
        )
        df = df.repartitionById(self.n_shards, "shard").sortWithinPartitions(
            "shard", F.xxhash64("epoch", "key")
        )
        if shard_col is None:
            return df.select("row.*")
        return df.select(
            F.col("row").withField(shard_col, F.col("shard")).alias("row")
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size_fn: Callable[[Column], Column] = word_count,
    block_size: int = 2048,
    shard_size: int = 1 << 25,
    min_shards: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the size of ``docs``, sampling each document at most ``max_epochs`` times.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the list of sources (sorted by
    code point, nulls last). Sources without a weight are excluded. Targets come from :func:`allocate_capped_targets`,
    and each is met to within half a document. Sizes are measured by ``size_fn``, in words by default. The result depends
    on ``seed`` but not on partitioning or row order. The job fails if there are more than :data:`MAX_SOURCES` sources.

    Null sources and ids are treated as regular values. Documents of size 0, such as null texts, are never sampled. Rows
    with the same id, source and text are sampled together. Other columns pass through regardless of their names.
    """
    spark = docs.sparkSession
    source = F.col(source_col).cast("string")
    sort_hash = F.xxhash64(F.lit(seed), id_col, text_col)
    key = F.struct(
        sort_hash.alias("order"), F.col(id_col).alias("id"), source.alias("source")
    )
    doc_sizes = docs.select(
        key.alias("key"),
        F.coalesce(size_fn(F.col(text_col)), F.lit(0)).cast("long").alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_rows")), "mix-sizes"
    )

    totals = distinct_docs.groupBy("key.source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("size")
    )
    totals = collect_bounded(totals, MAX_SOURCES, "the list of sources").sort_by(
        "source"
    )
    sources = totals["source"].to_pylist()
    sizes = totals["size"].to_numpy()
    weights = weights(sources) if callable(weights) else weights
    source_weights = np.array([weights.get(name, 0) for name in sources], float)
    targets = allocate_capped_targets(
        source_weights, max_epochs * sizes, total_share * sizes.sum()
    )
    block_size = max(block_size, math.ceil(targets.sum() / _MAX_BLOCKS))
    n_shards = max(min_shards, math.ceil(targets.sum() / shard_size))

    rows = zip(
        range(len(sources)), sources, sizes.tolist(), targets.tolist(), strict=True
    )
    source_targets = create_small_df(
        spark, rows, "source_no int, source string, source_size long, target double"
    )
    blocks = _assign_blocks_to_shards(
        spark, np.ceil(targets / block_size).astype(np.int64), n_shards, seed
    )
    sampled_docs = _split_streams_into_blocks(
        _compute_stream_offsets(distinct_docs, source_targets), max_epochs, block_size
    )
    # Force a sort-merge join: Spark would underestimate the blocks' size from the shard count and broadcast them.
    draws = sampled_docs.join(blocks.hint("merge"), ["source_no", "block"]).select(
        "key", "epoch", "block", "shard"
    )
    return MixPlan(
        docs,
        key,
        id_col,
        distinct_docs,
        source_targets,
        materialize(draws, "mix-draws"),
        n_shards,
    )


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    if not (np.isfinite(weights) & (weights >= 0)).all() or total < 0:
        raise ValueError("weights and the total must be finite and not negative")
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            max(0, total - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        if not (over_cap := targets > caps).any():
            break
        targets[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the split tree and return per-source block counts for all preceding shards and for this shard."""
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, n_shards
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, n_left)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through a keyed pseudorandom permutation of 0 to ``size - 1``.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range (Black and
    Rogaway, "Ciphers with Arbitrary Finite Domains", 2002), so the full permutation is never held in memory.
    """
    values = positions.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits = half_bits[pending]
        key = keys[pending].astype(np.uint64)
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix_hash64(key + 1)
            left, right = right, left ^ mix_hash64(mix_hash64(right + key)) & mask
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return ``(source_no, block, shard)`` for every block in each source's quota."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, shard_quotas = compute_shard_quotas(quotas, n_shards, shard, seed)
            sources = np.repeat(np.arange(len(quotas)), shard_quotas)
            blocks = permute(
                expand_ranges(offsets, shard_quotas),
                quotas[sources],
                sources + seed * MAX_SOURCES,
            )
            shards = np.full(len(blocks), shard, np.int32)
            yield pa.record_batch(
                {
                    "source_no": sources.astype(np.int32),
                    "block": blocks,
                    "shard": shards,
                }
            )

    shards = spark.range(
        n_shards, numPartitions=min(n_shards, spark.sparkContext.defaultParallelism)
    )
    return shards.mapInArrow(assign_blocks, "source_no int, block long, shard int")


def _compute_stream_offsets(
    distinct_docs: DataFrame, source_targets: DataFrame
) -> DataFrame:
    """Return each document with its source's columns, its ``length`` and its ``end`` offset in the source's stream.

    Cumulative sums are computed per range bucket of the sort hash and then combined, so a large source is distributed
    across all tasks.
    """
    bucket = F.shiftright(
        "key.order",
        64 - get_shuffle_partitions(distinct_docs.sparkSession).bit_length(),
    )
    df = distinct_docs.filter("size > 0").join(
        F.broadcast(source_targets), F.col("key.source").eqNullSafe(F.col("source"))
    )
    df = df.withColumns({"stretch": bucket, "length": F.col("size") * F.col("n_rows")})
    bucket_totals = df.groupBy("source_no", "stretch").agg(
        F.sum("length").alias("length")
    )
    bucket_offset = F.sum("length").over(
        Window.partitionBy("source_no").orderBy("stretch")
    ) - F.col("length")
    bucket_window = Window.partitionBy("source_no", "stretch").orderBy(
        "key.order", "key.id"
    )
    df = df.withColumn("end", F.sum("length").over(bucket_window))
    df = df.join(
        bucket_totals.select("source_no", "stretch", bucket_offset.alias("before")),
        ["source_no", "stretch"],
    )
    return df.withColumn("end", F.col("before") + F.col("end"))


def _split_streams_into_blocks(
    stream_offsets: DataFrame, max_epochs: int, block_size: int
) -> DataFrame:
    """Return one ``(key, epoch, source_no, block)`` row for each time a document is sampled.

    Each stream is truncated after the last document that ends within the target. From the rest of that epoch, the
    document closest in size to the remaining gap is added to the last block if it brings the total closer to the target.
    """
    df = materialize(
        stream_offsets.select(
            "key", "source_no", "source_size", "target", "length", "end"
        ),
        "mix-streams",
    )
    epoch_offset = F.col("epoch") * F.col("source_size")
    target = F.col("target")
    length = F.col("length")
    df = df.withColumn("epoch", F.explode(index_array(F.lit(max_epochs)))).filter(
        epoch_offset < target
    )
    df = df.withColumn("start", epoch_offset + F.col("end") - length)
    fits_target = F.col("start") + length <= target
    columns = ("key", "epoch", "source_no", "block")
    selected_docs = df.filter(fits_target).withColumn(
        "block", F.floor((F.col("start") + length / 2) / block_size)
    )

    # At most one document per source crosses the target boundary.
    gaps = df.filter(~fits_target & (F.col("start") < target)).select(
        "source_no", (target - F.col("start")).alias("gap")
    )
    candidates = (
        df.filter(~fits_target)
        .join(F.broadcast(gaps), "source_no")
        .withColumn("block", F.ceil(target / block_size) - 1)
    )
    size_error = F.abs(length - F.col("gap"))
    best_fit = F.min_by(F.struct(*columns), F.struct(size_error, "start")).alias("best")
    best_fit_docs = (
        candidates.filter(size_error < F.col("gap")).groupBy("source_no").agg(best_fit)
    )
    return selected_docs.select(*columns).union(best_fit_docs.select("best.*"))
