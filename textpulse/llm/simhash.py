"""Detect near-duplicate texts using SimHash fingerprints (Charikar, 2002) and exact vantage-point tree search."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.cells import Tile, join_in_cells
from textpulse.llm.components import connected_components, union_pairs
from textpulse.llm.frames import filter_kept_rows, salted_left_join, materialize
from textpulse.llm.texts import map_texts
from textpulse.llm.vantage_tree import (
    find_near_pairs,
    build_tree_metrics,
    route_to_shards,
)

HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    ASCII letters are lowercased and the text is split on whitespace. Each shingle of ``shingle_words`` space-joined
    words is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes. A text with
    fewer words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return map_texts(text, lambda: compute_fingerprints, "long")


def find_simhash_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    n_trees: int = 3,
    shard_rows: int = 65_536,
) -> DataFrame:
    """Return ``(id_col, fingerprint, component_id, kept)`` for each row of ``docs``; other columns are ignored.

    Texts, including blank ones, are connected if the Hamming distance between their :func:`simhash` fingerprints is at
    most ``max_distance``. ``component_id`` is the minimum id in the connected component, and the row with that id is
    kept. Rows with the same id share a component. A row with a null id adds no edges and is always kept; it gets its
    fingerprint's component, or null if there is none. ``n_trees`` and ``shard_rows`` affect only performance; see
    :func:`find_fingerprint_components`.
    """
    df = docs.select(
        F.col(id_col).cast("long").alias("id"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    )
    components = find_fingerprint_components(
        materialize(df, "fingerprints"), max_distance, n_trees, shard_rows
    )
    is_kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return components.select(
        F.col("id").alias(id_col), "fingerprint", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **kwargs
) -> DataFrame:
    """Deduplicate ``docs`` with :func:`find_simhash_duplicates`, preserving all columns. Repeated rows are kept once."""
    return filter_kept_rows(
        docs,
        find_simhash_duplicates(docs, id_col=id_col, text_col=text_col, **kwargs),
        id_col,
        text_col,
    )


def find_fingerprint_components(
    df: DataFrame, max_distance: int, n_trees: int, shard_rows: int
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``(id, fingerprint)``.

    Fingerprints are deduplicated before the search. The top levels of each of the ``n_trees`` vantage-point trees
    partition them into shards of at most roughly ``shard_rows`` rows, replicating points near a boundary to the shards
    across it. Each shard builds its subtree, skips already connected pairs, and emits at most one edge per fingerprint.
    """
    if not (0 <= max_distance < 64 and 1 <= n_trees <= 64):
        raise ValueError("max_distance must be from 0 to 63, and n_trees from 1 to 64")
    metrics = build_tree_metrics(max_distance, n_trees)

    def unpack_points(points: pa.StructArray):
        return (
            points.field("bits").to_numpy().view(np.uint64),
            metrics[points.field("tree")[0].as_py()],
        )

    def route_points(
        sample: pa.Array, points: pa.Array, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, metric = unpack_points(points)
        return route_to_shards(
            unpack_points(sample)[0], fingerprints, n_shards, metric, max_distance
        )

    def find_edges(tile: Tile) -> pa.Table:
        ids, (fingerprints, metric) = tile.rows["id"].to_numpy(), unpack_points(
            tile.rows["point"].combine_chunks()
        )
        indices = np.arange(len(ids))
        roots = np.arange(len(ids))
        build_indices = indices[: tile.n_homes]
        probe_indices = indices[tile.first_probe :]
        for pairs in find_near_pairs(
            fingerprints,
            build_indices,
            probe_indices,
            metric,
            max_distance,
            groups=roots,
        ):
            union_pairs(roots, *pairs)
        return pa.table({"id": ids, "root": ids[roots]}).filter(roots != indices)

    distinct_fingerprints = materialize(
        df.dropna().groupBy("fingerprint").agg(F.min("id").alias("id")),
        "distinct-fingerprints",
    )
    points = distinct_fingerprints.withColumn(
        "tree", F.explode(F.lit(list(range(n_trees))))
    ).select(
        F.col("tree").cast("string").alias("cell"),
        "id",
        F.struct("tree", F.col("fingerprint").alias("bits")).alias("point"),
    )
    components = connected_components(
        join_in_cells(
            points, route_points, find_edges, "id long, root long", shard_rows
        )
    )
    component_lookup = distinct_fingerprints.join(components, "id", "left")
    component_lookup = component_lookup.select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    return salted_left_join(df, component_lookup, ["fingerprint"], "id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxhash.xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Iterate over word shingles, tokenizing in chunks to avoid holding a long text's full word list in memory."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(islice(words, shingle_words))
    iterators = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )
