"""Text helpers for Spark columns and NumPy byte buffers. Whitespace means the space character and U+0009 to U+000D."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21

_SECTION_PATTERN = re.compile(rb"(?s).{1,%d}\S*" % SLICE_BYTES)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def single_spaced(text: Column | str) -> Column:
    """Collapse each run of whitespace into a single space. Null becomes an empty string."""
    # Skip single spaces: they need no replacement and would account for nearly all matches.
    return F.regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def map_texts(
    text: Column | str,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a transform to Arrow arrays of whole texts. Null is treated as empty, and invalid UTF-8 becomes U+FFFD."""
    return map_slices(
        F.make_valid_utf8(null_to_empty(text)), transform_factory, return_type
    )


def map_slices(
    column: Column,
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a transform, created once per task by ``transform_factory``, to a string, binary or array column.

    The transform receives about :data:`SLICE_BYTES` per call, so its memory use is independent of Spark's batch size.
    """

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            lengths = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in slice_by_size(
                lengths.fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield transform(batch[row_slice])

    return apply(column)


def iter_section_batches(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield sections in batches of about :data:`SLICE_BYTES`, with the index of each section's source text.

    A text longer than that is split at whitespace into sections, with no bytes dropped. Any other text is one section.
    """
    data, offsets = to_byte_buffer(texts)
    oversized_rows = np.flatnonzero(np.diff(offsets) > SLICE_BYTES)
    split_points = {
        row: [
            match.start()
            for match in _SECTION_PATTERN.finditer(data, offsets[row], offsets[row + 1])
        ][1:]
        for row in oversized_rows
    }
    text_idx = np.sort(
        np.array(
            [
                *range(len(texts)),
                *(row for row in split_points for _ in split_points[row]),
            ],
            np.int64,
        )
    )
    sizes = np.diff(
        np.sort(
            [*offsets, *(point for row in split_points for point in split_points[row])]
        )
    )
    sections = from_bytes(data, sizes).view(pa.string())
    for row_slice in slice_by_size(sizes, SLICE_BYTES):
        yield sections[row_slice], text_idx[row_slice]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null texts, and their offsets (see :func:`sizes_to_offsets`)."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a byte buffer into an Arrow binary array with the given item sizes."""
    buffers = [None, pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. Used to build chained hashes."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed
