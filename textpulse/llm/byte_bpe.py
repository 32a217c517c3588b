"""Byte-level BPE encoding and decoding with tiktoken, from a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from textpulse.llm.texts import map_slices, map_texts

# The pre-tokenization pattern used to train the public GPT-2 vocabulary and its multilingual variant.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks ahead across a transition from non-whitespace to whitespace.
SAFE_BOUNDARY_PATTERN = r"(?<=\S)[ \t\r\n]"

MAX_RANK_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer exposed as column functions.

    Token ids match tiktoken's ``encode_ordinary``, so special tokens are treated as plain text. Null text is encoded
    as an empty string. Rows are processed independently, so other columns and duplicate rows have no effect.

    Text is encoded in chunks of about ``chunk_chars`` characters, split before a match of ``safe_cut``, which produces
    the same ids as encoding the whole text. A custom ``pattern`` requires a compatible ``safe_cut``.
    """

    rank_lines: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN
    safe_cut: str = SAFE_BOUNDARY_PATTERN
    chunk_chars: int = 1 << 15

    @classmethod
    def from_file(cls, path: str | Path, **settings) -> ByteBpe:
        """Load a file of Base64 tokens and ranks. Its contents are serialized with tasks, so executors need no copy."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_RANK_FILE_BYTES:,} bytes")
        return cls(Path(path).read_bytes(), **settings)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        return map_texts(text, self._task(_encode), "array<int>")

    def count(self, text: Column | str) -> Column:
        """Count the tokens in the text."""
        return map_texts(text, self._task(_count), "long")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to raw bytes, which may not be valid UTF-8. Return null if any id is null or unknown."""
        return map_slices(
            F.col(ids) if isinstance(ids, str) else ids, self._task(_decode), "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass: ``ids`` as little-endian unsigned 32-bit integers, and ``decoded`` bytes."""
        return map_texts(
            text, self._task(_round_trip), "struct<ids: binary, decoded: binary>"
        )

    def chunks(self, text: str) -> Iterator[str]:
        """Split text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        boundary_regex = re.compile(self.safe_cut)
        while boundary := boundary_regex.search(text, start + self.chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _task(
        self, batch_fn: Callable[[_Codec, pa.Array], pa.Array]
    ) -> Callable[[], Callable[[pa.Array], pa.Array]]:
        return lambda: partial(batch_fn, _Codec(self))


class _Codec:
    """Holds the tiktoken encodings for a single task."""

    def __init__(self, vocabulary: ByteBpe):
        lines = filter(None, map(bytes.split, vocabulary.rank_lines.splitlines()))
        self.vocabulary = vocabulary
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.splitting = self._encoding(vocabulary.pattern)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> Iterator[list[int]]:
        """Yield the text's token ids, one chunk at a time."""
        for chunk in self.vocabulary.chunks(text):
            if len(chunk) <= 2 * self.vocabulary.chunk_chars:
                yield self.splitting.encode_ordinary(chunk)
            else:
                # A very long match can exceed tiktoken's regex limits, so pre-tokenize here and encode each match.
                yield from (
                    self.unsplit.encode_ordinary(m[0])
                    for m in regex.finditer(self.vocabulary.pattern, chunk)
                )

    def decode(self, ids: list[int | None] | None) -> bytes | None:
        if ids is None or None in ids:
            return None
        try:
            return self.splitting.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _encode(codec: _Codec, texts: pa.Array) -> pa.Array:
    ids = [
        np.concatenate([np.array(chunk, np.int32) for chunk in codec.encode(text)])
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _count(codec: _Codec, texts: pa.Array) -> pa.Array:
    return pa.array(
        [sum(map(len, codec.encode(text))) for text in texts.to_pylist()], pa.int64()
    )


def _decode(codec: _Codec, ids: pa.Array) -> pa.Array:
    return pa.array([codec.decode(row.as_py()) for row in ids], pa.binary())


def _round_trip(codec: _Codec, texts: pa.Array) -> pa.Array:
    packed = [bytearray() for _ in range(len(texts))]
    decoded = [bytearray() for _ in range(len(texts))]
    for i, text in enumerate(texts.to_pylist()):
        for ids in codec.encode(text):
            packed[i] += np.array(ids, "<u4").tobytes()
            decoded[i] += codec.splitting.decode_bytes(ids)
    return pa.StructArray.from_arrays(
        [pa.array(rows, pa.binary()) for rows in (packed, decoded)], ["ids", "decoded"]
    )
