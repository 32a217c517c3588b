"""Synthetic test documents and reference implementations shared by the operator tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.runtime import create_small_df

SYLLABLES = (
    "an",
    "be",
    "ci",
    "do",
    "er",
    "fu",
    "ga",
    "hé",
    "in",
    "jo",
    "ka",
    "lu",
    "mi",
    "ño",
    "pa",
    "re",
    "so",
    "tü",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two  words",
    "two\nwords",
    " two words ",
    "two words",
    "two\x1cwords\x85",
    "nul\x00inside",
    "İstanbul KELVIN K ÉCOLE",
    "漢字だけの文章。" * 12,
    "🙂" * 40,
    "<|endoftext|> isn't special",
)

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "key",
        "salt",
        "kept",
        "group",
        "digit",
        "block",
        "cell",
        "point",
        "home",
        "shard",
        "epoch",
    ),
    *(
        "size",
        "score",
        "label",
        "draw",
        "fingerprint",
        "component_id",
        "keep_id",
        "n_tokens",
        "matches",
        "a.b",
    ),
)


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate deterministic text from random synthetic words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int = 1) -> str:
    """Return the text after ``n_edits`` random word replacements."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a three-partition DataFrame, adding a placeholder column for each conflicting name not in the schema."""
    df = create_small_df(spark, rows, schema)
    extra_columns = (
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns).repartition(3)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the lowest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def tokenizer_dir() -> str:
    """Return the directory of public tokenizer vocabularies, or skip the test if it is not configured."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
