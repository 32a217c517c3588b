"""Detect license notices in text using only built-in DataFrame functions.

Each text is split into overlapping windows. MinHash LSH (Broder, 1997) retrieves candidate templates for each window,
and a template matches if the window contains enough of its shingles.

Templates of similar length are bucketed into a *scale*, which determines the window size. This gives a lower bound
``s`` on the Jaccard similarity between a template and a window that contains it. Each scale uses enough bands ``b`` of
``r`` hashes to keep the false negative probability ``(1 - s^r)^b`` below the caller's limit. Shingles that appear in no
template are excluded from window signatures. This can only increase similarity, and lets most windows skip hashing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.frames import index_array, salted_left_join, materialize
from textpulse.llm.license_notices import build_notice_table
from textpulse.llm.texts import null_to_empty

MAX_TEMPLATE_ROWS = 1_000_000

# A window is three strides long, so any span of up to two strides fits entirely within some window.
_STRIDES_PER_WINDOW = 3
_STRETCH_FACTOR = 1.25
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MATCHES_SCHEMA = "array<struct<first_word: int, last_word: int, license: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    min_containment: float = 0.8,
    rows_per_band: int = 2,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Return ``(id_col, licenses, matches)`` for each row of ``docs``; other columns are ignored.

    ``templates`` has columns ``(license, text)`` and defaults to common notices. Text is lowercased and tokenized into
    runs of letters and digits. A passage that contains ``min_containment`` of a template's shingles, and is at most 25%
    longer than the template, is missed with probability below ``max_miss_rate``. Every reported match is verified
    against its exact containment.

    ``matches`` lists ``(first_word, last_word, license, containment)`` for the best match of each license, with
    zero-based word positions. ``licenses`` lists their names, excluding any that overlap a higher-containment match of
    another license, such as another version of the same notice. Both are empty for null or empty text. Rows with
    duplicate or null ids each get the matches for their own text. Templates must have at least ``shingle_words`` words.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss_rate < 1):
        raise ValueError("min_containment and max_miss must be between 0 and 1")
    templates = _shingle_templates(
        build_notice_table(docs.sparkSession) if templates is None else templates,
        shingle_words,
    )
    scales = materialize(
        compute_lsh_settings(
            templates, min_containment, rows_per_band, max_miss_rate
        ).coalesce(1),
        "license-scales",
    )
    templates = templates.join(F.broadcast(scales), "scale")
    if (
        templates.agg(F.sum(F.col("length") + F.col("n_bands"))).first()[0] or 0
    ) > MAX_TEMPLATE_ROWS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_ROWS:,} shingles and bands to broadcast"
        )

    row_key = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    )
    df = docs.select(row_key.alias("row"), F.col(text_col).alias("text"))
    windows = materialize(
        _build_candidate_windows(df, templates, scales, shingle_words),
        "license-windows",
    )
    # Notices repeat across a corpus, so deduplicate windows by shingle set before hashing and verifying them.
    distinct_windows = (
        windows.select("scale", "shingles")
        .distinct()
        .join(F.broadcast(scales), "scale")
    )
    verified = _verify_candidates(
        _find_lsh_candidates(distinct_windows, templates, rows_per_band),
        templates,
        min_containment,
    )
    best_matches = _select_best_matches(
        salted_left_join(windows, verified, ["scale", "shingles"], "row"), shingle_words
    )

    matches = F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    df = (
        df.select("row")
        .join(best_matches, "row", "left")
        .select("row.id", matches.alias("matches"))
    )
    return df.select(
        F.col("id").alias(id_col),
        _resolve_competing_matches(F.col("matches")).alias("licenses"),
        "matches",
    )


def compute_lsh_settings(
    templates: DataFrame,
    min_containment: float,
    rows_per_band: int,
    max_miss_rate: float,
) -> DataFrame:
    """Compute ``(scale, stride, min_hits, similarity, n_bands)`` from templates ``(scale, length, shingles)``.

    A scale is the base-2 logarithm of a template's length, rounded up, so the result has at most 32 rows.
    """
    scales = templates.groupBy("scale").agg(
        F.ceil(F.max("length") * _STRETCH_FACTOR / (_STRIDES_PER_WINDOW - 1)).alias(
            "stride"
        ),
        F.min(F.size("shingles")).alias("fewest"),
    )
    min_overlap = min_containment * F.col("fewest")
    similarity = min_overlap / (
        _STRIDES_PER_WINDOW * F.col("stride") + F.col("fewest") - min_overlap
    )
    return scales.select(
        "scale",
        "stride",
        F.floor(min_overlap).alias("min_hits"),
        similarity.alias("similarity"),
        F.ceil(math.log(max_miss_rate) / F.log1p(-(similarity**rows_per_band))).alias(
            "n_bands"
        ),
    )


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one ``(position, shingle)`` row per word n-gram, keeping the other columns."""
    words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    other_cols = df.drop("text").columns
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(
            F.slice("words", offset + 1, n_shingles).alias(str(offset))
            for offset in range(shingle_words)
        )
    )
    df = df.select(*other_cols, words.alias("words")).select(
        *other_cols, F.posexplode(ngrams).alias("position", "run")
    )
    return df.select(
        *other_cols, "position", F.concat_ws(" ", "run.*").alias("shingle")
    )


def _shingle_templates(templates: DataFrame, shingle_words: int) -> DataFrame:
    df = (
        templates.select(
            F.xxhash64("license", "text").alias("template"), "license", "text"
        )
        .dropna()
        .distinct()
    )
    if short_template := df.filter(
        F.regexp_count("text", F.lit(_WORD_PATTERN)) < shingle_words
    ).first():
        raise ValueError(
            f"a template of {short_template['license']} has fewer than {shingle_words} words"
        )
    shingled = _explode_shingles(df, shingle_words).groupBy("template", "license")
    shingled = shingled.agg(
        F.collect_set("shingle").alias("shingles"), F.count("*").alias("length")
    )
    return materialize(
        shingled.withColumn("scale", F.ceil(F.log2("length"))), "license-templates"
    )


def _build_candidate_windows(
    df: DataFrame, templates: DataFrame, scales: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``(row, scale, hits, shingles)`` for each window with enough template shingles for a possible match."""
    template_shingles = templates.select(F.explode("shingles").alias("shingle"))
    hits = _explode_shingles(df, shingle_words).join(
        F.broadcast(template_shingles), "shingle", "left_semi"
    )
    scale_settings = [
        F.struct(*map(F.lit, row))
        for row in scales.select("scale", "stride", "min_hits").collect()
    ]
    hits = hits.select(
        "*",
        F.inline(
            F.array(*scale_settings).cast(
                "array<struct<scale: long, stride: long, min_hits: long>>"
            )
        ),
    )
    last_window = F.floor(F.col("position") / F.col("stride"))
    windows = hits.withColumn(
        "window",
        F.explode(
            F.sequence(
                F.greatest(last_window - (_STRIDES_PER_WINDOW - 1), F.lit(0)),
                last_window,
            )
        ),
    )
    windows = windows.groupBy("row", "scale", "min_hits", "window")
    windows = windows.agg(F.collect_set(F.struct("position", "shingle")).alias("hits"))
    windows = windows.withColumn(
        "shingles", F.sort_array(F.array_distinct("hits.shingle"))
    )
    return windows.filter(F.size("shingles") >= F.col("min_hits")).select(
        "row", "scale", "hits", "shingles"
    )


def _find_lsh_candidates(
    windows: DataFrame, templates: DataFrame, rows_per_band: int
) -> DataFrame:
    """Return ``(scale, shingles, template)`` for window-template pairs that collide in at least one MinHash band."""

    def minhash(hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles",
                lambda shingle: F.xxhash64("band", F.lit(hash_index), shingle),
            )
        )

    def explode_bands(df: DataFrame) -> DataFrame:
        df = df.withColumn("band", F.explode(index_array(F.col("n_bands"))))
        return df.withColumn(
            "signature", F.xxhash64(*map(minhash, range(rows_per_band)))
        )

    join_keys = ["scale", "band", "signature"]
    collisions = explode_bands(windows).join(
        F.broadcast(explode_bands(templates).select(*join_keys, "template")), join_keys
    )
    return collisions.select("scale", "shingles", "template").distinct()


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return ``(scale, shingles, contained)``, where ``contained`` lists the matches that meet ``min_containment``."""
    template_shingles = templates.select(
        "template", "license", F.col("shingles").alias("wanted")
    )
    df = candidates.join(F.broadcast(template_shingles), "template")
    df = df.withColumn("shared", F.array_intersect("shingles", "wanted"))
    df = df.withColumn("containment", F.size("shared") / F.size("wanted"))
    df = df.filter(F.col("containment") >= min_containment).groupBy("scale", "shingles")
    return df.agg(
        F.collect_list(F.struct("license", "containment", "shared")).alias("contained")
    )


def _select_best_matches(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(row, matches)`` with the highest-containment match per license.

    Ties are broken by shortest span, then earliest position.
    """
    df = windows.select("row", "hits", F.inline("contained"))
    positions = F.filter(
        "hits", lambda hit: F.array_contains("shared", hit["shingle"])
    )["position"]
    df = df.withColumn("first_word", F.array_min(positions))
    df = df.withColumn("last_word", F.array_max(positions) + shingle_words - 1)
    sort_key = F.struct(
        -F.col("containment"), F.col("last_word") - F.col("first_word"), "first_word"
    )
    match = F.min_by(
        F.struct("first_word", "last_word", "license", "containment"), sort_key
    )
    best_matches = df.groupBy("row", "license").agg(match.alias("match"))
    return best_matches.groupBy("row").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )


def _resolve_competing_matches(matches: Column) -> Column:
    def supersedes(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        return overlaps & (other["containment"] > match["containment"])

    retained_matches = F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: supersedes(other, match)),
    )
    return F.sort_array(retained_matches["license"])
