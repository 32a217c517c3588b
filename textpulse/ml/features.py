"""Feature pipeline: text cleaning, tokenization, stop-word removal, vector averaging and L2 normalization."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.ml.skip_gram import SkipGram, learn_vectors
from textpulse.ml.stages import PostTokenizer, RegexCleaner, VectorAverager
from textpulse.ml.word_vectors import WordVectors

ALL_TOKENS = "tokens"
CONTENT_TOKENS = "content_tokens"

_TEXT_STAGE_PARAMS = ("patterns", "pattern", "stopWords")


def build_text_stages(stop_words: Sequence[str] | None = None) -> list[Transformer]:
    """Build the stages that derive ``tokens`` from ``text``, plus ``content_tokens`` if stop words are given."""
    stages: list[Transformer] = [RegexCleaner(), PostTokenizer(outputCol=ALL_TOKENS)]
    if stop_words is not None:
        remover = StopWordsRemover(
            inputCol=ALL_TOKENS, outputCol=CONTENT_TOKENS, caseSensitive=True
        )
        stages.append(remover.setStopWords(list(stop_words)))
    return stages


def build_feature_model(
    vectors: WordVectors,
    stop_words: Sequence[str] | None = None,
    tokens_col: str = ALL_TOKENS,
) -> PipelineModel:
    """Build a model that converts ``text`` to ``features`` by averaging the word vectors of ``tokens_col``.

    Stop words are included by default because words such as 'not' carry sentiment.
    """
    return PipelineModel(
        [*build_text_stages(stop_words), VectorAverager(vectors, inputCol=tokens_col)]
    )


def fit_feature_model(
    corpus: DataFrame,
    stop_words: Sequence[str],
    tokens_col: str = ALL_TOKENS,
    settings: SkipGram = SkipGram(),
) -> PipelineModel:
    """Train skip-gram word vectors on a corpus with a ``text`` column and wrap them in a feature model."""
    sentences = (
        PipelineModel(build_text_stages(stop_words))
        .transform(corpus)
        .select(F.col(tokens_col).alias("tokens"))
    )
    return build_feature_model(
        learn_vectors(sentences, settings), stop_words, tokens_col
    )


def get_word_vectors(model: PipelineModel) -> WordVectors:
    """Return the word vectors of a feature model."""
    return model.stages[-1].vectors


def compute_model_fingerprint(model: PipelineModel) -> str:
    """Hash everything that determines a model's features: its word vectors and upstream text stage parameters."""
    *stages, averager = model.stages
    upstream = stages[
        : [stage.getOutputCol() for stage in stages].index(averager.getInputCol()) + 1
    ]
    params = [
        stage.getOrDefault(name)
        for stage in upstream
        for name in _TEXT_STAGE_PARAMS
        if stage.hasParam(name)
    ]
    return hashlib.sha256(
        repr((params, averager.vectors.n_words, averager.vectors.checksum)).encode()
    ).hexdigest()[:16]
