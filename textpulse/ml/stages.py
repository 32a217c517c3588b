"""``pyspark.ml`` transformers that convert text to features. Each can be saved alone or in a ``PipelineModel``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textpulse.functions.text import (
    CLASSIFIER_PATTERNS,
    WORD_PATTERN,
    delete_patterns,
    tokenize,
)
from textpulse.ml import ragged
from textpulse.ml.word_vectors import VectorSums, WordVectors


class _ColumnStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for persistable transformers with one input column and one output column."""

    def setInputCol(self, value: str) -> Self:
        """Set the input column name."""
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> Self:
        """Set the output column name, which may be the same as the input column."""
        return self._set(outputCol=value)


class RegexCleaner(_ColumnStage):
    """Removes matches of an ordered list of regex patterns from text. Nulls are preserved."""

    patterns = Param(
        Params._dummy(),
        "patterns",
        "patterns to delete, in order",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        inputCol: str = "text",
        outputCol: str = "clean_text",
        patterns: Sequence[str] = CLASSIFIER_PATTERNS,
    ) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, patterns=patterns)

    def setPatterns(self, value: Sequence[str]) -> Self:
        """Set the patterns to remove, in the order in which they are applied."""
        return self._set(patterns=value)

    def getPatterns(self) -> list[str]:
        """Return the patterns to remove."""
        return self.getOrDefault(self.patterns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(),
            delete_patterns(F.col(self.getInputCol()), self.getPatterns()),
        )


class PostTokenizer(_ColumnStage):
    """Lowercases and tokenizes text. Unlike Spark's ``RegexTokenizer``, it accepts null text."""

    pattern = Param(
        Params._dummy(), "pattern", "what a token looks like", TypeConverters.toString
    )

    def __init__(
        self,
        inputCol: str = "clean_text",
        outputCol: str = "tokens",
        pattern: str = WORD_PATTERN,
    ) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, pattern=pattern)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tokens = tokenize(F.col(self.getInputCol()), self.getOrDefault(self.pattern))
        return dataset.withColumn(self.getOutputCol(), tokens)


def _feature_columns(posts: VectorSums) -> list:
    return [
        posts.n_tokens,
        posts.n_known,
        ragged.from_matrix(posts.means()),
        ragged.from_matrix(posts.features()),
    ]


class VectorAverager(_ColumnStage):
    """Computes the L2-normalized mean word vector of each post.

    It also adds the unnormalized mean as ``embedding``, and the counts ``n_tokens`` and ``n_known``.
    """

    def __init__(
        self,
        vectors: WordVectors | None = None,
        inputCol: str = "tokens",
        outputCol: str = "features",
    ) -> None:
        super().__init__()
        self.vectors = vectors
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        schema_ddl = f"n_tokens int, n_known int, embedding array<double>, `{self.getOutputCol()}` array<double>"
        return self.vectors.derive(
            dataset,
            self.getInputCol(),
            StructType.fromDDL(schema_ddl),
            _feature_columns,
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves both the parameters and the word vectors."""
        return _AveragerWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads both the parameters and the word vectors."""
        return _AveragerReader(cls)


class _AveragerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.vectors.table.write.parquet(f"{path}/vectors")
        super().saveImpl(path)


class _AveragerReader(DefaultParamsReader):
    def load(self, path: str) -> VectorAverager:
        stage = super().load(path)
        stage.vectors = WordVectors(self.sparkSession.read.parquet(f"{path}/vectors"))
        return stage
