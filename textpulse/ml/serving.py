"""Save and load sentiment models, and use them to score posts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast, cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from textpulse.ml.classifiers import (
    CLASSIFIERS,
    RANDOM_FOREST,
    SVC,
    Classifier,
    DenseClassifier,
    Forest,
    classifier_name,
)
from textpulse.ml.features import (
    build_feature_model,
    compute_model_fingerprint,
    get_word_vectors,
)
from textpulse.ml.word_vectors import VectorSums, WordVectors
from textpulse.sources import folders
from textpulse.sources.tables import SCHEMAS, read_table

FEATURE_MODEL = "word2vec"
FOREST_TREES = 100

_MODEL_DIR_NAMES = {SVC: "svm", RANDOM_FOREST: "forest"}


class StaleClassifierError(ValueError):
    """Raised when a classifier is used with a different feature model than it was trained on."""


@dataclass(frozen=True)
class SentimentModels:
    """A feature model and classifiers keyed by name. All classifiers run in a single pass over the posts."""

    features: PipelineModel
    classifiers: Mapping[str, Classifier]

    @property
    def names(self) -> list[str]:
        """The classifier names, which are also the output column names."""
        return list(self.classifiers)

    def score(self, posts: DataFrame) -> DataFrame:
        """Add each classifier's score for ``text``: a margin, or a probability for the random forest."""
        *text_stages, averager = self.features.stages
        classifiers_bc = self._shared_classifiers

        def score_batch(batch: VectorSums) -> list:
            features = batch.features()
            return [
                classifier.score(features)
                for classifier in cloudpickle.loads(classifiers_bc.value)
            ]

        schema = StructType([StructField(name, DoubleType()) for name in self.names])
        tokenized = PipelineModel(text_stages).transform(posts)
        scored = averager.vectors.derive(
            tokenized, averager.getInputCol(), schema, score_batch
        )
        return scored.select(*posts.columns, *self.names)

    def decide(self, name: str) -> Column:
        """Threshold the named classifier's score column into a class label, 0 or 1."""
        return (F.col(name) > self.classifiers[name].cutoff).cast("int")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add each classifier's prediction for ``text``: 0 for negative, 1 for positive."""
        return self.score(posts).withColumns(
            {name: self.decide(name) for name in self.names}
        )

    @cached_property
    def _shared_classifiers(self) -> Broadcast:
        """Broadcast the classifiers, pickled with their code, so weights are sent once per executor, not per batch."""
        sc = get_word_vectors(self.features).table.sparkSession.sparkContext
        return sc.broadcast(cloudpickle.dumps(list(self.classifiers.values())))


@dataclass(frozen=True)
class ModelFolder:
    """The training output directory: ``word2vec``, ``logistic``, ``svm``, ``perceptron``, ``forest``, ``reports``."""

    spark: SparkSession
    path: str

    def holds(self, name: str) -> bool:
        """Return whether the named model has a ``_SUCCESS`` marker, which an interrupted save would lack."""
        success_marker = (
            "stages/*VectorAverager*/metadata/_SUCCESS"
            if name == FEATURE_MODEL
            else "_SUCCESS"
        )
        return folders.holds(self.spark, self._path_of(name), success_marker)

    def save_features(self, model: PipelineModel) -> None:
        """Save the feature model. This invalidates classifiers trained on a previous one."""
        model.write().overwrite().save(self._path_of(FEATURE_MODEL))

    def save_classifier(
        self, name: str, weights: DataFrame, feature_model: PipelineModel
    ) -> None:
        """Save a classifier's table of units or tree nodes, tagged with its feature model's fingerprint."""
        tagged_df = weights.withColumn(
            "feature_model", F.lit(compute_model_fingerprint(feature_model))
        )
        tagged_df.write.mode("overwrite").parquet(self._path_of(name))

    def load_features(self) -> PipelineModel:
        """Load the feature model."""
        return PipelineModel.load(self._saved(FEATURE_MODEL))

    def load(
        self,
        names: Sequence[str] = CLASSIFIERS,
        feature_model: PipelineModel | None = None,
    ) -> SentimentModels:
        """Load classifiers trained on ``feature_model``, which defaults to the one saved in this directory."""
        feature_model = feature_model or self.load_features()
        classifiers = {
            name: self._classifier(name, feature_model)
            for name in map(classifier_name, names)
        }
        return SentimentModels(feature_model, classifiers)

    def weights(self, name: str, feature_model: PipelineModel) -> DataFrame:
        """Read a classifier's saved table and validate that it was trained on ``feature_model``."""
        schema = f"{SCHEMAS[_get_model_table_name(name)]}, feature_model string"
        df = self.spark.read.schema(schema).parquet(self._saved(name))
        if not df.filter(
            ~F.col("feature_model").eqNullSafe(compute_model_fingerprint(feature_model))
        ).isEmpty():
            raise StaleClassifierError(
                f"{self._path_of(name)} was fitted on another feature model; train {name!r} again"
            )
        return df.drop("feature_model")

    def save_from_tables(self, data_dir: str) -> None:
        """Import the feature model and all four classifiers from the ``saved_*`` tables in ``data_dir``."""
        feature_model = load_feature_model_from_tables(self.spark, data_dir)
        self.save_features(feature_model)
        for name in CLASSIFIERS:
            df = read_table(self.spark, data_dir, _get_model_table_name(name))
            weights = df if name == RANDOM_FOREST else df.filter(F.col("model") == name)
            self.save_classifier(name, weights, feature_model)

    def _classifier(self, name: str, feature_model: PipelineModel) -> Classifier:
        weights = self.weights(name, feature_model)
        dimension = get_word_vectors(feature_model).dimension
        if name == RANDOM_FOREST:
            return Forest.from_table(weights, dimension)
        return DenseClassifier.from_table(weights, name, dimension)

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{_MODEL_DIR_NAMES.get(name, name)}"

    def _saved(self, name: str) -> str:
        if not self.holds(name):
            raise FileNotFoundError(
                f"no saved model at {self._path_of(name)}; train {name!r} first"
            )
        return self._path_of(name)


def load_feature_model_from_tables(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Build a feature model from the ``saved_word_vectors`` table."""
    return build_feature_model(
        WordVectors(read_table(spark, data_dir, "saved_word_vectors"))
    )


def load_models_from_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = CLASSIFIERS
) -> SentimentModels:
    """Load models from the ``saved_word_vectors``, ``saved_layers`` and ``saved_tree_nodes`` tables."""
    feature_model = load_feature_model_from_tables(spark, data_dir)
    dimension = get_word_vectors(feature_model).dimension

    def load_classifier(name: str) -> Classifier:
        if name == RANDOM_FOREST:
            return Forest.from_table(
                read_table(spark, data_dir, "saved_tree_nodes"), dimension, FOREST_TREES
            )
        return DenseClassifier.from_table(
            read_table(spark, data_dir, "saved_layers"), name, dimension
        )

    return SentimentModels(
        feature_model,
        {name: load_classifier(name) for name in map(classifier_name, names)},
    )


def _get_model_table_name(name: str) -> str:
    return "saved_tree_nodes" if name == RANDOM_FOREST else "saved_layers"
