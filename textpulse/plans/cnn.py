"""Data preparation, training and scoring jobs for the CNN classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.labels import NEGATIVE, POSITIVE
from textpulse.ml.cnn import training
from textpulse.ml.cnn.model import CNN, TextCnn
from textpulse.ml.cnn.sequences import (
    SequenceDataset,
    SequenceSettings,
    build_vocabulary,
    embed,
    pad_matrices,
)
from textpulse.ml.layers import load_layers
from textpulse.ml.serving import load_models_from_tables
from textpulse.operators.evaluation import confusion_by_model, with_metrics, with_ranks
from textpulse.operators.labelled import filter_labelled_rows
from textpulse.operators.verdicts import truths
from textpulse.runtime import materialize, new_scratch_path, spread
from textpulse.sources.csv_files import write_report
from textpulse.sources.tables import read_posts, read_table
from textpulse.sources.vector_file import vectors_for


def _read_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "vector_lines"))


def _build_lookup_tables(
    spark: SparkSession, data_dir: str, settings: SequenceSettings
) -> tuple[DataFrame, DataFrame]:
    vocabulary = materialize(sequence_vocabulary(spark, data_dir, settings))
    return vocabulary, vectors_for(
        _read_vector_lines(spark, data_dir), vocabulary, settings.dimension
    )


def _load_saved_cnn(spark: SparkSession, data_dir: str) -> TextCnn:
    layers = load_layers(read_table(spark, data_dir, "saved_layers"), CNN)
    return TextCnn(layers, *_build_lookup_tables(spark, data_dir, SequenceSettings()))


def _create_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: SequenceSettings,
) -> SequenceDataset:
    dataset = SequenceDataset(
        spark, f"{output_dir or new_scratch_path(spark, 'sequences')}/dataset", settings
    )
    dataset.write_vocabulary(read_posts(spark, data_dir, "train_posts"))
    return dataset


def sequence_vocabulary(
    spark: SparkSession, data_dir: str, settings: SequenceSettings = SequenceSettings()
) -> DataFrame:
    """Build the indexed vocabulary of the training posts: the 5,000 most frequent words, excluding the top ten."""
    return build_vocabulary(read_posts(spark, data_dir, "train_posts"), settings)


def vocabulary_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SequenceSettings = SequenceSettings(),
) -> DataFrame:
    """Write the vocabulary's pretrained vectors keyed by word id, and report how many were found.

    Words are matched exactly. A word without a vector has no row, so ``word_id`` has gaps.
    """
    dataset = _create_dataset(spark, data_dir, output_dir, settings)
    dataset.write_vectors(_read_vector_lines(spark, data_dir))
    return dataset.vectors()


def sequence_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SequenceSettings = SequenceSettings(),
) -> DataFrame:
    """Write the vocabulary and each labelled post encoded as 500 word ids, split into training and validation sets.

    Out-of-vocabulary words are dropped. Longer posts are left-truncated, and shorter ones are right-padded with zeros.
    """
    dataset = _create_dataset(spark, data_dir, output_dir, settings)
    dataset.write_sequences(read_posts(spark, data_dir, "train_posts"))
    return dataset.sequences()


def embed_sequences(
    spark: SparkSession,
    data_dir: str,
    settings: SequenceSettings = SequenceSettings(),
    padded: bool = False,
    transposed: bool = False,
) -> DataFrame:
    """Embed each labelled post as a flattened position-by-dimension matrix of pretrained vectors.

    ``padded`` pads the matrix to the full sequence length; ``transposed`` both pads and transposes it.
    """
    posts = filter_labelled_rows(read_posts(spark, data_dir, "train_posts"))
    embedded = embed(posts, *_build_lookup_tables(spark, data_dir, settings), settings)
    return (
        pad_matrices(embedded, settings, transposed)
        if padded or transposed
        else embedded
    )


def score_text_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled posts with the saved CNN, using the training vocabulary."""
    return (
        _load_saved_cnn(spark, data_dir)
        .score(read_posts(spark, data_dir, "test_posts"))
        .select(
            "item_id",
            F.col("log_probabilities")[NEGATIVE].alias("log_prob_negative"),
            F.col("log_probabilities")[POSITIVE].alias("log_prob_positive"),
            "prediction",
        )
    )


def saved_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved CNN against the other four models on hand-labelled posts, to assess if it justifies its cost."""
    models = load_models_from_tables(spark, data_dir)
    predictions = models.predict(truths(read_table(spark, data_dir, "hand_labels")))
    predictions = (
        _load_saved_cnn(spark, data_dir)
        .score(predictions)
        .withColumnRenamed("prediction", CNN)
    )
    ranked = with_ranks(
        with_metrics(confusion_by_model(predictions, [*models.names, CNN])).filter(
            "n > 0"
        )
    )
    return ranked.select(
        "model", "n", "accuracy", "f1_negative", "auc", "accuracy_rank", "f1_rank"
    )


def train_cnn_from_prepared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sequence dataset, train on only that data for one epoch, save the model, and score the validation set."""
    output_dir = output_dir or new_scratch_path(spark, "cnn")
    dataset = SequenceDataset(spark, f"{output_dir}/dataset")
    dataset.write(
        read_posts(spark, data_dir, "train_posts"), _read_vector_lines(spark, data_dir)
    )
    model, history = training.fit(
        SequenceDataset.open(spark, dataset.path), training.SINGLE_EPOCH
    )
    model.save(f"{output_dir}/model")
    write_report(history, output_dir, "epochs")
    scored = model.score_sequences(dataset.sequences().filter("split = 'validation'"))
    probability = F.exp(F.col("log_probabilities")[POSITIVE])
    return scored.select(
        "item_id", "label", probability.alias("probability"), "prediction"
    )
