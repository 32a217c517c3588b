"""The command line: ``python -m textpulse --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from textpulse.functions.labels import Split
from textpulse.ml.classifiers import classifier_name
from textpulse.ml.cnn.sequences import SequenceSettings
from textpulse.ml.cnn.training import VECTOR_FILE, TrainingSettings, train_from_files
from textpulse.ml.serving import FEATURE_MODEL
from textpulse.ml.skip_gram import SkipGram
from textpulse.ml.training import train_model
from textpulse.ml.tuning import tune_model
from textpulse.operators.topics import DEFAULT_TOP_N, default_stop_words
from textpulse.plans import (
    cnn,
    corpus,
    ingest,
    logs,
    scoring,
    streams,
    topics,
    training,
)
from textpulse.sources.csv_files import read_report
from textpulse.sources.dataset import DatasetFolder
from textpulse.sources.labelled_lines import ingest_lines
from textpulse.sources.prediction_logs import consolidate_predictions
from textpulse.sources.snapshots import consolidate_snapshots
from textpulse.sources.text_files import read_numbered_lines
from textpulse.sources.vector_file import (
    PRETRAINED_DIMENSION,
    ingest_vector_lines,
    read_vector_lines,
)
from textpulse.streaming.analyzer import run_analyzer
from textpulse.streaming.job import BATCH_INTERVAL
from textpulse.streaming.topics import TrendingTopics

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

JOBS = {
    name: job
    for module in (topics, ingest, corpus, scoring, logs, training, cnn, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# Setting of the feature model's training -> its meaning.
_SKIP_GRAM_OPTIONS = {
    "dimension": "numbers per word vector",
    "window": "context words on either side",
    "passes": "passes over the corpus",
    "min_count": "occurrences that a word needs",
    "seed": "seed of the random start and order",
}


def _build_skip_gram(args: argparse.Namespace) -> SkipGram:
    return SkipGram(
        partitions=args.partitions,
        **{name: getattr(args, name) for name in _SKIP_GRAM_OPTIONS},
    )


def _open_dataset(
    spark: SparkSession, path: str, args: argparse.Namespace
) -> DatasetFolder:
    return DatasetFolder(spark, path, args.encoding, multi_line=not args.single_line)


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the live job: trending topics and four prediction logs from one feed."""
    run_analyzer(
        spark,
        args.source,
        args.model_dir,
        args.output_dir,
        depth=args.depth or None,
        interval=None if args.catch_up else args.interval,
        max_lateness=args.max_lateness,
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the live job's small files into one CSV output per model, and one of topics."""
    consolidate_predictions(spark, f"{args.analyzer_dir}/predictions", args.output_dir)
    consolidate_snapshots(spark, f"{args.analyzer_dir}/topics", args.output_dir)


def stale_state(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of state that the live job will never read again, for a retention rule to remove."""
    for folder in TrendingTopics(
        spark, args.analyzer_dir, default_stop_words(spark)
    ).stale_folders():
        print(folder)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Train and save one model: word2vec first, then logistic, svm, perceptron or forest."""
    train_model(
        _open_dataset(spark, args.dataset_dir, args),
        args.model,
        args.model_dir,
        settings=_build_skip_gram(args),
    )
    return (
        None
        if args.model == FEATURE_MODEL
        else read_report(spark, args.model_dir, classifier_name(args.model))
    )


def tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search the settings of logistic or random_forest by cross-validation."""
    return tune_model(
        _open_dataset(spark, args.dataset_dir, args), args.model, args.model_dir
    ).filter("is_best")


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Learn all models anew with the feed in the corpus, and put them in service if they beat the live release."""
    return training.refresh_model_release(
        spark, args.data_dir, args.releases_dir, _build_skip_gram(args)
    )


def train_cnn(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the convolutional classifier from train.csv and a file of pretrained word vectors."""
    sequences = SequenceSettings(
        args.length, args.max_words, args.skip, args.dimension, Split(args.split)
    )
    optimizer = TrainingSettings(
        epochs=args.epochs,
        batch_size=args.batch_size,
        rate=args.rate,
        shards=args.shards,
        max_stretch=args.max_stretch,
    )
    base = _open_dataset(spark, args.base_dir, args)
    return train_from_files(
        base, args.output_dir, sequences, optimizer, args.vectors, args.all_labels
    )


def ingest_labelled(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse labelled Latin-1 CSV files into a table, and quarantine the bad lines."""
    return (
        ingest_lines(read_numbered_lines(spark, args.files), args.output_dir)
        .groupBy("status")
        .count()
    )


def ingest_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse a word-vector file into a table, and quarantine the bad lines."""
    return (
        ingest_vector_lines(
            read_vector_lines(spark, args.file), args.output_dir, args.dimension
        )
        .groupBy()
        .count()
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one of the ready-made jobs on a folder of Parquet tables."""
    job = JOBS[args.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data_dir, output_dir=args.output_dir)
        if writes_files
        else job(spark, args.data_dir)
    )
    if args.output_dir is None:
        return result
    result.write.mode("overwrite").parquet(f"{args.output_dir}/{args.job}.parquet")
    return None


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        "textpulse", description="Sentiment and trending topics of short posts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **arguments: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name, meaning in arguments.items():
            sub.add_argument(name, help=meaning)
        return sub

    def option(
        sub: argparse.ArgumentParser, name: str, default: object, meaning: str
    ) -> None:
        sub.add_argument(
            name,
            type=type(default),
            default=default,
            help=f"{meaning} (default: {default})",
        )

    def csv_options(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        option(sub, "--encoding", "UTF-8", "encoding of the CSV files")
        sub.add_argument(
            "--single-line",
            action="store_true",
            help="no value has a line break, so files may be split",
        )
        return sub

    def skip_gram_options(sub: argparse.ArgumentParser) -> None:
        for name, meaning in _SKIP_GRAM_OPTIONS.items():
            option(
                sub,
                f"--{name.replace('_', '-')}",
                getattr(SkipGram, name),
                f"word2vec: {meaning}",
            )
        sub.add_argument(
            "--partitions",
            type=int,
            help="word2vec: shards that train side by side (default: by tokens)",
        )

    output = "where to write"
    models = "folder of saved models"
    dataset = "folder with train.csv and test.csv"
    sub = add(
        analyze,
        source="socket://HOST:PORT, lines:PATH, or Parquet posts",
        model_dir=models,
        output_dir=output,
    )
    option(sub, "--depth", DEFAULT_TOP_N, "words per snapshot; 0 for all")
    option(sub, "--interval", BATCH_INTERVAL, "time between batches")
    sub.add_argument(
        "--max-lateness",
        type=int,
        help="minutes after which a snapshot is final (default: never)",
    )
    sub.add_argument(
        "--catch-up",
        action="store_true",
        help="process the files that are there, then stop",
    )

    add(consolidate, analyzer_dir="output folder of 'analyze'", output_dir=output)
    add(stale_state, analyzer_dir="output folder of 'analyze'")
    skip_gram_options(
        csv_options(
            add(train, dataset_dir=dataset, model="the model's name", model_dir=models)
        )
    )
    csv_options(
        add(tune, dataset_dir=dataset, model="the model's name", model_dir=models)
    )
    skip_gram_options(
        add(
            refresh,
            data_dir="folder of Parquet tables",
            releases_dir="folder of releases",
        )
    )

    sub = csv_options(
        add(
            train_cnn,
            base_dir="folder with train.csv and the vector file",
            output_dir=output,
        )
    )
    option(sub, "--vectors", VECTOR_FILE, "vector file within the base folder")
    option(sub, "--dimension", PRETRAINED_DIMENSION, "numbers per vector")
    option(sub, "--length", SequenceSettings.length, "ids per sequence")
    option(
        sub, "--max-words", SequenceSettings.max_words, "commonest words to consider"
    )
    option(sub, "--skip", SequenceSettings.skip, "commonest words to leave out")
    option(sub, "--split", Split.train_fraction, "share of rows to train on")
    option(sub, "--epochs", TrainingSettings.epochs, "passes over the training rows")
    option(sub, "--batch-size", TrainingSettings.batch_size, "rows per step")
    option(sub, "--rate", TrainingSettings.rate, "learning rate")
    sub.add_argument(
        "--shards",
        type=int,
        help="tasks that train side by side (default: by training rows)",
    )
    option(
        sub,
        "--max-stretch",
        TrainingSettings.max_stretch,
        "most steps between two averagings of the shards",
    )
    sub.add_argument(
        "--all-labels",
        action="store_true",
        help="make every distinct label a class, not just 0 and 1",
    )

    add(ingest_labelled, files="file, folder or glob", output_dir=output)
    sub = add(ingest_vectors, file="the vector file", output_dir=output)
    option(sub, "--dimension", PRETRAINED_DIMENSION, "numbers per vector")

    sub = add(run)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    sub.add_argument("job", choices=JOBS, metavar="job", help="one of the jobs below")
    sub.add_argument("data_dir", help="folder of Parquet tables")
    sub.add_argument(
        "--output-dir",
        help="where to write the job's files and its result, instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session that ``spark-submit`` has configured, or in a local one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("textpulse").setLevel(logging.INFO)
    # Lets Spark clear the lineage checkpoints that a long-running job no longer needs.
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    summary = args.command(
        SparkSession.getActiveSession() or builder.appName("textpulse").getOrCreate(),
        args,
    )
    if summary is not None:
        summary.show(truncate=60)
