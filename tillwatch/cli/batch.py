"""Commands for data validation, data preparation and model training."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillwatch.cli.commands import add_command
from tillwatch.models.fitting import Settings
from tillwatch.plans import (
    anomaly_detection,
    fraud_training,
    increments,
    preparation,
    segmentation,
    workflow,
)
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.schema import FEED_SCHEMA, TRANSACTION_SCHEMA
from tillwatch.sources import tables
from tillwatch.sources.csv_exports import Exports

_MODEL_PATHS = ("data_dir", "model_dir", "report_dir")


def _settings_from_args(args: Namespace) -> Settings:
    return Settings(forest_trees=args.forest_trees, forest_depth=args.forest_depth)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the pipeline from CSV exports to trained models, skipping completed stages."""
    outcome = workflow.run(
        spark,
        args.exports,
        args.work_dir,
        reprocess=args.reprocess,
        train=args.train,
        prepare_only=args.prepare_only,
        sample_target=args.sample,
        settings=_settings_from_args(args),
    )
    return create_local_dataframe(
        spark, [asdict(outcome)], "prepared boolean, trained boolean"
    )


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the header and lines of every CSV export, and quarantine malformed lines."""
    return (
        Exports.from_path(spark, args.exports)
        .validate(args.quarantine_dir)
        .orderBy("file_name")
    )


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the cleaned table, reports, customer profiles and sample from CSV exports."""
    if args.parquet:
        return preparation.prepare_rows(
            tables.read_table(spark, args.exports, TRANSACTION_SCHEMA), args.work_dir
        )
    return preparation.prepare(spark, args.exports, args.work_dir)


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new, late and corrected records into the prepared table, and update customer profiles."""
    feed_df = tables.read_table(spark, args.feed, FEED_SCHEMA)
    return (
        increments.merge_feed(feed_df, args.work_dir)
        .groupBy("change_type")
        .count()
        .orderBy("change_type")
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the reports, profiles and sample from the prepared table, e.g. after a merge."""
    return preparation.publish_derived(spark, args.work_dir)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the fraud classifiers, segment the customers and detect anomalies."""
    workflow.train_all_models(
        spark,
        args.data_dir,
        args.model_dir,
        args.report_dir,
        args.sample,
        _settings_from_args(args),
    )
    return workflow.training_status(spark, args.model_dir, args.report_dir)


def train_fraud(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit, compare and save the three fraud classifiers."""
    return fraud_training.train_fraud_models(
        spark,
        args.data_dir,
        args.model_dir,
        args.report_dir,
        args.sample,
        _settings_from_args(args),
    )


def segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the customers into four labelled segments."""
    if args.customers:
        return segmentation.segment_customer_file(
            spark, args.customers, args.model_dir, args.report_dir, args.data_dir
        )
    return segmentation.segment_customers(
        spark, args.data_dir, args.model_dir, args.report_dir
    )


def assign(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign and store customer segments using the saved model, and count changes since the last run."""
    assignments_df = segmentation.assign_segments(spark, args.work_dir, args.model_dir)
    return (
        assignments_df.groupBy("movement", "label").count().orderBy("movement", "label")
    )


def detect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit an isolation forest and report the most anomalous transactions."""
    return anomaly_detection.detect_anomalies(
        spark, args.data_dir, args.model_dir, args.report_dir, args.estimate_from
    )


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"not a positive whole number: {text}")
    return int(text)


def _add_training_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sample",
        type=_positive_int,
        metavar="ROWS",
        help="fit the classifiers on about this many rows",
    )
    parser.add_argument(
        "--forest-trees",
        type=_positive_int,
        default=Settings.forest_trees,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--forest-depth",
        type=_positive_int,
        default=Settings.forest_depth,
        help="default: %(default)s",
    )


def add_commands(subparsers) -> None:
    """Register the batch commands on `subparsers`."""
    parser = add_command(subparsers, "run", run, "exports", "work_dir")
    parser.add_argument(
        "--reprocess",
        action="store_true",
        help="prepare again, even if that has finished",
    )
    parser.add_argument(
        "--train", action="store_true", help="train again, even if that has finished"
    )
    parser.add_argument(
        "--prepare-only", action="store_true", help="stop before training"
    )
    _add_training_options(parser)
    add_command(subparsers, "validate", validate, "exports", "quarantine_dir")
    parser = add_command(subparsers, "prepare", prepare, "exports", "work_dir")
    parser.add_argument(
        "--parquet", action="store_true", help="the exports are a Parquet table instead"
    )
    add_command(subparsers, "merge", merge, "feed", "work_dir")
    add_command(subparsers, "report", report, "work_dir")
    _add_training_options(add_command(subparsers, "train", train, *_MODEL_PATHS))
    _add_training_options(
        add_command(subparsers, "train-fraud", train_fraud, *_MODEL_PATHS)
    )
    parser = add_command(subparsers, "segment", segment, *_MODEL_PATHS)
    parser.add_argument(
        "--customers",
        metavar="CSV",
        help="a customer file, used if data_dir has no stored profiles",
    )
    add_command(subparsers, "assign", assign, "work_dir", "model_dir")
    parser = add_command(subparsers, "detect", detect, *_MODEL_PATHS)
    estimate_help = (
        "score only a sample of about this many rows, and scale the count up"
    )
    parser.add_argument(
        "--estimate-from", type=_positive_int, metavar="ROWS", help=estimate_help
    )
