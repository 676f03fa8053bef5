"""Commands that run streaming jobs on files arriving in a landing directory."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.cli.commands import add_command
from tillwatch.schema import FEED_SCHEMA, SCORE_REQUEST_SCHEMA
from tillwatch.streaming import ingest, scoring, totals
from tillwatch.streaming.runs import FILES_PER_BATCH, RunConfig, read_parquet_stream


def _run_from_args(args: Namespace) -> RunConfig:
    return RunConfig(args.checkpoint_dir, args.until_caught_up)


def _read_landing_stream(
    spark: SparkSession, args: Namespace, schema: StructType | str = FEED_SCHEMA
) -> DataFrame:
    return read_parquet_stream(spark, args.landing_dir, schema, args.files_per_batch)


def ingest_csv(spark: SparkSession, args: Namespace) -> None:
    """Ingest each incoming CSV export exactly once."""
    ingest.ingest_csv(
        spark,
        args.landing_dir,
        args.table_dir,
        _run_from_args(args),
        args.files_per_batch,
    ).awaitTermination()


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the feed by transaction ID."""
    ingest.dedupe_feed(
        _read_landing_stream(spark, args), args.table_dir, _run_from_args(args)
    ).awaitTermination()


def trends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update daily totals from the feed, and list them when the stream stops."""
    totals.track_daily_trends(
        _read_landing_stream(spark, args), args.table_dir, _run_from_args(args)
    ).awaitTermination()
    return totals.daily_trends(spark, args.table_dir)


def profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update customer profiles from the feed, and list them when the stream stops."""
    totals.track_customer_profiles(
        _read_landing_stream(spark, args), args.table_dir, _run_from_args(args)
    ).awaitTermination()
    return totals.customer_profiles(spark, args.table_dir)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Process scoring requests as they arrive."""
    requests_df = _read_landing_stream(spark, args, SCORE_REQUEST_SCHEMA)
    scoring.answer_requests(
        requests_df, args.model_dir, args.table_dir, _run_from_args(args)
    ).awaitTermination()


def flag(spark: SparkSession, args: Namespace) -> None:
    """Flag anomalous transactions in the feed."""
    scoring.flag_anomalies(
        _read_landing_stream(spark, args),
        args.model_dir,
        args.table_dir,
        _run_from_args(args),
    ).awaitTermination()


def add_commands(subparsers) -> None:
    """Register the streaming commands on `subparsers`."""
    path_args = ("landing_dir", "table_dir", "checkpoint_dir")
    parsers = [
        add_command(subparsers, "stream-ingest", ingest_csv, *path_args),
        add_command(subparsers, "stream-dedupe", dedupe, *path_args),
        add_command(subparsers, "stream-trends", trends, *path_args),
        add_command(subparsers, "stream-profiles", profiles, *path_args),
        add_command(subparsers, "stream-answer", answer, *path_args, "model_dir"),
        add_command(subparsers, "stream-flag", flag, *path_args, "model_dir"),
    ]
    for parser in parsers:
        parser.add_argument(
            "--until-caught-up",
            action="store_true",
            help="stop after the files that are there now",
        )
        parser.add_argument(
            "--files-per-batch",
            type=int,
            default=FILES_PER_BATCH,
            help="default: %(default)s",
        )
