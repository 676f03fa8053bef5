"""Command-line interface. Writes results to stdout as JSON Lines, or to Parquet with `--output`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tillwatch
from tillwatch.cli import batch, serving, streams
from tillwatch.runtime import files
from tillwatch.runtime.session import get_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=tillwatch.__doc__)
    parser.add_argument("--version", action="version", version=tillwatch.__version__)
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="write the result to a new Parquet table instead",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (batch, serving, streams):
        module.add_commands(subparsers)
    return parser


def _write_result(result_df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result_df.write.parquet(output_dir)
        return
    for (line,) in result_df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = get_session()
    try:
        if args.output and files.exists(spark, args.output):
            raise ValueError(f"Output exists already: {args.output}")
        result_df = args.command(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"tillwatch: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        _write_result(result_df, args.output)
    return 0
