"""Helper for registering subcommands and their path arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_PATH_HELP = {
    "exports": "a CSV export, or a folder of them",
    "work_dir": "folder for the prepared tables and their reports",
    "data_dir": "folder with prepared tables, or with delivered ones such as bank_transactions.parquet",
    "model_dir": "folder of the saved models",
    "report_dir": "folder of the JSON reports",
    "quarantine_dir": "folder for the table of faulty lines",
    "feed": "Parquet table of feed records",
    "requests": "Parquet table of scoring requests",
    "landing_dir": "folder in which whole files arrive",
    "table_dir": "folder for what the job stores",
    "checkpoint_dir": "folder in which the job keeps its progress",
}


def add_command(
    subparsers, name: str, handler: Command, *path_args: str
) -> ArgumentParser:
    """Register a subcommand that runs `handler`, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(command=handler)
    for path_arg in path_args:
        parser.add_argument(path_arg, help=_PATH_HELP[path_arg])
    return parser
