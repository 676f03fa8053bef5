"""Completion markers that distinguish finished multi-file output from partial writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillwatch.runtime import files


def _marker_path(folder: str) -> str:
    return f"{folder}/_status.json"


@contextmanager
def writing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark `folder` as unfinished on entry and as finished once the block succeeds.

    Resetting the marker first prevents a mix of old and new files from being treated as complete output.
    """
    files.write_json(spark, _marker_path(folder), {"finished": False})
    yield
    files.write_json(spark, _marker_path(folder), {"finished": True})


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the most recent `writing` block for `folder` completed successfully."""
    return (
        files.exists(spark, _marker_path(folder))
        and files.read_json(spark, _marker_path(folder))["finished"]
    )


def require_finished(spark: SparkSession, folder: str, description: str) -> None:
    """Raise FileNotFoundError if `folder` is not marked as finished, including `description` in the message."""
    if not is_finished(spark, folder):
        raise FileNotFoundError(
            f"{description} not found, or not saved completely: {folder}"
        )
