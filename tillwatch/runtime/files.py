"""Path checks and JSON I/O on any file system accessible to the Spark session."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def encoded_path(spark: SparkSession, path: str) -> str:
    """Return `path` in absolute, percent-encoded form, matching the file paths reported by a scan."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise FileNotFoundError if `path` does not exist, including `what` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def _rename_with_overwrite(spark: SparkSession, file_system, source, target) -> None:
    # A local rename overwrites the target atomically. Other file systems require the OVERWRITE option.
    if file_system.getUri().getScheme() == "file" and file_system.rename(
        source, target
    ):
        return
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(source), file_system.makeQualified(target), options
    )


def write_text(spark: SparkSession, path: str, pieces: Iterable[str]) -> None:
    """Stream `pieces` to a single file, holding only one chunk in memory at a time.

    The data is written to a temporary file and renamed to `path`. Where renames are atomic (HDFS,
    local or mounted disks), readers see the old or new file, never a partial or missing one.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Skip the checksum file, which cannot be replaced atomically together with the data file.
        checksum_fs = file_system
        file_system = _get_hadoop_fs_class(spark, "RawLocalFileSystem")()
        file_system.initialize(checksum_fs.getUri(), checksum_fs.getConf())
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        target.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path)
    try:
        for chunk in pieces:
            stream.write(chunk.encode())
    finally:
        stream.close()
    _rename_with_overwrite(spark, file_system, temp_path, target)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write `document` to a single JSON file, with the same atomicity guarantees as `write_text`."""
    write_text(spark, path, [json.dumps(document, indent=2, allow_nan=False)])


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse the JSON file at `path`."""
    require_exists(spark, path, "JSON document")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
