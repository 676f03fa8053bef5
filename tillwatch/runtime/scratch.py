"""Working directories on shared storage, so that results survive executor loss."""

import functools
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import files

logger = logging.getLogger(__name__)


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tillwatch-")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _local_root()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A path under `spark.checkpoint.dir` that no other run uses, for output that is to stay."""
    path = _unique_path(spark, prefix)
    logger.info("Writing to %s", path)
    return path


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under `spark.checkpoint.dir`, which is removed again when the application ends."""
    path = _unique_path(spark, prefix)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def replace_table(df: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Overwrite the Parquet table `table_name` in `folder` with `df` and read it back.

    Other contents of `folder` are not modified.
    """
    df.write.mode("overwrite").parquet(f"{folder}/{table_name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{table_name}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once for reuse and truncate its lineage.

    The rows are written to a temporary Parquet table, so later reads benefit from column pruning
    and survive executor loss.
    """
    return replace_table(df, temporary_folder(df.sparkSession, prefix), "rows")
