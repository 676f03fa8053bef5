"""Intermediate tables on shared storage, so that no step depends on a single executor."""

import itertools
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch.runtime import files, scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
}


class Workspace:
    """A new folder under `spark.checkpoint.dir` for the tables of one operator call.

    It is removed when its `with` block ends, or else with the application.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = scratch.temporary_folder(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, path = files.resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back. Its shuffle files are cleaned up immediately."""
        path, conf = self._new_path(), self.spark.conf
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_bucketed(self, df: DataFrame, column: str, buckets: int) -> DataFrame:
        """Write `df` bucketed by `column` and read it back, so grouping by that column needs no shuffle."""
        table_name = f"tillwatch_{uuid.uuid4().hex}"
        max_buckets = int(self.spark.conf.get(_MAX_BUCKETS_CONF))
        writer = df.write.format("parquet").options(
            path=self._new_path(), **_PARQUET_OPTIONS
        )
        writer.bucketBy(min(buckets, max_buckets), column).saveAsTable(table_name)
        bucketed_df = self.spark.table(table_name)
        # Bucketing requires a catalog entry. Dropping it leaves the files and the DataFrame's bucket spec intact.
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def _new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"


def persist_result(df: DataFrame, label: str) -> DataFrame:
    """Materialise a result that must outlive the workspace it was computed from."""
    return Workspace(df.sparkSession, label).store(df)
