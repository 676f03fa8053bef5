"""Sources, sinks and run configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.runtime import files
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.session import default_settings

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `landing_dir`, with at most `files_per_batch` files per micro-batch."""
    return landing_reader(spark, landing_dir, files_per_batch).load(
        format="parquet", schema=schema
    )


def landing_reader(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader for complete files of any age. Raises FileNotFoundError if `landing_dir` is missing."""
    files.require_exists(spark, landing_dir, "Landing folder")
    return spark.readStream.options(
        path=str(landing_dir),
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def read_output(
    spark: SparkSession, table_dir: str, schema: StructType | str
) -> DataFrame:
    """Read all rows a job has appended to `table_dir`. The result is empty before the first micro-batch."""
    if not files.exists(spark, table_dir):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(str(table_dir))


@dataclass(frozen=True)
class RunConfig:
    """A job's checkpoint location, and whether it stops after processing all available data."""

    checkpoint_dir: str
    until_caught_up: bool = False

    def append(self, stream: DataFrame, table_dir: str) -> StreamingQuery:
        """Append `stream` to a Parquet table. The file sink's metadata log ensures exactly-once output."""
        writer = stream.writeStream.format("parquet").option("path", str(table_dir))
        return self._start(stream.sparkSession, writer, table_dir)

    def each_batch(
        self,
        stream: DataFrame,
        output_dir: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Write each micro-batch to `output_dir` with `batch_fn`, which must be idempotent as batches can be replayed."""
        writer = stream.writeStream.outputMode("update").foreachBatch(batch_fn)
        return self._start(stream.sparkSession, writer, output_dir)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, output_dir: str
    ) -> StreamingQuery:
        """Start the query. Raises ValueError if `output_dir` was written with a different checkpoint.

        A new checkpoint restarts batch ids at 0, so new batches would be mistaken for replays.
        """
        marker_path = f"{output_dir}/_stream.json"
        metadata_path = f"{self.checkpoint_dir}/metadata"
        query_id = (
            files.read_json(spark, metadata_path)["id"]
            if files.exists(spark, metadata_path)
            else None
        )
        if (
            files.exists(spark, marker_path)
            and files.read_json(spark, marker_path)["id"] != query_id
        ):
            raise ValueError(
                f"The checkpoint {self.checkpoint_dir} does not belong to {output_dir}"
            )
        if self.until_caught_up:
            writer = writer.trigger(availableNow=True)
        with default_settings(spark, _ROCKSDB_STATE_CONF):
            query = writer.start(checkpointLocation=str(self.checkpoint_dir))
        if not files.exists(spark, marker_path):
            files.write_json(spark, marker_path, {"id": query.id})
        return query
