"""Crash-safe Parquet tables that can be overwritten with data derived from their own rows.

Each partition is stored in one of two directories, `slot=0` or `slot=1`, and a small manifest
records the active slot. A write goes to the inactive slots and commits by replacing the
manifest. Until then, readers and reruns see the previous snapshot. This limits storage to twice
the table size, but a DataFrame read from the table stays valid for only one subsequent
write. Concurrent writers are not supported.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions import parsing
from tillwatch.runtime import files
from tillwatch.runtime.frames import collect_table, create_local_dataframe
from tillwatch.runtime.session import default_settings
from tillwatch.schema import TRANSACTION_SCHEMA

# Above this row count, tasks write reasonably sized files without a rebalance.
MAX_GATHERED_ROWS = 10_000_000

# Keeping one file open per output partition lets a task skip sorting by the partition columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class UpdatableTable:
    """A table partitioned by `partition_expr`, whose partitions can be overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_col: str,
        partition_expr: Column,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._part_name = partition_col
        self._part = partition_expr.cast("string")
        self._manifest = f"{path}/_manifest.json"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._manifest)

    def revision(self) -> str | int | None:
        """Return the current revision id, or None before the first write."""
        return self._current()["revision"]

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return set(
            collect_table(df.select(self._part).distinct(), "parts of a table")[
                0
            ].to_pylist()
        )

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. An unwritten table reads as empty."""
        active_slots = self._current()["slots"]
        paths = [
            self._folder(partition, slot)
            for partition, slot in active_slots.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        partitions: set[str] | None = None,
        revision: int | None = None,
        expected_rows: int = 0,
    ) -> None:
        """Atomically overwrite `partitions`, or the whole table, with `df` and commit a new `revision`.

        If `expected_rows` exceeds `MAX_GATHERED_ROWS`, each task writes its own rows without a shuffle.
        """
        active_slots = self._current()["slots"]
        stale_files = self._free_slot_files(active_slots)
        use_second_slot = F.col(self._part_name).isin(
            [partition for partition, slot in active_slots.items() if slot == 0]
        )
        output_df = df.withColumn(self._part_name, self._part)
        should_rebalance = expected_rows <= MAX_GATHERED_ROWS
        if should_rebalance:
            # Rebalancing keeps the file count per partition low and splits large partitions across tasks.
            output_df = output_df.hint("rebalance", self._part_name)
        writer = output_df.withColumn(
            "slot", use_second_slot.cast("int")
        ).write.partitionBy(self._part_name, "slot")
        with default_settings(
            self.spark, {} if should_rebalance else _CONCURRENT_WRITERS_CONF
        ):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path)
        # File names are unique per write, so comparing listings finds the written partitions without recomputing `df`.
        written_partitions = [
            partition
            for partition, names in self._free_slot_files(active_slots).items()
            if names != stale_files.get(partition)
        ]
        retained_slots = {
            partition: slot
            for partition, slot in active_slots.items()
            if partitions is not None and partition not in partitions
        }
        manifest = {
            "revision": uuid.uuid4().hex if revision is None else revision,
            "slots": retained_slots
            | {
                partition: 1 - active_slots.get(partition, 1)
                for partition in written_partitions
            },
        }
        files.write_json(self.spark, self._manifest, manifest)

    def _current(self) -> dict:
        return (
            files.read_json(self.spark, self._manifest)
            if self.exists()
            else {"revision": None, "slots": {}}
        )

    def _folder(self, partition: str, slot: int) -> str:
        return f"{self.path}/{self._part_name}={partition}/slot={slot}"

    def _free_slot_files(self, active_slots: dict[str, int]) -> dict[str, list[str]]:
        prefix = f"{self._part_name}="
        names = files.list_names(self.spark, self.path)
        partitions = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return {
            partition: files.list_names(
                self.spark, self._folder(partition, 1 - active_slots.get(partition, 1))
            )
            for partition in partitions
        }


def bucketed_table(
    spark: SparkSession, path: str, schema: str, key_col: str, buckets: int
) -> UpdatableTable:
    """Return a table hash-partitioned on `key_col` into the given number of `buckets`."""
    return UpdatableTable(
        spark, path, schema, "bucket", F.pmod(F.xxhash64(key_col), F.lit(buckets))
    )


def month_partition() -> Column:
    """Return a transaction's month partition. Null and invalid dates share one, to limit the partition count."""
    date = F.col("transaction_date")
    return F.when(
        parsing.calendar_date(date).isNotNull(), F.substring(date, 1, 7)
    ).otherwise("undated")


class TransactionStore(UpdatableTable):
    """Clean transactions, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, TRANSACTION_SCHEMA, "month", month_partition())

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given months. Raises FileNotFoundError if the table does not exist."""
        files.require_exists(self.spark, self._manifest, "Prepared transactions")
        return super().read(partitions)
