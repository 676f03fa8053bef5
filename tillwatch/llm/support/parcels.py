"""Pack many small records into a few rows to reduce shuffle overhead.

One Spark row per word or shingle takes several times the size of the text. Instead, each task
writes all its records for a bucket into one *packed row*, with a binary column per field. Spark
then shuffles and groups the packed rows by bucket as usual.
"""

import math
import pickle
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import SparkSession

from tillwatch.llm.support import arrays

_MAX_BUCKET_SPLIT_FACTOR = 64


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the bucket count needed for at most `bucket_size` per bucket, raised if tasks would be idle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        math.ceil(total_size / bucket_size),
        min(shuffle_partitions, total_size * _MAX_BUCKET_SPLIT_FACTOR // bucket_size),
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign hashes to equal ranges of the hash space, so sorted hashes get sorted bucket ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int64
    )


class RecordLayout:
    """The layout of a packed row: typed per-record fields, and labels shared by all records in the row."""

    def __init__(self, *labels: str, **fields: type):
        self.labels, self.fields = labels, fields

    @property
    def schema(self) -> str:
        scalar_columns = [f"{name} long" for name in ("bucket", *self.labels)]
        return ", ".join(scalar_columns + [f"{name} binary" for name in self.fields])

    def rows(self, lengths: np.ndarray, **columns: np.ndarray | int) -> pa.RecordBatch:
        """Pack `lengths[i]` consecutive records into row `i`. Bucket and labels are per-row arrays or scalars."""
        scalar_columns = {
            name: np.full(len(lengths), columns[name], np.int64)
            for name in ("bucket", *self.labels)
        }
        packed_columns = {
            name: arrays.binary_column(columns[name].astype(dtype, copy=False), lengths)
            for name, dtype in self.fields.items()
        }
        return pa.record_batch(scalar_columns | packed_columns)

    def deal(self, buckets: np.ndarray, **columns: np.ndarray | int) -> pa.RecordBatch:
        """Pack records into one row per non-empty bucket, preserving their order within each bucket."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        starts, lengths = arrays.find_runs(buckets[order])
        sorted_fields = {name: columns[name][order] for name in self.fields}
        return self.rows(
            lengths, bucket=buckets[order[starts]], **columns | sorted_fields
        )

    def open(self, packed_rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        """Unpack all records into one array per field."""
        return {
            name: arrays.byte_view(packed_rows[name])[0].view(dtype)
            for name, dtype in self.fields.items()
        }

    def lengths(self, packed_rows: pa.Table) -> np.ndarray:
        """Return the number of records in each packed row."""
        name, dtype = next(iter(self.fields.items()))
        return (
            np.diff(arrays.byte_view(packed_rows[name])[1]) // np.dtype(dtype).itemsize
        )


def serialise_arrays(named_arrays: Mapping[str, np.ndarray]) -> bytes:
    """Pickle and compress arrays of any lengths, for use by a later task of the same job."""
    return zstandard.compress(pickle.dumps(dict(named_arrays)), 1)


def deserialise_arrays(payload: bytes) -> dict[str, np.ndarray]:
    """Restore the arrays written by `serialise_arrays`."""
    return pickle.loads(zstandard.decompress(payload))
