"""Batch-wise aggregation of weighted rows into small arrays, for one pass of iterative training."""

import io
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime.frames import to_matrix

_MAX_COLLECTED_PARTITIONS = 32

BatchAggregator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _compact_column(values: np.ndarray) -> pa.Array:
    """Losslessly dictionary-encode `values` to one byte each if cardinality is low (flags, hours, category codes)."""
    encoded = pa.array(values).dictionary_encode()
    return (
        encoded.cast(pa.dictionary(pa.uint8(), pa.float64()))
        if len(encoded.dictionary) <= 2**8
        else pa.array(values)
    )


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    compact = pa.record_batch(
        list(map(_compact_column, to_matrix(batch.columns))), batch.schema.names
    )
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, compact.schema) as writer:
        writer.write_batch(compact)
    return sink.getvalue()


def pack_blocks(df: DataFrame) -> DataFrame:
    """Pack a null-free numeric DataFrame into one Arrow batch per row, avoiding row-wise conversion on each pass."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": [_serialise_batch(batch)]})

    return df.mapInArrow(pack_batches, "block binary")


def _iter_matrices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    if batch.schema.names == ["block"]:
        for block in batch["block"]:
            columns = pa.ipc.open_stream(block.as_buffer()).read_next_batch().columns
            yield to_matrix(column.cast(pa.float64()) for column in columns)
    else:
        yield to_matrix(batch.columns)


def sum_over_batches(
    df: DataFrame, num_partitions: int, aggregator: BatchAggregator, shape: tuple
) -> np.ndarray:
    """Sum `aggregator(columns, weights)`, an array of the given `shape`, over all batches of `df`.

    The first column holds the row weights. `df` may also be the output of `pack_blocks`.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for matrix in itertools.chain.from_iterable(map(_iter_matrices, batches)):
            sums += aggregator(matrix[1:], matrix[0])
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"slot": indices, "value": sums.ravel()[indices]})

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    if num_partitions > _MAX_COLLECTED_PARTITIONS:
        partial_sums = partial_sums.groupBy("slot").agg(F.sum("value"))
    indices, values = (column.to_numpy() for column in partial_sums.toArrow().columns)
    return np.bincount(indices, values, math.prod(shape)).reshape(shape)
