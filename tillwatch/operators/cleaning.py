"""Deduplication of records by transaction id. All null ids are treated as the same id."""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import narrow_to, split_by_bloom_filter
from tillwatch.runtime.scratch import materialize
from tillwatch.schema import TRANSACTION_COLUMNS

_ID_COLUMNS = ("transaction_id",)
_MAX_IDS_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 100


def _first_per_id(
    df: DataFrame, order: Sequence[Column], key: Sequence[str] = _ID_COLUMNS
) -> DataFrame:
    # Spark plans `row_number() = 1` as a group limit on both sides of the shuffle,
    # so each map task emits one row per id regardless of the number of duplicates.
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def _min_row_per_id(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    sort_columns = TRANSACTION_COLUMNS[
        1 : max(map(TRANSACTION_COLUMNS.index, columns)) + 1
    ]
    if not sort_columns:
        return raw.select("transaction_id").distinct()
    return _first_per_id(raw, [F.asc_nulls_last(name) for name in sort_columns]).select(
        *columns
    )


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return the duplicated values in a single-column DataFrame of 64-bit `hashes`.

    `groupBy` keeps a hash table entry for nearly every row on both sides of the shuffle, so it is used only
    for small inputs. Large inputs are range-partitioned and sorted per task, at eight bytes per value.
    """
    num_rows, [hash_col] = hashes.count(), hashes.columns
    if num_rows <= _MAX_IDS_PER_TASK:
        return hashes.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    num_tasks = math.ceil(num_rows / _MAX_IDS_PER_TASK)
    lower_bounds = np.array(
        [2**64 * task // num_tasks - 2**63 for task in range(num_tasks)]
    )

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
            values = np.sort(
                np.concatenate([batch[hash_col].to_numpy() for batch in chunk])
            )
            # Two copies are enough to detect a duplicate; drop the rest to avoid skew from hot keys.
            values = np.delete(values, np.flatnonzero(values[2:] == values[:-2]))
            ranges = pa.ListArray.from_arrays(
                np.append(np.searchsorted(values, lower_bounds), len(values)), values
            )
            yield pa.record_batch(
                {"task": np.arange(num_tasks, dtype=np.int32), "values": ranges}
            )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := [batch["values"].flatten().to_numpy() for batch in batches]:
            values = np.sort(np.concatenate(chunks))
            yield pa.record_batch(
                {hash_col: np.unique(values[1:][values[1:] == values[:-1]])}
            )

    partitioned = hashes.mapInArrow(
        partition_by_range, "task int, values array<bigint>"
    ).repartitionById(num_tasks, "task")
    return partitioned.mapInArrow(find_duplicates, f"{hash_col} bigint")


def deduplicate(
    raw: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS, few_ids: bool = False
) -> DataFrame:
    """Return `columns` of the first row per id, sorting ascending by columns in schema order, nulls last.

    Unlike `dropDuplicates`, this is deterministic across runs and queries. Columns after the last
    requested one cannot affect the result, so they are neither read nor shuffled.

    An eager scan of the ids finds potential duplicates, and only their rows are sorted and shuffled.
    `raw` is read more than once, so it should be materialized. Set `few_ids` to skip that scan
    when the result will be filtered to a small number of ids.
    """
    if few_ids:
        return _min_row_per_id(raw, columns)
    hashed = raw.withColumn("id_hash", F.xxhash64("transaction_id"))
    candidates, unique_rows = split_by_bloom_filter(
        hashed, _find_duplicate_hashes(hashed.select("id_hash")), "id_hash"
    )
    return unique_rows.select(*columns).union(_min_row_per_id(candidates, columns))


def deduplicate_for_ids(
    raw: DataFrame, ids: DataFrame, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Return `columns` of the deduplicated transactions for `ids` in one scan. Other ids are pruned best-effort."""
    return _min_row_per_id(narrow_to(raw, ids, "transaction_id"), columns)


def deduplicate_where(
    raw: DataFrame, condition: Column, columns: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Deduplicate, select `columns` and filter by a `condition` on them, shuffling only candidate ids.

    The filter cannot simply be pushed down: a matching row may be dropped in favour of a non-matching duplicate.
    """
    candidates = materialize(
        raw.filter(condition).select("transaction_id"), "candidates"
    )
    return deduplicate_for_ids(raw, candidates, columns).filter(condition)


def get_latest_records(feed: DataFrame, key: Sequence[str] = _ID_COLUMNS) -> DataFrame:
    """Return the most recently received record for each `key`, breaking ties by highest delivery id."""
    return _first_per_id(feed, [F.desc("received_at"), F.desc("delivery_id")], key)
