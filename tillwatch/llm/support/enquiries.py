"""Batched key lookups against data partitioned across the cluster.

A batch requests each distinct key once, so even a hot key covering a third of the corpus adds only
one record per batch to its bucket. Requests are shuffled to the buckets, and responses are shuffled
back by `origin`, the batch's unique id. The state that the batch needs to resume processing is
serialised and passed through in the `memo` column.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tillwatch.llm.support import hashing, parcels


def schema(layout: parcels.RecordLayout) -> str:
    """Return the DDL schema of request or response rows. `layout` must have the label `origin`."""
    return f"{layout.schema}, memo binary"


def _with_null_state(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("memo", pa.nulls(len(batch), pa.binary()))


def _state_rows(
    layout: parcels.RecordLayout,
    bucket: np.ndarray,
    origin: np.ndarray,
    states: pa.Array,
) -> pa.RecordBatch:
    empty_fields = dict.fromkeys(layout.fields, np.empty(0))
    batch = layout.rows(
        np.zeros(len(states), np.int64), bucket=bucket, origin=origin, **empty_fields
    )
    return batch.append_column("memo", states)


def build_requests(
    layout: parcels.RecordLayout,
    buckets: int,
    origin: int,
    state: dict[str, np.ndarray],
    **fields: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield request rows bucketed by the `key` field, then a state row bucketed by a hash of `origin`."""
    yield _with_null_state(
        layout.deal(
            parcels.assign_buckets(fields["key"], buckets), origin=origin, **fields
        )
    )
    origins = np.array([origin], np.int64)
    state_bucket = parcels.assign_buckets(
        hashing.mix64(origins.view(np.uint64)), buckets
    )
    yield _state_rows(
        layout,
        state_bucket,
        origins,
        pa.array([parcels.serialise_arrays(state)], pa.binary()),
    )


def build_responses(
    layout: parcels.RecordLayout,
    requests: pa.Table,
    lengths: np.ndarray,
    **fields: np.ndarray,
) -> pa.Table:
    """Build a response of `lengths[i]` records for each request row `i`, and forward the state rows."""
    bucket = requests["bucket"].to_numpy()
    origin = requests["origin"].to_numpy()
    states = requests["memo"].combine_chunks()
    has_state = states.is_valid().to_numpy(zero_copy_only=False)
    responses = layout.rows(lengths, bucket=bucket, origin=origin, **fields)
    forwarded_states = _state_rows(
        layout, bucket[has_state], origin[has_state], states.drop_null()
    )
    return pa.Table.from_batches([_with_null_state(responses), forwarded_states])


def make_response_handler(
    layout: parcels.RecordLayout,
    callback: Callable[[dict[str, np.ndarray], dict[str, np.ndarray]], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Return a per-origin handler that calls `callback` with the saved state and responses sorted by bucket."""

    def handle_responses(table):
        state = parcels.deserialise_arrays(table["memo"].drop_null()[0].as_py())
        return callback(
            state, layout.open(table.drop_columns("memo").sort_by("bucket"))
        )

    return handle_responses
