"""Hashed word n-grams and batched lookups against partitioned n-gram tables.

A text is tokenised into its words followed by a boundary token, which also serves as the context
of its first word. An n-gram's key is the combined hash of its context key and suffix key.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tillwatch.llm.support import arrays, enquiries, hashing, parcels

EMPTY_CONTEXT = np.uint64(0)
BOUNDARY = np.uint64(1)

COUNT_LAYOUT = parcels.RecordLayout("order", key=np.uint64, count=np.int64)
CONTEXT_LAYOUT = parcels.RecordLayout(
    context=np.uint64, total=np.int64, backoff=np.float64
)
REQUEST_LAYOUT = parcels.RecordLayout("origin", key=np.uint64)
RESPONSE_LAYOUT = parcels.RecordLayout(
    "origin", count=np.int64, total=np.int64, backoff=np.float64
)

_ENTRIES_PER_ROW = 2**12


class NGrams(NamedTuple):
    """N-grams of a single order, ending at the token positions `at`. `middle` is the context of the suffix."""

    at: np.ndarray
    key: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    middle: np.ndarray


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes in order, and the token count of each text."""
    word_hashes, counts = hashing.hash_words(texts)
    return np.insert(word_hashes, np.cumsum(counts), BOUNDARY), counts + 1


def ngrams_by_order(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[NGrams]:
    """Yield the n-grams of each order from 1 to `order`. `lengths` holds the token count of each text."""
    positions = arrays.concat_ranges(0, lengths)
    empty = np.full(len(tokens), EMPTY_CONTEXT)
    context, suffix, middle = empty, tokens, empty
    for n in range(1, order + 1):
        key = hashing.combine_hashes(context, suffix)
        end_idx = np.flatnonzero(positions >= n - 2)
        yield NGrams(
            end_idx, key[end_idx], context[end_idx], suffix[end_idx], middle[end_idx]
        )
        # Each text's closing boundary token also starts the next text; the last wraps around to the first.
        context, suffix, middle = np.roll(key, 1), key, context


def pack_entries(
    layout: parcels.RecordLayout, n_entries: int, **columns: np.ndarray | int
) -> pa.Table:
    """Pack one bucket's entries into rows of at most `_ENTRIES_PER_ROW` entries."""
    lengths = np.diff(np.arange(0, n_entries, _ENTRIES_PER_ROW), append=n_entries)
    return pa.Table.from_batches([layout.rows(lengths, **columns)])


def _look_up_values(
    query_keys: np.ndarray, keys: np.ndarray, values: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return the values for each of the sorted `query_keys`, with zeros for missing keys."""
    order = np.argsort(keys, kind="stable")
    index = np.append(order, len(keys))[keys[order].searchsorted(query_keys)]
    index[np.append(keys, EMPTY_CONTEXT)[index] != query_keys] = len(keys)
    return {name: np.append(column, 0)[index] for name, column in values.items()}


def _serve_requests(questions: pa.Table, stored: pa.Table) -> pa.Table:
    query_keys, inverse = np.unique(
        REQUEST_LAYOUT.open(questions)["key"], return_inverse=True
    )
    counts = COUNT_LAYOUT.open(stored)
    contexts = CONTEXT_LAYOUT.open(stored)
    results = _look_up_values(query_keys, counts.pop("key"), counts) | _look_up_values(
        query_keys, contexts.pop("context"), contexts
    )
    fields = {name: values[inverse] for name, values in results.items()}
    return enquiries.build_responses(
        RESPONSE_LAYOUT, questions, REQUEST_LAYOUT.lengths(questions), **fields
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union `COUNT_LAYOUT` and `CONTEXT_LAYOUT` tables by column name."""
    return functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), tables
    )


def look_up(questions: DataFrame, table: DataFrame) -> GroupedData:
    """Look up keys in a `union_tables` table and return `RESPONSE_LAYOUT` rows grouped by origin.

    If the keys are requested in sorted order, the responses preserve that order.
    """
    cogrouped = questions.groupBy("bucket").cogroup(table.groupBy("bucket"))
    return cogrouped.applyInArrow(
        _serve_requests, enquiries.schema(RESPONSE_LAYOUT)
    ).groupBy("origin")
