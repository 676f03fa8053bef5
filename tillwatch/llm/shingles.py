"""Build pruned word-shingle sets and their prefixes for prefix filtering in similarity joins.

Every global ordering starts with the shingles that occur in only one document. These cannot appear in
an intersection, so they are counted and dropped, which prunes most documents from further processing.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.support import arrays, documents, enquiries, hashing, parcels

_BATCH_BYTES = 4 * 2**20
_BUCKET_TEXT_BYTES = 8 * 2**20
# A shingle hash, the row index of one document containing it, and its document frequency within the batch.
_SHINGLE_LAYOUT = parcels.RecordLayout(
    "origin", key=np.uint64, row=np.int32, documents=np.int64
)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, shingle hash) pairs, sorted by hash.

    A text with fewer than `words` words produces a single shingle containing all of them.
    """
    word_hashes, counts = hashing.hash_words(texts)
    # Zero-pad each text so that shingles do not cross document boundaries.
    starts = arrays.lengths_to_offsets(counts + words - 1)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(starts[:-1], counts)] = word_hashes
    keys = padded_hashes
    for shift in range(1, words):
        keys = hashing.combine_hashes(keys[:-1], padded_hashes[shift:])
    counts = np.maximum(counts - words + 1, counts > 0)
    keys = keys[arrays.concat_ranges(starts[:-1], counts)]
    rows = arrays.parent_indices(counts)
    order = np.argsort(keys)
    keys, is_new_key = keys[order], arrays.is_run_start(keys[order])
    pairs = np.sort(np.cumsum(is_new_key) * len(texts) + rows[order])
    is_distinct = arrays.is_run_start(pairs)
    return (pairs[is_distinct] % len(texts)).astype(np.int32), keys[is_distinct]


def _build_frequency_requests(
    batches: Iterable[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        rows, keys = shingle_sets(batch["text"], words)
        run_starts, doc_counts = arrays.find_runs(keys)
        memo = {
            "doc_id": batch["doc_id"].to_numpy(),
            "size": np.bincount(rows, minlength=len(batch)),
            "row": np.delete(rows, run_starts),
            "key": np.delete(keys, run_starts),
        }
        # Sort by row so that the row indices compress well.
        order = np.argsort(
            rows[run_starts].astype(np.min_scalar_type(len(batch))), kind="stable"
        )
        request_fields = {
            "key": keys[run_starts[order]],
            "row": rows[run_starts[order]],
            "documents": doc_counts[order],
        }
        yield from enquiries.build_requests(
            _SHINGLE_LAYOUT, buckets, memo["doc_id"][0], memo, **request_fields
        )


def _serve_frequency_requests(questions: pa.Table) -> pa.Table:
    """Return the shingles that occur in multiple documents, with their corpus-wide document frequency."""
    requests = _SHINGLE_LAYOUT.open(questions)
    order = np.argsort(requests["key"])
    doc_freq = np.empty(len(requests["key"]), np.int64)
    starts, lengths = arrays.find_runs(requests["key"][order])
    doc_freq[order] = np.repeat(
        np.add.reduceat(requests["documents"][order], starts), lengths
    )
    shared_idx = np.flatnonzero(doc_freq > 1)
    response_lengths = np.diff(
        shared_idx.searchsorted(
            arrays.lengths_to_offsets(_SHINGLE_LAYOUT.lengths(questions))
        )
    )
    response_fields = {
        "key": requests["key"][shared_idx],
        "row": requests["row"][shared_idx],
        "documents": doc_freq[shared_idx],
    }
    return enquiries.build_responses(
        _SHINGLE_LAYOUT, questions, response_lengths, **response_fields
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64)
    )


def _summarise_shingle_sets(
    memo: dict[str, np.ndarray],
    shared: dict[str, np.ndarray],
    threshold: Fraction,
    orders: int,
) -> pa.Table:
    sizes = memo["size"]
    rows, keys = (np.concatenate((shared[name], memo[name])) for name in ("row", "key"))
    order = np.argsort(keys)
    starts, lengths = arrays.find_runs(keys[order])
    doc_freq = np.repeat(
        np.maximum.reduceat(
            np.append(shared["documents"], 0 * memo["row"])[order], starts
        ),
        lengths,
    )

    shared_counts = np.bincount(rows, minlength=len(sizes))
    min_overlap = np.maximum(
        1, -(-sizes * threshold.numerator // threshold.denominator)
    )
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    shared_counts[prefix_lengths == 0] = 0
    candidate_idx = np.flatnonzero(shared_counts[rows[order]])
    candidate_idx = candidate_idx[np.argsort(rows[order[candidate_idx]], kind="stable")]
    rows = rows[order[candidate_idx]]
    keys = keys[order[candidate_idx]]
    doc_freq = doc_freq[candidate_idx]

    signatures = [None] * len(sizes)
    offsets = arrays.lengths_to_offsets(shared_counts)
    for row in np.flatnonzero((shared_counts == sizes) & (sizes > 0)):
        signatures[row] = hashlib.blake2b(
            keys[offsets[row] : offsets[row + 1]], digest_size=16
        ).digest()
    columns = {
        "doc_id": memo["doc_id"],
        "size": sizes,
        "signature": pa.array(signatures, pa.binary()),
    }
    columns["shared"] = _to_list_array(keys, shared_counts)
    for ordering_idx in range(orders):
        rank = (
            hashing.combine_hashes(keys, np.uint64(ordering_idx))
            if ordering_idx
            else doc_freq
        )
        prefix_idx = np.lexsort((rank, rows))[
            arrays.concat_ranges(offsets[:-1], prefix_lengths)
        ]
        columns[f"prefix_{ordering_idx}"] = _to_list_array(
            keys[prefix_idx], prefix_lengths
        )
    return pa.table(columns)


def describe(
    texts: DataFrame, words: int, threshold: Fraction, orders: int
) -> DataFrame:
    """Return `doc_id`, set `size`, `signature`, `shared` and `prefix_0`, ... per row of `documents.select_texts`.

    `shared` lists the 64-bit hashes of shingles that also occur in other documents; it is empty if there
    are too few to reach `threshold`. Each prefix column lists the shared hashes in the document's prefix
    under one global ordering: rarest first for ordering 0, and an independent permutation for each other.
    Identical sets have identical signatures. The signature is null if any shingle is unique to the document.
    """
    buckets = parcels.bucket_count(
        texts.sparkSession, documents.text_bytes(texts), _BUCKET_TEXT_BYTES
    )
    exchange_schema = enquiries.schema(_SHINGLE_LAYOUT)
    prefix_schema = ", ".join(f"prefix_{n} array<long>" for n in range(orders))
    return (
        # Sort so that a retried task produces the same batches.
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_build_frequency_requests, words=words, buckets=buckets),
            exchange_schema,
        )
        .groupBy("bucket")
        .applyInArrow(_serve_frequency_requests, exchange_schema)
        .groupBy("origin")
        .applyInArrow(
            enquiries.make_response_handler(
                _SHINGLE_LAYOUT,
                partial(_summarise_shingle_sets, threshold=threshold, orders=orders),
            ),
            f"doc_id long, size long, signature binary, shared array<long>, {prefix_schema}",
        )
    )
