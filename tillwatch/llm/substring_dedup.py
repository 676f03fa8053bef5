"""Deduplicate substrings across the corpus using sharded suffix arrays.

A *window* is a substring of `length` bytes. Identical windows must be co-located in one shard,
regardless of how their documents are partitioned. Each window therefore selects a long, content-defined
*anchor* within it, and consecutive windows with the same anchor form a *piece*. Pieces are sharded by anchor:

1. Pieces are prefiltered by hash before any text is shuffled. A piece with a unique anchor contains
   no duplicates, and identical pieces are deduplicated to their first occurrence.
2. If an anchor still has multiple distinct pieces, their bytes are shuffled into shards. Each shard
   builds a suffix array by external induced sorting, which makes identical windows adjacent. Every
   window in a piece contains its anchor, so the anchor is encoded as a single symbol.
3. Skewed anchors are salted across several shards. The first occurrences within each shard are
   then partitioned by content and deduplicated again.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm import induced_sorting
from tillwatch.llm.support import arrays, documents, hashing, parcels, spill
from tillwatch.llm.support.skew import prepare_for_skew_join
from tillwatch.llm.support.workspace import Workspace, persist_result

WINDOW_BYTES = 100
SHARD_BYTES = 4 * 2**20
PIECES_PER_SALT = 1024

_BATCH_BYTES = 2 * 2**20
_BUCKET_TEXT_BYTES = 16 * 2**20
_WINDOWS_PER_CHUNK = 2**15
_BYTE_VALUES = 256
# Piece states: unique anchor, anchor shared with a different piece, or duplicate of an earlier piece.
_ALONE, _RIVALLED, _COPY = range(3)
_CANDIDATES_SCHEMA = "doc_id long, start int, size int, lead int, anchor long"
_PIECE_LAYOUT = parcels.RecordLayout(
    anchor=np.uint64,
    content=np.uint64,
    doc_id=np.int64,
    start=np.int32,
    size=np.int32,
    lead=np.int32,
    state=np.int8,
)


def _anchor_bytes(length: int) -> int:
    """Return the anchor length. Longer anchors reduce the data to sort but produce more pieces."""
    return (2 * length + 2) // 3


def _anchor_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return, for each window of `data`, the position of the leftmost anchor with the minimum prefix hash."""
    num_candidates = length - _anchor_bytes(length) + 1
    prefixes = hashing.sliding_uint64(data)
    unused_bits = np.uint64(8 * max(0, 8 - _anchor_bytes(length)))
    positions = np.empty(max(0, len(data) - length + 1), np.uint32)
    for block in induced_sorting.block_slices(len(positions), _WINDOWS_PER_CHUNK):
        offsets = np.arange(
            block.start, block.stop + num_candidates - 1, dtype=np.uint64
        )
        min_keys = (
            hashing.mix64(
                prefixes[block.start : block.start + len(offsets)] << unused_bits
            )
            << np.uint64(32)
            | offsets
        )
        covered = 1
        while step := min(covered, num_candidates - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step
        positions[block] = min_keys
    return positions


def _extract_pieces(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> dict[str, np.ndarray]:
    """Extract the pieces from `data`, a buffer of documents starting at `offsets`."""
    anchors = _anchor_positions(data, length)
    is_boundary = np.append(arrays.is_run_start(anchors), True)
    is_boundary[
        np.clip(np.concatenate((offsets, offsets - length + 1)), 0, len(anchors))
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    sizes = np.diff(boundaries) + length - 1
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_within_doc = starts + sizes <= offsets[doc_idx + 1]
    starts = starts[is_within_doc]
    sizes = sizes[is_within_doc]
    doc_idx = doc_idx[is_within_doc]
    return {
        "anchor": hashing.hash_ranges(
            data, anchors[starts], np.full(len(starts), _anchor_bytes(length))
        ),
        "content": hashing.hash_ranges(data, starts, sizes),
        "doc_id": doc_ids[doc_idx],
        "start": starts - offsets[doc_idx],
        "size": sizes,
        "lead": anchors[starts] - starts,
        "state": np.full(len(starts), _ALONE, np.int8),
    }


def _classify_pieces(pieces: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compare the pieces and return their updated states and a mask of one representative per anchor."""
    order = np.argsort(pieces["anchor"])
    _, group_sizes = arrays.find_runs(pieces["anchor"][order])
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    order = order[
        np.lexsort(
            [pieces[name][order] for name in ("start", "doc_id", "content", "anchor")]
        )
    ]
    anchors = pieces["anchor"][order]
    prior_states = pieces["state"][order]
    starts, group_sizes = arrays.find_runs(anchors)
    is_first = arrays.is_run_start(anchors, pieces["content"][order])
    has_variants = (np.add.reduceat(is_first, starts) > 1) | np.logical_or.reduceat(
        prior_states == _RIVALLED, starts
    )
    states = pieces["state"].copy()
    is_representative = np.ones(len(pieces["state"]), dtype=bool)
    states[order] = np.maximum(
        prior_states,
        np.where(is_first, np.repeat(has_variants, group_sizes) * _RIVALLED, _COPY),
    )
    is_representative[order] = arrays.is_run_start(anchors)
    return states, is_representative


def _merge_adjacent_duplicates(pieces: dict[str, np.ndarray]) -> np.ndarray:
    """Merge each run of duplicate pieces into its first piece, in place, and return the indices to keep.

    A run of one repeated character produces a piece at every byte, each of which would otherwise be shuffled.
    """
    is_duplicate = pieces["state"] == _COPY
    run_starts, run_lengths = arrays.find_runs(
        np.cumsum(~is_duplicate), is_duplicate, pieces["doc_id"]
    )
    pieces["size"][run_starts] = (pieces["start"] + pieces["size"])[
        run_starts + run_lengths - 1
    ] - pieces["start"][run_starts]
    return run_starts


def _prefilter_batches(
    batches: Iterable[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each batch's representative pieces (one per anchor) by anchor, and the rest by document."""
    for batch in batches:
        (data, offsets), doc_ids = (
            arrays.byte_view(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        for start in range(0, len(data), _BATCH_BYTES):
            pieces = _extract_pieces(
                data[start : start + _BATCH_BYTES + length - 1],
                offsets - start,
                doc_ids,
                length,
            )
            pieces["state"], is_representative = _classify_pieces(pieces)
            bucket_keys = np.where(
                is_representative,
                pieces["anchor"],
                hashing.mix64(pieces["doc_id"].view(np.uint64)),
            )
            keep_idx = _merge_adjacent_duplicates(pieces)
            fields = {name: values[keep_idx] for name, values in pieces.items()}
            yield _PIECE_LAYOUT.deal(
                parcels.assign_buckets(bucket_keys[keep_idx], buckets), **fields
            )


def _prefilter_bucket(rows: pa.Table) -> pa.Table:
    pieces = _PIECE_LAYOUT.open(rows)
    states, _ = _classify_pieces(pieces)
    has_match = states != _ALONE
    anchors = pa.array(
        pieces["anchor"][has_match].view(np.int64), mask=states[has_match] == _COPY
    )
    return pa.table(
        {name: pieces[name][has_match] for name in ("doc_id", "start", "size", "lead")}
        | {"anchor": anchors}
    )


def _first_occurrence_mask(
    data: np.ndarray, is_window_start: np.ndarray, length: int, memory_items: int
) -> np.ndarray:
    """Return a mask of the first occurrence of each distinct window marked in `is_window_start`."""
    suffix_array, lcp = induced_sorting.suffix_array(data, memory_items)
    is_first = spill.zeros(memory_items, len(data) + 1, dtype=bool)
    sentinel = len(data)
    pending_first = sentinel
    for block in induced_sorting.block_slices(len(data), memory_items):
        positions = np.append(
            pending_first,
            np.where(
                is_window_start[suffix_array[block]], suffix_array[block], sentinel
            ),
        )
        first_positions = np.minimum.reduceat(
            positions, np.flatnonzero(np.append(True, lcp[block] < length))
        )
        is_first[first_positions[:-1]], pending_first = True, first_positions[-1]
    is_first[pending_first] = True
    return is_first


def _emit_shard_results(
    pieces: pa.RecordBatch, is_first: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans, then the first-occurrence windows of salted pieces with their content hashes."""
    data, offsets = arrays.byte_view(pieces["bytes"])
    window_counts = np.diff(offsets) - length + 1
    piece_idx = arrays.parent_indices(window_counts)
    window_starts = arrays.concat_ranges(offsets[:-1], window_counts)
    shift = pieces["start"].to_numpy() - offsets[:-1]

    def build_batch(
        indices: np.ndarray, sizes: np.ndarray, content_hashes: pa.Array
    ) -> pa.RecordBatch:
        starts = (window_starts[indices] + shift[piece_idx[indices]]).astype(np.int32)
        doc_ids, anchors = (
            pieces.select(["doc_id", "anchor"]).take(piece_idx[indices]).columns
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "size": sizes.astype(np.int32),
                "anchor": anchors,
                "content": content_hashes,
            }
        )

    duplicate_idx = np.flatnonzero(~is_first)
    run_starts, run_lengths = arrays.find_runs(
        piece_idx[duplicate_idx], duplicate_idx - np.arange(len(duplicate_idx))
    )
    yield build_batch(
        duplicate_idx[run_starts],
        run_lengths + length - 1,
        pa.nulls(len(run_starts), pa.int64()),
    )
    unresolved_idx = np.flatnonzero(
        is_first & pieces["salted"].to_numpy(zero_copy_only=False)[piece_idx]
    )
    sizes = np.full(len(unresolved_idx), length)
    yield build_batch(
        unresolved_idx,
        sizes,
        pa.array(
            hashing.hash_ranges(data, window_starts[unresolved_idx], sizes).view(
                np.int64
            )
        ),
    )


def _assign_anchor_symbols(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a `name` column giving each anchor a symbol above the byte range. Input must be sorted by anchor.

    Anchors are then interleaved, preserving the order of each anchor's pieces. Adjacent near-identical
    pieces would force induced sorting to process them sequentially instead of thousands at a time.
    """
    anchors = np.zeros(1, np.int64)
    symbols = [_BYTE_VALUES]
    for batch in batches:
        anchors = np.append(anchors[-1], batch["anchor"])
        symbols = symbols[-1] + np.cumsum(anchors[1:] != anchors[:-1])
        ranks = arrays.concat_ranges(0, arrays.find_runs(symbols)[1])
        order = np.lexsort(
            (
                hashing.combine_hashes(symbols.view(np.uint64), ranks.view(np.uint64)),
                ranks,
            )
        )
        yield batch.append_column("name", pa.array(symbols)).take(order)


def _encode_symbols(
    pieces: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated pieces with anchors replaced by their symbols, and the window start offsets."""
    (data, offsets), bytes_saved = (
        arrays.byte_view(pieces["bytes"]),
        _anchor_bytes(length) - 1,
    )
    symbols = data.astype(np.int32)
    anchor_starts = offsets[:-1] + pieces["lead"].to_numpy()
    symbols[anchor_starts] = pieces["name"]
    window_starts = arrays.concat_ranges(
        offsets[:-1] - bytes_saved * np.arange(len(pieces)),
        np.diff(offsets) - length + 1,
    )
    return (
        np.delete(
            symbols,
            arrays.concat_ranges(anchor_starts + 1, np.full(len(pieces), bytes_saved)),
        ),
        window_starts,
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], length: int, memory_items: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in pieces sorted by anchor and corpus position, spilling to disk to bound memory."""
    bytes_saved, sizes = _anchor_bytes(length) - 1, []
    with spill.spill_file() as file:
        for batch in _assign_anchor_symbols(
            arrays.split_batches(batches, "bytes", memory_items)
        ):
            file.write(batch.serialize())
            sizes.append(
                len(arrays.byte_view(batch["bytes"])[0]) - bytes_saved * len(batch)
            )
            schema = batch.schema
        offsets = arrays.lengths_to_offsets(sizes)

        def read_spilled_batches() -> Iterator[tuple[pa.RecordBatch, slice]]:
            file.seek(0)
            for start, stop in zip(offsets, offsets[1:]):
                yield pa.ipc.read_record_batch(
                    pa.ipc.read_message(file), schema
                ), slice(start, stop)

        symbols, is_window_start = (
            spill.zeros(memory_items, int(offsets[-1]), dtype=dtype)
            for dtype in (np.int32, bool)
        )
        for batch, batch_slice in read_spilled_batches():
            symbols[batch_slice], window_starts = _encode_symbols(batch, length)
            is_window_start[batch_slice][window_starts] = True
        is_first = _first_occurrence_mask(
            symbols, is_window_start, length - bytes_saved, memory_items
        )
        for batch, batch_slice in read_spilled_batches():
            yield from _emit_shard_results(
                batch, is_first[batch_slice][is_window_start[batch_slice]], length
            )


def _search_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    length: int,
    shard_bytes: int,
    pieces_per_salt: int,
    memory_items: int,
) -> DataFrame:
    """Extract candidate pieces from their texts, shard them by anchor and salt, and search each shard."""
    num_shards = parcels.bucket_count(
        texts.sparkSession, candidates.agg(F.sum("size")).first()[0] or 0, shard_bytes
    )
    skewed_anchors = (
        candidates.groupBy("anchor")
        .agg(F.ceil(F.count("*") / pieces_per_salt).alias("salts"))
        .filter("salts > 1")
    )
    candidates_by_doc = candidates.join(
        prepare_for_skew_join(skewed_anchors), "anchor", "left"
    ).groupBy("doc_id")
    candidates_by_doc = candidates_by_doc.agg(
        F.collect_list(F.struct("start", "size", "lead", "anchor", "salts")).alias(
            "pieces"
        )
    )
    pieces = texts.join(candidates_by_doc, "doc_id").select(
        "doc_id", "text", F.inline("pieces")
    )
    pieces = pieces.select(
        "doc_id",
        "start",
        "lead",
        "anchor",
        F.pmod(F.xxhash64("doc_id", "start"), F.col("salts")).alias("salt"),
        F.col("salts").isNotNull().alias("salted"),
        F.substring("text", F.col("start") + 1, F.col("size")).alias("bytes"),
    )
    return (
        pieces.repartition(num_shards, "anchor", "salt")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(
            partial(_search_shard, length=length, memory_items=memory_items),
            "doc_id long, start int, size int, anchor long, content long",
        )
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent duplicate spans and remove them from its text."""
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        data, offsets = arrays.byte_view(batch["text"])
        doc_idx = arrays.parent_indices(
            batch["repeats"].value_lengths().fill_null(0).to_numpy()
        )
        starts, sizes = (
            field.to_numpy() for field in batch["repeats"].flatten().flatten()
        )
        order = np.argsort(offsets[doc_idx] + starts)
        doc_idx, starts = doc_idx[order], (offsets[doc_idx] + starts)[order]
        max_ends = np.maximum.accumulate(starts + sizes[order])
        is_span_start = arrays.is_run_start(doc_idx) | (starts > np.roll(max_ends, 1))
        doc_idx = doc_idx[is_span_start]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]

        retained_bytes = np.delete(data, arrays.concat_ranges(starts, ends - starts))
        retained_sizes = np.diff(offsets) - np.bincount(
            doc_idx, ends - starts, len(batch)
        ).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        span_offsets = pa.array(
            np.searchsorted(doc_idx, np.arange(len(batch) + 1)), pa.int32()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": arrays.binary_column(retained_bytes, retained_sizes),
            }
        )


def remove_repeats(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    pieces_per_salt: int = PIECES_PER_SALT,
    memory_items: int = induced_sorting.MEMORY_ITEMS,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by byte offset. Substrings are matched against the original
    input, may overlap, and never cross document boundaries. Returns one row per document with `doc_id`,
    `n_bytes`, `removed` (maximal spans, as `start` and exclusive `end` in UTF-8 bytes) and `kept`,
    the remaining bytes. `kept` is binary because a span may end inside a multi-byte character.

    Shards of `shard_bytes` are sorted with `memory_items` entries per array in memory, spilling the rest
    to disk. Pieces are considered identical if 128 hash bits match. Tuning parameters do not affect the result.

    Null text is treated as empty, and text shorter than `length` is unchanged. Null and duplicate ids are
    handled as in `documents.deduplicate_by_id`. Empty input produces an empty result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    spark = docs.sparkSession
    texts = documents.select_texts(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    buckets = parcels.bucket_count(
        spark, documents.text_bytes(texts), _BUCKET_TEXT_BYTES
    )
    # Sort so that a retried task produces the same batches and bucket assignments.
    bucketed = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_prefilter_batches, length=length, buckets=buckets),
        _PIECE_LAYOUT.schema,
    )
    with Workspace(spark, "substrings") as workspace:
        prefiltered = workspace.store(
            bucketed.groupBy("bucket").applyInArrow(
                _prefilter_bucket, _CANDIDATES_SCHEMA
            )
        )
        candidates = prefiltered.filter("anchor IS NOT NULL")
        shard_results = workspace.store(
            _search_candidates(
                texts, candidates, length, shard_bytes, pieces_per_salt, memory_items
            )
        )
        occurrence_rank = F.row_number().over(
            Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
        )
        cross_shard_duplicates = (
            shard_results.filter("content IS NOT NULL")
            .withColumn("turn", occurrence_rank)
            .filter("turn > 1")
        )
        span_columns = ["doc_id", F.struct("start", "size").alias("stretch")]
        duplicate_spans = (
            prefiltered.filter("anchor IS NULL")
            .select(span_columns)
            .union(shard_results.filter("content IS NULL").select(span_columns))
            .union(cross_shard_duplicates.select(span_columns))
        )
        duplicate_spans = persist_result(
            duplicate_spans.groupBy("doc_id").agg(
                F.collect_list("stretch").alias("repeats")
            ),
            "repeats",
        )
    return texts.join(duplicate_spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )
