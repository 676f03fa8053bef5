"""Exact deduplication using Patricia tries over the full bytes of each text.

Hashes are used only for partitioning; equality is always determined by comparing bytes.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.patricia import DuplicateGroup, merge_duplicates
from tillwatch.llm.support import arrays, documents
from tillwatch.llm.support.workspace import persist_result

MEMORY_BYTES = 64 * 2**20

_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 64
_GROUPED_SCHEMA = "id long, owner long, copies long"


def _as_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[DuplicateGroup]:
    for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
        for doc_id, copies, text in zip(
            *(batch[name].to_pylist() for name in ("id", "copies", "text"))
        ):
            yield DuplicateGroup(text, doc_id, copies, array("q", [doc_id]))


def _groups_to_batch(groups: list[DuplicateGroup], with_text: bool) -> pa.RecordBatch:
    """Build a batch with one row per group member. Only the canonical (`owner`) row includes the text."""
    group_indices = arrays.parent_indices([len(group.members) for group in groups])
    ids = np.concatenate([group.members for group in groups])
    canonical_ids, group_sizes = np.array(
        [(group.owner, group.copies) for group in groups], np.int64
    )[group_indices].T
    columns = {"id": ids, "owner": canonical_ids, "copies": group_sizes}
    if with_text:
        columns["text"] = pa.array([group.text for group in groups], pa.binary()).take(
            pa.array(group_indices, mask=ids != canonical_ids)
        )
    return pa.record_batch(columns)


def _group_texts(
    batches: Iterable[pa.RecordBatch], memory_bytes: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for group in merge_duplicates(_as_groups(batches), memory_bytes):
        pending.append(group)
        pending_bytes += len(group.text) + _ROW_BYTES * len(group.members)
        if pending_bytes > _BATCH_BYTES:
            yield _groups_to_batch(pending, with_text)
            pending, pending_bytes = [], 0
    if pending:
        yield _groups_to_batch(pending, with_text)


def _group_partition(
    batches: Iterable[pa.RecordBatch], memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group rows that have text. Buffer the rest (only three numbers each) and emit them with null `copies`."""
    duplicate_batches = []

    def iter_text_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicate_batches.append(
                batch.select(["id", "owner"]).filter(batch["text"].is_null())
            )
            yield batch.filter(batch["text"].is_valid())

    yield from _group_texts(iter_text_batches(), memory_bytes, with_text=False)
    for batch in duplicate_batches:
        yield batch.append_column("copies", pa.nulls(len(batch), pa.int64()))


def find_duplicates(
    docs_df: DataFrame,
    stays: Literal["smallest", "largest"] = "smallest",
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the canonical ID for its text), `group_size` and `kept` for each document.

    Each input task first deduplicates map-side in a trie, so even a text that makes up a third of
    the table is shuffled only once per task. The remaining texts are partitioned by length and content
    hash into a second set of tries, and each map-side duplicate then inherits its representative's
    result. A trie holds at most `memory_bytes`. Its terminal nodes store the smallest ID, so IDs are
    bitwise-complemented when keeping the largest.

    Texts are compared in full without normalization; null is treated as empty. Null and duplicate IDs
    are handled as in `documents.deduplicate_by_id`. Empty input produces an empty result.
    """
    if stays not in ("smallest", "largest"):
        raise ValueError(f"stays must be 'smallest' or 'largest', not {stays!r}")
    maybe_invert = F.bitwise_not if stays == "largest" else F.col
    texts_df = documents.select_texts(docs_df).select(
        maybe_invert("doc_id").alias("id"),
        F.lit(1).cast("long").alias("copies"),
        F.col("text").cast("binary"),
    )
    deduplicate_locally = partial(
        _group_texts, memory_bytes=memory_bytes, with_text=True
    )
    content_hash = F.when(F.col("text").isNull(), F.col("id")).otherwise(
        F.xxhash64("text")
    )
    partitioned_df = texts_df.mapInArrow(
        deduplicate_locally, f"{_GROUPED_SCHEMA}, text binary"
    ).repartition(F.octet_length("text"), content_hash)
    grouped_df = persist_result(
        partitioned_df.mapInArrow(
            partial(_group_partition, memory_bytes=memory_bytes), _GROUPED_SCHEMA
        ),
        "owners",
    )

    representatives_df = grouped_df.filter("copies IS NOT NULL")
    duplicates_df = grouped_df.filter("copies IS NULL").select(
        "id", F.col("owner").alias("leader")
    )
    resolved_df = representatives_df.unionByName(
        duplicates_df.join(
            representatives_df.withColumnRenamed("id", "leader"), "leader"
        ).drop("leader")
    )
    return resolved_df.select(
        maybe_invert("id").alias("doc_id"),
        maybe_invert("owner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("id") == F.col("owner")).alias("kept"),
    )


def drop_duplicates(
    docs_df: DataFrame, stays: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the documents that `find_duplicates` marks as kept, with all their columns."""
    return documents.exclude_ids(
        docs_df,
        persist_result(
            find_duplicates(docs_df, stays).filter("NOT kept").select("doc_id"),
            "copies",
        ),
    )
