"""Convert a feed with corrections into a signed changelog for incremental aggregation.

A streaming aggregation cannot retract a record that a later one supersedes, so each id's
versions are kept in Spark's keyed state. A new latest version is emitted with sign +1, and the
version it supersedes is retracted with sign -1. Any sum weighted by sign reflects only the latest versions.

The state belongs to a built-in aggregate. Unlike a Python stateful function, it cannot evict
superseded versions, but it avoids the per-id Python call that would dominate each batch's run time.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate `batch` by transaction id, keeping the first row.

    Spark does no map-side combine before a stateful shuffle, so this limits skew from hot keys.
    """
    ids = pc.dictionary_encode(batch["transaction_id"], null_encoding="encode").indices
    return batch.take(np.unique(ids.to_numpy(), return_index=True)[1])


def _deduplicate_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield first_per_id(
            batch.sort_by([("arrival", "descending"), ("delivery_id", "descending")])
        )


def to_signed_changelog(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a stream of `columns` plus `sign`, for update output mode. Each batch reads state only for its own ids."""
    records = feed.select(
        "transaction_id",
        F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
        ).alias("arrival"),
        "delivery_id",
        F.struct(*columns).alias("record"),
    ).fillna(-(2**63), ["arrival", "delivery_id"])
    # The timestamp is constant within a micro-batch. Negating it ranks an original above a later redelivery.
    batch_marker = -F.unix_micros(F.current_timestamp())
    grouped_by_id = (
        records.mapInArrow(_deduplicate_within_batches, records.schema)
        .withColumn("batch", batch_marker)
        .groupBy("transaction_id")
    )
    versions = grouped_by_id.agg(
        F.collect_list(F.struct("arrival", "delivery_id", "batch", "record")).alias(
            "all"
        )
    )
    previous_versions = F.filter(
        "all", lambda version: version["batch"] != batch_marker
    )
    changes = versions.select(
        F.array_max("all").alias("new"), F.array_max(previous_versions).alias("old")
    )
    changelog = changes.filter(F.col("new.batch") == batch_marker).selectExpr(
        "stack(2, new, 1, old, -1) AS (version, sign)"
    )
    return changelog.filter("version IS NOT NULL").select("version.record.*", "sign")
