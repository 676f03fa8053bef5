"""Upsert new, late-arriving and corrected feed records into the clean transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.cleaning import get_latest_records
from tillwatch.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    narrow_to,
    split_by_bloom_filter,
)
from tillwatch.schema import TRANSACTION_COLUMNS

_JOIN_KEY = ["id_text", "has_id"]


def _with_join_key(df: DataFrame) -> DataFrame:
    """Replace `transaction_id` with the non-null `_JOIN_KEY` columns.

    A null-safe join would derive similar columns itself and reshuffle data already partitioned by id.
    """
    key_exprs = (
        "coalesce(transaction_id, '') AS id_text",
        "transaction_id IS NOT NULL AS has_id",
    )
    return df.selectExpr("*", *key_exprs).drop("transaction_id")


def _pack_as_struct(keyed_df: DataFrame, name: str) -> DataFrame:
    df = keyed_df.withColumn(
        "transaction_id", F.when(F.col("has_id"), F.col("id_text"))
    )
    return df.select(*_JOIN_KEY, F.struct(*TRANSACTION_COLUMNS).alias(name))


def find_changes(target_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Return `before` and `after` structs for each id whose latest feed record differs from the target row.

    `before` is null for ids that are not yet in `target_df`.
    """
    after_df = _pack_as_struct(
        get_latest_records(_with_join_key(feed), _JOIN_KEY), "after"
    )
    before_df = _pack_as_struct(
        _with_join_key(narrow_to(target_df, feed, "transaction_id")), "before"
    )
    changes = after_df.join(before_df, _JOIN_KEY, "left").filter("NOT before <=> after")
    return changes.select("after.transaction_id", "after", "before")


def get_affected_rows(changes: DataFrame) -> DataFrame:
    """Return the old and new version of each changed row, for determining what the changes affect."""
    return changes.selectExpr("inline(array_compact(array(before, after)))")


def apply_changes(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `target_df` with `changes` upserted."""
    updated_ids = changes.filter("before IS NOT NULL").select("transaction_id")
    candidates, unmatched_df = split_by_bloom_filter(
        target_df, updated_ids, "transaction_id"
    )
    false_positives = null_safe_join(
        candidates, broadcast_if_small(updated_ids), "transaction_id", "left_anti"
    )
    return unmatched_df.unionByName(false_positives).unionByName(
        changes.select("after.*")
    )


def with_change_type(merged_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `change_type`, marking each merged row as inserted, updated or unchanged."""
    change_types = changes.selectExpr(
        "transaction_id", "if(before IS NULL, 'inserted', 'updated') AS change_type"
    )
    candidates, unmatched_df = split_by_bloom_filter(
        merged_df, change_types, "transaction_id"
    )
    joined_df = null_safe_join(
        candidates, broadcast_if_small(change_types), "transaction_id", "left"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        "unchanged", ["change_type"]
    )
