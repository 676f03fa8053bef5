"""Incrementally update a prepared data directory from the transaction feed."""

from pyspark.sql import DataFrame

from tillwatch.operators import merging, profiles
from tillwatch.runtime.scratch import materialize
from tillwatch.sources import tables


def merge_feed(feed: DataFrame, data_dir: str) -> DataFrame:
    """Upsert each id's latest feed record into the prepared table, and return the table with `change_type`.

    Only month partitions containing a changed row are rewritten. Stored profiles are recomputed
    only for the old and new customers of changed rows. Transactions are committed last and
    atomically, so a rerun after a failure finds the same changes and a rerun after success finds
    none. The table stores no arrival timestamps, so increments must be merged in arrival order.
    """
    spark = feed.sparkSession
    store = tables.transaction_store(spark, data_dir)
    changes = materialize(merging.find_changes(store.read(), feed), "changes")
    affected_df = merging.get_affected_rows(changes)
    if months := store.parts_of(affected_df):
        if (existing_profiles := tables.read_profiles(spark, data_dir)) is not None:
            merged_df = merging.apply_changes(store.read(), changes)
            customer_ids = affected_df.select("customer_id").distinct()
            tables.write_profiles(
                materialize(
                    profiles.refresh(existing_profiles, merged_df, customer_ids),
                    "profiles",
                ),
                data_dir,
            )
        target_df = store.read(months)
        store.replace(
            merging.apply_changes(target_df, changes),
            months,
            expected_rows=target_df.count(),
        )
    return merging.with_change_type(store.read(), changes)
