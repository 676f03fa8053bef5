"""Tests for incremental upserts of the transaction feed into the prepared table."""

import pytest

from tests.helpers import feed, get_physical_plan, settings, make_transactions
from tillwatch.operators import merging
from tillwatch.plans import increments


def make_transaction(transaction_id, customer_id, month):
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "transaction_date": f"2025-{month:02}-01",
    }


def test_merge_requires_prepared_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Prepared transactions"):
        increments.merge_feed(feed(spark), tmp_path)


def test_find_changes_shuffles_feed_once_and_distinguishes_null_from_empty_id(
    spark, monkeypatch
):
    monkeypatch.setattr(merging, "narrow_to", lambda df, *_: df)
    target_df = make_transactions(
        spark,
        make_transaction(None, 1, 1),
        make_transaction("", 2, 1),
        make_transaction("same", 3, 1),
    )
    feed_records = [
        make_transaction(*record, 1)
        for record in [(None, 9), (None, 4), ("", 5), ("same", 3), ("new", 6)]
    ]
    feed_df = feed(
        spark,
        *(
            record | {"delivery_id": delivery_id}
            for delivery_id, record in enumerate(feed_records)
        ),
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        changes_df = merging.find_changes(target_df, feed_df)
        assert get_physical_plan(changes_df).count("Exchange") == 2
    customer_changes = changes_df.select(
        "transaction_id", "before.customer_id", "after.customer_id"
    ).collect()
    assert sorted(customer_changes, key=lambda change: change[2]) == [
        (None, 1, 4),
        ("", 2, 5),
        ("new", None, 6),
    ]
