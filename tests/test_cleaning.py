"""Tests that deduplication keeps the same row per transaction ID for any data layout or column selection."""

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_column,
    read_input_rows,
    feed,
    get_physical_plan,
    collect_records,
    shuffle_rows,
    make_transactions,
)
from tillwatch.operators import cleaning
from tillwatch.schema import TRANSACTION_COLUMNS


@pytest.fixture(scope="module")
def raw_rows(awkward_dir):
    return read_input_rows(awkward_dir, "bank_transactions")


def test_dedup_is_idempotent_and_invariant_to_layout_and_extra_duplicates(
    spark, raw_rows
):
    deduped_df = cleaning.deduplicate(
        shuffle_rows(make_transactions(spark, *raw_rows, *raw_rows[::3]))
    )
    for result_df in (deduped_df, cleaning.deduplicate(deduped_df)):
        assert_same_rows(
            collect_records(result_df), brute_force.deduplicate_rows(raw_rows)
        )


@pytest.mark.parametrize("name", TRANSACTION_COLUMNS[::2])
def test_single_column_projection_keeps_same_rows(spark, raw_rows, name):
    expected = [{name: row[name]} for row in brute_force.deduplicate_rows(raw_rows)]
    assert_same_rows(
        collect_records(
            cleaning.deduplicate(make_transactions(spark, *raw_rows), [name])
        ),
        expected,
    )


def test_filter_does_not_match_dropped_duplicates(spark):
    raw_df = make_transactions(
        spark,
        {"transaction_id": "a", "customer_id": 1},
        {"transaction_id": "a", "customer_id": 2},
        {"transaction_id": None, "customer_id": 2},
        {"transaction_id": None, "customer_id": None},
    )
    assert collect_column(
        cleaning.deduplicate_where(raw_df, F.col("customer_id") == 2), "transaction_id"
    ) == [None]


def test_keeps_latest_record_and_breaks_ties_by_highest_delivery_id(spark):
    feed_df = feed(
        spark,
        *(
            {"delivery_id": n, "received_at": ts}
            for n, ts in [(1, 20), (2, 20), (3, 10)]
        )
    )
    assert collect_column(cleaning.get_latest_records(feed_df), "delivery_id") == [2]


def test_finds_duplicates_in_bounded_partitions_without_hash_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(cleaning, "_MAX_IDS_PER_TASK", 2000)
    ids_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id < 3000, NULL, id % 5950) AS key"
    )
    duplicates_df = cleaning._find_duplicate_hashes(
        ids_df.select(F.xxhash64("key").alias("hash"))
    )
    expected_df = (
        ids_df.groupBy("key")
        .count()
        .filter("count > 1")
        .select(F.xxhash64("key").alias("hash"))
    )
    assert_same_rows(collect_records(duplicates_df), collect_records(expected_df))
    assert (duplicates_df.count(), duplicates_df.rdd.getNumPartitions()) == (51, 5)
    assert "Aggregate" not in get_physical_plan(duplicates_df)


@pytest.mark.parametrize("columns", [TRANSACTION_COLUMNS, ["transaction_id"]])
def test_large_table_dedup_matches_brute_force(spark, raw_rows, monkeypatch, columns):
    monkeypatch.setattr(cleaning, "_MAX_IDS_PER_TASK", len(raw_rows) // 3)
    expected = [
        {name: row[name] for name in columns}
        for row in brute_force.deduplicate_rows(raw_rows)
    ]
    assert_same_rows(
        collect_records(
            cleaning.deduplicate(make_transactions(spark, *raw_rows), columns)
        ),
        expected,
    )
