"""Cluster robustness tests for the corpus operators: executor loss recovery and skew handling."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, collect_records, settings
from tests.test_executor_loss import simulate_executor_loss
from tillwatch.llm import queries
from tillwatch.llm.support.running_totals import with_exclusive_prefix_sum
from tillwatch.llm.support.skew import prepare_for_skew_join
from tillwatch.llm.support.workspace import Workspace


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_copies,
        queries.language_model_scores,
        queries.packed_pieces,
    ],
)
def test_query_recovers_from_executor_loss_after_each_step(
    spark, small_dir, monkeypatch, query
):
    expected = collect_records(query(spark, small_dir))
    original_store = Workspace.store

    def store_with_executor_loss(workspace, df):
        stored_df = original_store(workspace, df)
        simulate_executor_loss(spark)
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_with_executor_loss)
    assert_same_rows(collect_records(query(spark, small_dir)), expected)


def test_join_with_aggregate_splits_skewed_partition(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.hex("id")).alias("key"), "id"
    )
    skew_conf = {
        "adaptive_skewJoin_skewedPartitionThresholdInBytes": "1k",
        "adaptive_advisoryPartitionSizeInBytes": "1k",
    }
    with settings(
        spark, autoBroadcastJoinThreshold="-1", shuffle_partitions="16", **skew_conf
    ):
        assert "skew=true" in get_physical_plan(
            df.join(prepare_for_skew_join(df.groupBy("key").min("id")), "key")
        )


def test_prefix_sum_carries_across_range_partitions(spark):
    df = spark.range(500).select("id", (F.col("id") < 400).alias("is_hot"))
    with Workspace(spark, "test") as workspace:
        totals = dict(
            with_exclusive_prefix_sum(df, "is_hot", ["id"], "id", workspace)
            .select("id", "before")
            .collect()
        )
    assert totals == {
        row_id: sum(range(0 if row_id < 400 else 400, row_id)) for row_id in range(500)
    }


def test_bucketed_table_aggregates_without_shuffle_and_is_dropped_on_exit(spark):
    with Workspace(spark, "test") as workspace:
        counts_df = (
            workspace.store_bucketed(spark.range(100), "id", 5).groupBy("id").count()
        )
        assert (
            "Exchange" not in get_physical_plan(counts_df) and counts_df.count() == 100
        )
    assert not spark.catalog.listTables(pattern="tillwatch*")
