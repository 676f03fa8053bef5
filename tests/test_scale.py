"""Scalability tests for large and skewed tables, based on physical plans and shuffle metrics."""

import re

import pytest

from tests.helpers import get_physical_plan, settings, make_transactions
from tillwatch.operators import cleaning, merging
from tillwatch.queries import exploring, model_inputs, overview, quality
from tillwatch.sources import tables, updatable


def max_shuffle_rows(df):
    """Execute `df` and return the number of rows written by its largest shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from iter_shuffle_counts(child)

    df.collect()
    return max(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def columns_read(df):
    return set(
        re.findall(
            r"(\w+)#",
            re.search(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))[1],
        )
    )


def numbered_transactions(spark, num_rows, id_expr="id"):
    df = spark.range(num_rows, numPartitions=3).selectExpr(
        f"string({id_expr}) transaction_id", "id customer_id"
    )
    return make_transactions(spark).unionByName(df, allowMissingColumns=True)


def test_merge_without_broadcast_shuffles_only_candidate_rows(spark, monkeypatch):
    monkeypatch.setattr(merging, "broadcast_if_small", lambda df: df)
    target_df = numbered_transactions(spark, 9000)
    changes_df = numbered_transactions(spark, 90).selectExpr(
        "transaction_id", "struct(*) before", "struct(*) after"
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        for merged_df in (
            merging.apply_changes(target_df, changes_df),
            merging.with_change_type(target_df, changes_df),
        ):
            assert max_shuffle_rows(merged_df) < 200
            assert (
                merged_df.count()
                == merged_df.select("transaction_id").distinct().count()
                == 9000
            )


def test_large_table_is_written_without_repartitioning(spark, tmp_path):
    store = tables.transaction_store(spark, tmp_path)
    df = numbered_transactions(spark, 90)
    for expected_rows, expected_files in [
        (90, 1),
        (updatable.MAX_GATHERED_ROWS + 1, 3),
    ]:
        store.replace(df, expected_rows=expected_rows)
        assert (store.read().count(), len(store.read().inputFiles())) == (
            90,
            expected_files,
        )


def test_deduplicate_shuffles_only_candidate_duplicates(spark):
    deduplicated_df = cleaning.deduplicate(
        numbered_transactions(spark, 9000, "id % 8950")
    )
    assert max_shuffle_rows(deduplicated_df) < 200
    assert sorted(row.customer_id for row in deduplicated_df.collect()) == list(
        range(8950)
    )


@pytest.mark.parametrize(
    "query",
    [
        overview.sample_fraud_rates,
        exploring.explore_by_category,
        exploring.explore_page,
    ],
)
def test_selective_queries_filter_before_cleaning(spark, data_dir, query):
    assert (
        max_shuffle_rows(query(spark, data_dir))
        < tables.count_transactions(spark, data_dir) / 10
    )


def test_cleaning_shuffles_once_and_prunes_unused_columns(spark, small_dir):
    assert (
        get_physical_plan(quality.dedupe_transactions(spark, small_dir)).count(
            "Exchange"
        )
        == 1
    )
    assert "merchant" not in columns_read(
        model_inputs.transaction_features(spark, small_dir)
    )


def test_csv_lines_are_split_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(quality.load_transactions_csv(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_next_page_shuffles_only_one_page_of_rows(spark, data_dir):
    assert max_shuffle_rows(exploring.explore_next_page(spark, data_dir)) == 25


def test_text_search_rescans_raw_table_once_after_finding_candidates(spark, small_dir):
    with settings(spark, maxMetadataStringLength="1000"):
        scans = re.findall(
            "FileScan.*bank_transactions",
            get_physical_plan(exploring.explore_search(spark, small_dir)),
        )
    assert len(scans) == 1 and "device_type" not in scans[0]
