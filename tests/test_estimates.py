"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    collect_by_key,
    collect_column,
    read_input_rows,
    collect_records,
    shuffle_rows,
)
from tillwatch.operators import estimates
from tillwatch.queries import overview, quality


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(folder):
    return brute_force.deduplicate_rows(read_input_rows(folder, "bank_transactions"))


def test_approx_summary_stats_are_within_tolerance(spark, folder):
    raw_rows = read_input_rows(folder, "bank_transactions")
    transaction_ids, customer_ids = (
        {row[name] for row in raw_rows} - {None}
        for name in ("transaction_id", "customer_id")
    )
    estimate = quality.approx_summary_stats(spark, folder).first()
    assert estimate.raw_rows == len(raw_rows)
    assert estimate[1:] == pytest.approx(
        (len(transaction_ids), len(customer_ids)), rel=0.03
    )


def test_high_cardinality_sketches_are_invariant_to_duplicates_and_layout(spark):
    df = spark.range(200_000).selectExpr(
        "hex(id) AS transaction_id", "id % 3 AS customer_id", "hex(id) AS merchant"
    )
    duplicated_df = shuffle_rows(df.union(df))
    estimate = estimates.estimate_export_size(df).first()
    assert estimate.approx_transactions == pytest.approx(200_000, rel=0.03)
    assert estimates.estimate_export_size(duplicated_df).first()[1:] == estimate[1:]
    counts, counts_with_duplicates = (
        sorted(
            collect_column(
                estimates.estimate_merchants_per_customer(input_df), "approx_merchants"
            )
        )
        for input_df in (df, duplicated_df)
    )
    assert counts == counts_with_duplicates == pytest.approx([200_000 / 3] * 3, rel=0.1)


def test_approx_merchants_per_customer_are_within_tolerance(spark, folder):
    exact = collect_by_key(overview.customer_profiles(spark, folder), "customer_id")
    estimated = collect_by_key(
        overview.approx_unique_merchants(spark, folder), "customer_id"
    )
    assert estimated.keys() == exact.keys()
    for customer_id, profile in exact.items():
        assert (
            estimated[customer_id]["transaction_count"] == profile["transaction_count"]
        )
        assert estimated[customer_id]["approx_merchants"] == pytest.approx(
            profile["unique_merchants"], rel=0.1
        )


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, folder, clean):
    amounts = np.array([row["amount"] for row in clean if row["amount"] is not None])
    rows = collect_records(overview.approx_amount_quantiles(spark, folder))
    assert [(row["quantile"], row["amount_count"]) for row in rows] == [
        (q, len(amounts)) for q in (0.025, 0.5, 0.975)
    ]
    for row in rows:
        rank = row["quantile"] * len(amounts)
        tolerance = len(amounts) / 1000 + 1
        assert (row["approx_amount"] is None) == (len(amounts) == 0)
        assert (amounts < row["approx_amount"]).sum() <= rank + tolerance
        assert (amounts <= row["approx_amount"]).sum() >= rank - tolerance


def test_class_distribution_reports_total_and_sample_counts(spark, folder, clean):
    rows_by_label = collect_by_key(
        overview.class_distribution(spark, folder), "is_fraud"
    )
    rates_pdf = overview.sample_fraud_rates(spark, folder).toPandas()
    sample_counts = Counter(
        {
            0: (rates_pdf.sample_rows - rates_pdf.sample_frauds).sum(),
            1: rates_pdf.sample_frauds.sum(),
        }
    )
    assert {label: row["count"] for label, row in rows_by_label.items()} == Counter(
        row["is_fraud"] for row in clean
    )
    assert (
        Counter({label: row["sample_count"] for label, row in rows_by_label.items()})
        == sample_counts
    )


def test_sampled_fraud_rates(spark, folder, clean):
    counts_by_type = Counter(
        row["transaction_type"] for row in clean if row["is_fraud"] in (0, 1)
    )
    sample_stats = collect_by_key(
        overview.sample_fraud_rates(spark, folder), "transaction_type"
    )
    for transaction_type, count in counts_by_type.items():
        sample_size = (
            sample_stats[transaction_type]["sample_rows"]
            if transaction_type in sample_stats
            else 0
        )
        assert abs(sample_size - count / 30) <= 5 + 4 * math.sqrt(count / 30)
    for row in sample_stats.values():
        assert row["estimated_count"] == 30 * row["sample_rows"]
        assert row["estimated_fraud_rate"] == pytest.approx(
            100 * row["sample_frauds"] / row["sample_rows"], abs=0.005
        )
