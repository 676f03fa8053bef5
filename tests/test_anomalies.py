"""Tests for the isolation forest and the anomaly reports built on it."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import collect_by_key, collect_records
from tillwatch.queries import model_inputs, outliers, overview, quality
from tillwatch.schema import ANOMALY_FEATURES


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def nodes(spark, folder):
    return collect_records(outliers.isolation_forest_fit(spark, folder))


@pytest.fixture(scope="module")
def scored(spark, folder):
    """Return the deduplicated transactions with their anomaly scores, most anomalous first."""
    deduped_by_id = collect_by_key(
        quality.dedupe_transactions(spark, folder), "transaction_id"
    )
    rows = [
        deduped_by_id.pop(row["transaction_id"]) | row
        for row in collect_records(outliers.anomaly_scores(spark, folder))
    ]
    assert not deduped_by_id
    return sorted(
        rows,
        key=lambda row: (
            row["anomaly_score"],
            row["transaction_id"] is None,
            row["transaction_id"],
        ),
    )


def filter_anomalies(scored_rows):
    return [row for row in scored_rows if row["anomaly_label"] == -1]


def test_trees_are_well_formed(nodes, scored):
    trees = brute_force.group_nodes_by_tree(nodes)
    sample_size = min(256, len(scored))
    assert len({tree[0]["threshold"] for tree in trees}) == 100
    for tree in trees:
        splits = [node for node in tree.values() if node["feature"]]
        assert (tree[0]["depth"], tree[0]["row_count"], len(tree)) == (
            0,
            sample_size,
            2 * len(splits) + 1,
        )
        for node in splits:
            left = tree[node["left_id"]]
            right = tree[node["right_id"]]
            assert (
                left["depth"]
                == right["depth"]
                == node["depth"] + 1
                <= math.ceil(math.log2(sample_size))
            )
            assert (
                0
                < left["row_count"]
                == node["row_count"] - right["row_count"]
                < node["row_count"]
            )


def test_raw_scores_match_path_length_formula(spark, folder, nodes, scored):
    trees = brute_force.group_nodes_by_tree(nodes)
    features = collect_by_key(
        model_inputs.scaled_features(spark, folder), "transaction_id"
    )
    for row in scored[::5]:
        leaves = [
            brute_force.decision_path(tree, features[row["transaction_id"]])[-1]
            for tree in trees
        ]
        mean_path_length = np.mean(
            [
                leaf["depth"] + brute_force.average_path_length(leaf["row_count"])
                for leaf in leaves
            ]
        )
        assert row["raw_score"] == pytest.approx(
            -(
                2
                ** (
                    -mean_path_length
                    / brute_force.average_path_length(min(256, len(scored)))
                )
            )
        )


def test_scores_below_contamination_quantile_are_flagged(scored):
    raw_scores = np.array([row["raw_score"] for row in scored])
    assert [row["anomaly_score"] for row in scored] == pytest.approx(
        raw_scores - np.quantile(raw_scores, 0.025), abs=1e-12
    )
    assert filter_anomalies(scored) == scored[: math.ceil((len(scored) - 1) / 40)]


def test_fraud_is_counted_per_anomaly_label(spark, folder, scored):
    for label, row in collect_by_key(
        outliers.anomalies_versus_fraud(spark, folder), "anomaly_label"
    ).items():
        fraud_labels = [
            transaction["is_fraud"]
            for transaction in scored
            if transaction["anomaly_label"] == label
        ]
        assert (row["count"], row["fraud_count"]) == (
            len(fraud_labels),
            fraud_labels.count(1),
        )


def test_ranking_correlates_with_reference_forest(spark, data_dir):
    scores_pdf = outliers.anomaly_scores(spark, data_dir).toPandas()
    scores_pdf = scores_pdf.merge(
        model_inputs.anomaly_features(spark, data_dir).toPandas()
    ).sort_values("transaction_id")
    reference_scores = pd.Series(
        brute_force.isolation_scores(
            scores_pdf[list(ANOMALY_FEATURES)].to_numpy(), seed=1
        ),
        scores_pdf.index,
    )
    assert scores_pdf.raw_score.rank().corr(reference_scores.rank()) > 0.9
    assert (
        reference_scores[scores_pdf.nsmallest(50, "raw_score").index]
        < reference_scores.quantile(0.025)
    ).mean() > 0.9


def test_empty_input_returns_empty_report(spark, empty_dir):
    assert outliers.detect_anomalies_job(spark, empty_dir).first() == (
        0,
        0,
        None,
        None,
        None,
        [],
        [],
    )
