"""Tests for clustering, silhouette scores and segment labels against brute-force references."""

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import collect_by_key, read_input_rows, collect_records
from tillwatch.queries import customers, overview
from tillwatch.queries.customers import EXAMPLE_CENTROIDS
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.schema import PROFILE_MEASURES, PROFILE_SCHEMA


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def supplied(folder):
    return read_input_rows(folder, "supplied_profiles")


@pytest.fixture(scope="module")
def scaled(supplied):
    return brute_force.standardise(
        brute_force.feature_matrix(supplied, PROFILE_MEASURES)
    )


def make_profiles(spark, measures):
    rows = (
        dict(zip(PROFILE_MEASURES, values), customer_id=index)
        for index, values in enumerate(measures)
    )
    return create_local_dataframe(spark, rows, PROFILE_SCHEMA)


def test_refined_centroids_match_lloyd_kmeans(spark, folder, scaled):
    centroids, labels = brute_force.lloyd_kmeans(scaled, EXAMPLE_CENTROIDS)
    refined = collect_records(customers.refine_centres(spark, folder))
    inertias = np.bincount(labels, np.square(scaled - centroids[labels]).sum(axis=1), 4)
    assert [row["count"] for row in refined] == list(np.bincount(labels, minlength=4))
    assert [row["inertia"] for row in refined] == pytest.approx(inertias)
    assert brute_force.feature_matrix(refined, PROFILE_MEASURES) == pytest.approx(
        centroids
    )


def test_empty_cluster_keeps_its_centroid(spark, awkward_dir):
    refined = customers.refine_centres(
        spark, awkward_dir, [[0] * 6, [0] * 6, [99] * 6]
    ).collect()
    assert refined[2] == (2, 0, 0, *[99] * 6)


def test_cluster_inertia_is_near_optimal(spark, folder, supplied, scaled):
    assignments = collect_by_key(
        customers.customer_clusters(spark, folder), "customer_id"
    )
    labels = np.array(
        [assignments[row["customer_id"]]["cluster_id"] for row in supplied]
    )
    inertia = sum(row["squared_distance"] for row in assignments.values())
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert inertia == pytest.approx(
        np.square(scaled - centroids[labels]).sum(), rel=1e-4
    )
    assert inertia <= 1.05 * brute_force.min_inertia(scaled, 4)


def test_elbow_curve_metrics_match_its_centroids(spark, folder, scaled):
    curve = collect_records(customers.elbow_curve(spark, folder))
    assert [(row["k"], len(row["centres"])) for row in curve] == [
        (k, k) for k in range(2, 9)
    ]
    assert np.diff([row["inertia"] for row in curve]).max() <= 0
    for row in curve:
        inertia = (
            brute_force.squared_distances(scaled, row["centres"]).min(axis=1).sum()
        )
        assert row["inertia"] == pytest.approx(inertia, abs=0.005)
        assert inertia <= 1.1 * brute_force.min_inertia(scaled, row["k"])
        assert row["silhouette_score"] == pytest.approx(
            brute_force.silhouette_score(scaled, row["centres"]), abs=0.005
        )


def test_silhouette_score_for_given_centroids(spark, folder, scaled):
    expected = pytest.approx(
        brute_force.silhouette_score(scaled, EXAMPLE_CENTROIDS), abs=0.005
    )
    assert tuple(customers.segment_silhouette(spark, folder).first()) == (
        len(scaled),
        4,
        expected,
    )
