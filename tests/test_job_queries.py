"""Tests for queries that run end-to-end jobs with full-size models."""

import math

import pytest

from tests import brute_force
from tests.helpers import read_input_rows, collect_records
from tillwatch.queries import customers, overview
from tillwatch.schema import PROFILE_MEASURES


@pytest.fixture(scope="module")
def clean(awkward_dir):
    return brute_force.deduplicate_rows(
        read_input_rows(awkward_dir, "bank_transactions")
    )


def test_customer_segmentation_inertia_is_near_optimal(spark, data_dir):
    features = brute_force.feature_matrix(
        collect_records(overview.customer_profiles(spark, data_dir)), PROFILE_MEASURES
    )
    segments = collect_records(customers.segment_customers_job(spark, data_dir))
    cluster_sizes = [segment["count"] for segment in segments]
    centroids = (
        brute_force.feature_matrix(segments, PROFILE_MEASURES) - features.mean(axis=0)
    ) / features.std(axis=0)
    assert sum(cluster_sizes) == len(features)
    # Inertia is the total minus the between-cluster sum of squares; after standardising, the total is features.size.
    inertia = features.size - cluster_sizes @ (centroids**2).sum(axis=1)
    assert inertia <= 1.05 * brute_force.min_inertia(
        brute_force.standardise(features), 4
    )
