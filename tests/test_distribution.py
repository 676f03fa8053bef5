"""Tests for exact ranks, quantiles and histograms against sort-based references."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_column
from tillwatch.operators import distribution
from tillwatch.operators.distribution import ValueRange
from tillwatch.runtime.frames import create_local_dataframe

RNG = np.random.default_rng(3)
SAMPLES = {
    "long_tail": RNG.lognormal(0, 6, 2001).tolist(),
    "a_third_tied": [*RNG.normal(size=800).tolist(), *[-1.9] * 400],
    "neighbouring_doubles": [1 + step * 2**-52 for step in range(90)],
    "constant": [2.5] * 50,
    "single": [-7.0],
}


def table(spark, values, data_type="double"):
    return create_local_dataframe(
        spark, ({"value": value} for value in [None, *values]), f"value {data_type}"
    )


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        *((values, "double") for values in SAMPLES.values()),
        ([0, *range(2**63 - 99, 2**63)], "bigint"),
    ],
    ids=[*SAMPLES, "integers_closer_than_doubles"],
)
def test_multi_pass_rank_selection_matches_sorted_values(spark, values, data_type):
    df = table(spark, values, data_type)
    sorted_values = sorted(values)
    ranks = [len(values) - 1, 0, len(values) // 3, len(values) // 3]
    actual = distribution.values_at_ranks(
        df, F.col("value"), ValueRange.of(df, F.col("value")), ranks, buckets=64
    )
    expected = [sorted_values[rank] for rank in ranks]
    assert actual == [
        ValueRange(sorted_values.index(value), sorted_values.count(value), value, value)
        for value in expected
    ]


@pytest.mark.parametrize("name", SAMPLES)
def test_quantile_interpolates_linearly(spark, name):
    values = np.array(SAMPLES[name])
    cutoff = distribution.quantile(
        table(spark, SAMPLES[name]), "value", Fraction(1, 40)
    )
    assert cutoff.value == pytest.approx(np.quantile(values, 0.025), rel=1e-14)
    assert (cutoff.count, cutoff.below) == (len(values), (values < cutoff.value).sum())


@pytest.mark.parametrize("value", [np.inf, np.nan])
def test_quantile_rejects_non_finite_values(spark, value):
    with pytest.raises(ValueError, match="equal parts"):
        distribution.quantile(table(spark, [1.0, 2.0, value]), "value", Fraction(1, 2))


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    bins_df = distribution.histogram(table(spark, [0.1, 0.3, 0.7, 1.1]), "value")
    assert collect_column(bins_df, "count") == [1, 0, 1, 0, 0, 0, 1, 0, 0, 1]


def test_histogram_pads_constant_range_by_half_a_unit(spark):
    bins_df = distribution.histogram(table(spark, [0.0, 0.0]), "value")
    assert collect_column(bins_df.filter("count = 2"), "label") == ["0 to 0.1"]
    assert bins_df.first().label == "-0.5 to -0.4"
