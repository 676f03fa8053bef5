"""Tests for Newton's method on ill-conditioned data. The objective's gradient is zero at the optimum."""

import numpy as np
import pytest

from tillwatch.models import passes


def ill_conditioned_features(kind, labels):
    noise = np.random.default_rng(0).standard_cauchy((len(labels), 2))
    return {
        "separable": np.column_stack([10 * labels - 5, noise[:, 0]]),
        "constant_and_repeated": np.column_stack(
            [0 * labels, labels + noise[:, 0], labels + noise[:, 0]]
        ),
        "far_outliers": noise**3 + 40 * labels[:, None],
    }[kind]


def test_pack_blocks_is_lossless_and_compresses_low_cardinality_columns(spark):
    df = spark.range(5000, numPartitions=1).selectExpr(
        *(f"id % {cardinality} / 7 - 3" for cardinality in (1, 2, 24, 256, 257))
    )
    df = df.toDF(*"abcde")
    [batch] = passes.pack_blocks(df).toArrow().to_batches()
    [matrix] = passes._iter_matrices(batch)
    assert np.array_equal(matrix.T, df.collect())
    assert len(batch["block"][0].as_py()) < 5000 * 14
