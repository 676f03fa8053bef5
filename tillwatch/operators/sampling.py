"""Deterministic sampling and train/test splitting.

Each row's random value depends only on its key and the seed, so the same rows are selected
across reruns, task retries and different partitionings.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import draws, risk
from tillwatch.operators.distribution import ValueRange, values_at_ranks

SAMPLE_TARGET = 500_000
TEST_SHARE = Fraction(1, 5)


def class_counts(transactions: DataFrame) -> DataFrame:
    """Count the rows for each label (0 or 1) present in the data."""
    return transactions.filter(risk.is_labelled()).groupBy("is_fraud").count()


def class_weights(transactions: DataFrame) -> DataFrame:
    """Return `class_counts` with balanced class weights, which give both labels the same total weight."""
    return (
        class_counts(transactions)
        .agg(
            F.collect_list(F.struct("is_fraud", "count")).alias("labels"),
            F.sum("count").alias("n"),
        )
        .select("n", F.size("labels").alias("label_count"), F.inline("labels"))
        .selectExpr("is_fraud", "count", "n / (count * label_count) AS weight")
    )


def _is_sampled(fraction: float | Column, seed: int) -> Column:
    return (
        draws.uniform("sample", "transaction_id", seed=seed) < fraction
    ) & risk.is_labelled()


def labelled_sample(
    transactions: DataFrame, fraction: float, seed: int = draws.SEED
) -> DataFrame:
    """Sample each labelled row with probability `fraction`, preserving the expected class balance.

    The random value depends only on the id, so Spark pushes its filter below the deduplication shuffle.
    """
    return transactions.filter(_is_sampled(fraction, seed))


def stratified_sample(
    transactions: DataFrame,
    total_rows: int,
    target_size: int = SAMPLE_TARGET,
    seed: int = draws.SEED,
) -> DataFrame:
    """Return a `labelled_sample` of about `target_size` rows from a table of `total_rows` rows."""
    return labelled_sample(
        transactions, target_size / max(total_rows, target_size), seed
    )


def stratified_samples(
    transactions: DataFrame,
    total_rows: int,
    target_sizes: Sequence[int],
    seed: int = draws.SEED,
) -> DataFrame:
    """Return a `stratified_sample` per `target` size in one pass. Larger samples contain the smaller ones."""
    largest_sample = stratified_sample(
        transactions, total_rows, max(target_sizes), seed
    )
    exploded_df = largest_sample.withColumn(
        "target", F.explode(F.lit(list(target_sizes)))
    )
    return exploded_df.filter(_is_sampled(F.col("target") / max(total_rows, 1), seed))


def class_distribution(
    transactions: DataFrame, fraction: float, seed: int = draws.SEED
) -> DataFrame:
    """Count total and `labelled_sample` rows per label, including null and invalid labels."""
    sample_count = F.count_if(_is_sampled(fraction, seed))
    return transactions.groupBy("is_fraud").agg(
        F.count("*").alias("count"), sample_count.alias("sample_count")
    )


def _lowest_n_conditions(
    df: DataFrame, row_hash: Column, hash_range: ValueRange, sizes: Sequence[int]
) -> list[Column]:
    """For each n in `sizes`, return a condition that selects the n rows with the lowest `row_hash`."""
    cutoff_ranks = [size for size in sizes if 0 < size < hash_range.count]
    thresholds = dict(
        zip(cutoff_ranks, values_at_ranks(df, row_hash, hash_range, cutoff_ranks))
    )
    return [
        row_hash < thresholds[size].least if size in cutoff_ranks else F.lit(size > 0)
        for size in sizes
    ]


def nested_samples(
    df: DataFrame, key: str, large_size: int, small_size: int, seed: int = draws.SEED
) -> DataFrame:
    """Sample exactly `large_size` rows of a materialized `df`, flagging exactly `small_size` as `in_small_sample`.

    Both samples are uniform and without replacement. If the table is too small, all rows are selected.
    """
    row_hash = draws.uniform_hash("nested", key, seed=seed)
    in_large, in_small = _lowest_n_conditions(
        df,
        row_hash,
        ValueRange(0, df.count(), 0, draws.HASH_RANGE),
        [large_size, small_size],
    )
    return df.filter(in_large).withColumn("in_small_sample", in_small)


def _allocate_test_counts(
    counts: dict[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate test rows across labels using the largest remainder method."""
    test_counts = {
        label: math.floor(test_fraction * count) for label, count in counts.items()
    }
    remaining = math.ceil(test_fraction * sum(counts.values())) - sum(
        test_counts.values()
    )
    for label in sorted(
        counts, key=lambda label: (-(test_fraction * counts[label] % 1), label)
    )[:remaining]:
        test_counts[label] += 1
    return test_counts


def with_split(
    transactions: DataFrame,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = draws.SEED,
) -> DataFrame:
    """Return the labelled rows of a materialized table with a stratified train/test `split` column.

    The test set holds exactly `test_fraction` of the rows, rounded up, and each label is within one
    row of that fraction. Ranking each label's rows would need a single-task sort, so this finds a
    hash threshold per label and compares each row against it without a shuffle.
    """
    labelled_df = transactions.filter(risk.is_labelled())
    counts = {0: 0, 1: 0} | dict(class_counts(labelled_df).collect())
    test_counts = _allocate_test_counts(counts, test_fraction)
    # Offset the fraud hashes above all others so that one search finds both thresholds.
    row_hash = draws.uniform_hash("split", "transaction_id", seed=seed) + F.when(
        risk.is_fraud(), draws.HASH_RANGE
    ).otherwise(0)
    hash_range = ValueRange(0, counts[0] + counts[1], 0, 2 * draws.HASH_RANGE - 1)
    is_legitimate_test, is_fraud_test = _lowest_n_conditions(
        labelled_df, row_hash, hash_range, [test_counts[0], counts[0] + test_counts[1]]
    )
    is_test = F.when(risk.is_fraud(), is_fraud_test).otherwise(is_legitimate_test)
    return labelled_df.withColumn("split", F.when(is_test, "test").otherwise("train"))
