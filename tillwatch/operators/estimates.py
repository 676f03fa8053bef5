"""Approximate metrics from sketches and samples, for tables where exact aggregation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import exact, risk
from tillwatch.operators import sampling

_SKETCH_LOG_ENTRIES = 15
_SKETCH_MERGE_GROUPS = 256
_MERCHANT_LOG_ENTRIES = 11
_QUANTILE_ACCURACY = 10_000


def _theta_sketch(name: str, log_entries: int = _SKETCH_LOG_ENTRIES) -> Column:
    # Hash first, because the sketch ignores empty strings.
    hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
    return F.theta_sketch_agg(hashed, log_entries)


def _estimate_distinct_count(name: str) -> Column:
    merged = F.theta_union_agg(name, _SKETCH_LOG_ENTRIES)
    return F.theta_sketch_estimate(merged)


def estimate_export_size(raw: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct transactions and customers (about 0.6% error) in one scan.

    Theta sketches keep the smallest hashes, so estimates are unaffected by duplicates, row order and
    partitioning. Sketches are merged in two stages so that no task receives one from every file.
    """
    with_merge_group = raw.withColumn(
        "merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    )
    return (
        with_merge_group.groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            *(
                _theta_sketch(name).alias(name)
                for name in ("transaction_id", "customer_id")
            ),
        )
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("raw_rows"),
            _estimate_distinct_count("transaction_id").alias("approx_transactions"),
            _estimate_distinct_count("customer_id").alias("approx_customers"),
        )
    )


def estimate_merchants_per_customer(transactions: DataFrame) -> DataFrame:
    """Return each customer's exact transaction count and approximate distinct merchant count.

    The theta sketch is small and exact for the many customers with few merchants. For the rest,
    its size is capped and the error is about 2%.
    """
    return transactions.groupBy("customer_id").agg(
        F.count("*").alias("transaction_count"),
        F.theta_sketch_estimate(_theta_sketch("merchant", _MERCHANT_LOG_ENTRIES)).alias(
            "approx_merchants"
        ),
    )


def estimate_amount_quantiles(
    transactions: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Estimate the given quantiles of `amount`, with a relative rank error of at most 1/10,000."""
    levels = F.lit(list(quantiles))
    return (
        transactions.agg(
            F.count("amount").alias("amount_count"),
            F.percentile_approx("amount", levels, _QUANTILE_ACCURACY).alias("amounts"),
        )
        .select("*", F.posexplode(levels).alias("index", "quantile"))
        .select(
            "quantile", "amount_count", F.get("amounts", "index").alias("approx_amount")
        )
    )


def estimate_fraud_rates(
    transactions: DataFrame, category: str, downsample_factor: int
) -> DataFrame:
    """Estimate volume and fraud rate per `category` from a `1 / downsample_factor` sample of labelled rows."""
    row_count = F.count("*")
    fraud_count = F.count_if(risk.is_fraud())
    return (
        sampling.labelled_sample(transactions, 1 / downsample_factor)
        .groupBy(category)
        .agg(
            row_count.alias("sample_rows"),
            fraud_count.alias("sample_frauds"),
            (row_count * downsample_factor).alias("estimated_count"),
            exact.percentage(fraud_count, row_count).alias("estimated_fraud_rate"),
        )
    )
