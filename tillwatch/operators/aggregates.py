"""Volume, value and fraud metrics for clean transactions: overall, by category and over time.

Grouping keys are not normalised. Nulls, empty strings and invalid dates form their own
groups, so every breakdown sums to the same total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import exact, risk

# The measures reported in each category's breakdown.
CATEGORY_MEASURES = {
    "transaction_type": (
        "count",
        "total_amount",
        "avg_amount",
        "fraud_count",
        "fraud_rate",
    ),
    "payment_method": ("count", "total_amount", "fraud_count", "fraud_rate"),
    "location": ("count", "total_amount", "fraud_count", "fraud_rate"),
    "device_type": ("count", "fraud_count", "fraud_rate"),
}
PERIODS = ("month", "transaction_date")
TREND_MEASURES = ("total_transactions", "total_amount", "fraud_count")


def _with_month(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("month", F.substring("transaction_date", 1, 7))


def additive_aggregates() -> list[Column]:
    """Return aggregates that can be rolled up: row count, exact amount sum, non-null amount count and fraud count."""
    return [
        F.count("*").alias("count"),
        exact.total("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        risk.fraud_count(),
    ]


def with_derived_measures(grouped: DataFrame) -> DataFrame:
    """Add rounded `total_amount`, `avg_amount` and `fraud_rate`, derived from the `additive_aggregates` columns."""
    amount_sum = F.col("amount_sum")
    amount_count = F.col("amount_count")
    return grouped.withColumns(
        {
            "total_amount": F.when(amount_count > 0, exact.round_money(amount_sum)),
            "avg_amount": exact.ratio(amount_sum, amount_count),
            "fraud_rate": exact.percentage(F.col("fraud_count"), F.col("count")),
        }
    )


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Return a single row of summary metrics."""
    customer_count = F.count_distinct("customer_id").alias("total_customers")
    return with_derived_measures(
        transactions.agg(*additive_aggregates(), customer_count)
    ).selectExpr(
        "count AS total_transactions",
        "total_amount AS total_transaction_value",
        "total_customers",
        "fraud_count AS fraudulent_transactions",
        "avg_amount AS average_transaction_amount",
        "fraud_rate",
    )


def aggregate_by_category(transactions: DataFrame, category: str) -> DataFrame:
    """Aggregate by a category in `CATEGORY_MEASURES`, ordered by descending count."""
    return (
        with_derived_measures(
            transactions.groupBy(category).agg(*additive_aggregates())
        )
        .select(category, *CATEGORY_MEASURES[category])
        .orderBy(F.desc("count"), category)
    )


def to_time_series(grouped: DataFrame, period: str) -> DataFrame:
    """Format `additive_aggregates` grouped by `period` as a time series in ascending order."""
    return (
        with_derived_measures(grouped)
        .withColumnRenamed("count", "total_transactions")
        .select(period, *TREND_MEASURES)
        .orderBy(period)
    )


def aggregate_by_period(transactions: DataFrame, period: str) -> DataFrame:
    """Aggregate into a time series by one of `PERIODS`. The month is the first seven characters of the date."""
    return to_time_series(
        _with_month(transactions).groupBy(period).agg(*additive_aggregates()), period
    )


def aggregate_by_dimensions(
    transactions: DataFrame,
    dimensions: tuple[str, ...] = (*CATEGORY_MEASURES, *PERIODS),
) -> DataFrame:
    """Aggregate by each dimension in a single pass, returning one row per `dimension` and `group_value`."""
    grouped = (
        _with_month(transactions)
        .withColumn("amount", exact.to_decimal("amount"))
        .unpivot(["amount", "is_fraud"], list(dimensions), "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(*additive_aggregates())
    )
    return with_derived_measures(grouped).select(
        "dimension",
        "group_value",
        "count",
        "total_amount",
        "avg_amount",
        "fraud_count",
        "fraud_rate",
    )


def fraud_ratio(summary: DataFrame) -> DataFrame:
    """Unpivot a `summarize_transactions` row into two labelled counts: legitimate and fraudulent."""
    return summary.selectExpr(
        "total_transactions - fraudulent_transactions AS Legitimate",
        "fraudulent_transactions AS Fraudulent",
    ).unpivot([], ["Legitimate", "Fraudulent"], "label", "count")


def aggregate_by_segment(transactions: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by `cluster_id`, which is null for customers missing from `segments`.

    Transactions are pre-aggregated per customer to avoid join skew from high-volume accounts.
    """
    grouped = (
        transactions.groupBy("customer_id")
        .agg(*additive_aggregates())
        .join(segments.select("customer_id", "cluster_id"), "customer_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("customer_id").alias("customers"),
            *(
                F.sum(name).alias(name)
                for name in ("count", "amount_sum", "amount_count", "fraud_count")
            ),
        )
    )
    return with_derived_measures(grouped).select(
        "cluster_id", "customers", "count", "total_amount", "fraud_count", "fraud_rate"
    )
