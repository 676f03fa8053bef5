"""Summary statistics, aggregates, trends, profiles and distributions of the clean transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.anomalies import CONTAMINATION
from tillwatch.operators import aggregates, distribution, estimates, profiles, sampling
from tillwatch.plans import dashboard, preparation
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.runtime.scratch import new_folder
from tillwatch.sources import tables
from tillwatch.sources.tables import read_clean_transactions

TAILS_AND_MEDIAN = (0.025, 0.5, 0.975)
SAMPLE_ONE_IN = 30


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall transaction volume, value, customer count and fraud rate."""
    return aggregates.summarize_transactions(read_clean_transactions(spark, data_dir))


def fraud_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legitimate and fraudulent transactions."""
    return aggregates.fraud_ratio(summary_stats(spark, data_dir))


def fraud_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud rate by transaction type."""
    return aggregates.aggregate_by_category(
        read_clean_transactions(spark, data_dir), "transaction_type"
    )


def fraud_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud rate by payment method."""
    return aggregates.aggregate_by_category(
        read_clean_transactions(spark, data_dir), "payment_method"
    )


def fraud_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud rate by location."""
    return aggregates.aggregate_by_category(
        read_clean_transactions(spark, data_dir), "location"
    )


def fraud_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and fraud rate by device type."""
    return aggregates.aggregate_by_category(
        read_clean_transactions(spark, data_dir), "device_type"
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud count by month."""
    return aggregates.aggregate_by_period(
        read_clean_transactions(spark, data_dir), "month"
    )


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, value and fraud count by day."""
    return aggregates.aggregate_by_period(
        read_clean_transactions(spark, data_dir), "transaction_date"
    )


def fraud_aggregates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aggregates for all six dimensions as one document and return them in long format."""
    transactions_df = read_clean_transactions(spark, data_dir)
    return preparation.publish_aggregates(transactions_df, new_folder(spark, "reports"))


def fraud_trends_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly and daily time series as one document and read them back."""
    report_dir = new_folder(spark, "reports")
    preparation.publish_time_series(
        read_clean_transactions(spark, data_dir), report_dir
    )
    return dashboard.time_series(spark, report_dir)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one behavioural profile per customer, also writing the result as Parquet and CSV."""
    profiles_df = profiles.customer_profiles(read_clean_transactions(spark, data_dir))
    return tables.write_profiles(profiles_df, new_folder(spark, "profiles"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction amounts with ten equal-width bins."""
    return distribution.histogram(
        tables.materialize_transactions(spark, data_dir, ["amount"]), "amount"
    )


def amount_tail_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 2.5th percentile of transaction amounts."""
    amounts_df = tables.materialize_transactions(spark, data_dir, ["amount"])
    cutoff = distribution.quantile(amounts_df, "amount", CONTAMINATION)
    return create_local_dataframe(
        spark,
        [
            {
                "amount_count": cutoff.count,
                "threshold": cutoff.value,
                "below_count": cutoff.below,
            }
        ],
        "amount_count bigint, threshold double, below_count bigint",
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of transaction amounts in a single pass."""
    return estimates.estimate_amount_quantiles(
        read_clean_transactions(spark, data_dir, ["amount"]), TAILS_AND_MEDIAN
    )


def approx_unique_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct merchants per customer."""
    return estimates.estimate_merchants_per_customer(
        read_clean_transactions(spark, data_dir, ["customer_id", "merchant"])
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and 1-in-30 sample size for each label, including missing and disputed labels."""
    return sampling.class_distribution(
        read_clean_transactions(spark, data_dir), 1 / SAMPLE_ONE_IN
    )


def sample_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume and fraud rate by transaction type from a 1-in-30 sample of labelled rows."""
    transactions_df = read_clean_transactions(spark, data_dir)
    return estimates.estimate_fraud_rates(
        transactions_df, "transaction_type", SAMPLE_ONE_IN
    )
