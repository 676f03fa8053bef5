"""Queries for transaction ingestion, data quality audits, cleaning and storage."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import audits, cleaning, estimates, profiles
from tillwatch.plans import increments, preparation
from tillwatch.runtime.scratch import new_folder
from tillwatch.sources import tables
from tillwatch.sources.csv_exports import Exports


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_source_table(spark, data_dir, tables.RAW_TRANSACTIONS)


def _read_archived_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports.from_lines(tables.read_source_table(spark, data_dir, "export_lines"))


def load_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV exports, skipping and reporting files with an invalid header."""
    return (
        _read_archived_exports(spark, data_dir)
        .load(new_folder(spark, "loading"))
        .drop("file_name")
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and error counts per archived export, and quarantine malformed lines."""
    return _read_archived_exports(spark, data_dir).validate(
        new_folder(spark, "quarantine")
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate the raw export by transaction ID."""
    return cleaning.deduplicate(_read_raw_transactions(spark, data_dir))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and invalid values in each column of the raw export."""
    return audits.audit_missing_values(_read_raw_transactions(spark, data_dir))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs in the raw export and whether their records conflict."""
    return audits.audit_duplicate_ids(_read_raw_transactions(spark, data_dir))


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of transactions and customers in the raw export."""
    return estimates.estimate_export_size(_read_raw_transactions(spark, data_dir))


def export_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean rows twice to the same target, then reconcile the output with the input."""
    raw_df = _read_raw_transactions(spark, data_dir)
    target_dir = new_folder(spark, "export")
    preparation.export_clean(raw_df, target_dir)
    return preparation.reconcile(raw_df, preparation.export_clean(raw_df, target_dir))


def upsert_feed_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean rows, upsert the feed, and return each row with its change type."""
    feed_df = tables.read_source_table(spark, data_dir, "transaction_feed")
    target_dir = new_folder(spark, "store")
    preparation.export_clean(_read_raw_transactions(spark, data_dir), target_dir)
    return increments.merge_feed(feed_df, target_dir)


def refresh_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean rows and customer profiles, upsert the feed, and return the updated profiles."""
    feed_df = tables.read_source_table(spark, data_dir, "transaction_feed")
    target_dir = new_folder(spark, "store")
    stored_df = preparation.export_clean(
        _read_raw_transactions(spark, data_dir), target_dir
    )
    tables.write_profiles(profiles.customer_profiles(stored_df), target_dir)
    increments.merge_feed(feed_df, target_dir)
    return tables.read_profiles(spark, target_dir)
