"""Readers and writers for the source tables and prepared tables in a data directory.

Source tables are stored as `<name>.parquet`. The transaction, sample and profile readers use the
prepared tables when available, and otherwise derive the same rows from the source tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schema
from tillwatch.operators import cleaning, profiles, sampling
from tillwatch.operators.joins import narrow_to
from tillwatch.runtime import files
from tillwatch.runtime.scratch import materialize, replace_table, temporary_folder
from tillwatch.sources.updatable import TransactionStore, UpdatableTable

RAW_TRANSACTIONS = "bank_transactions"
SUPPLIED_PROFILES = "supplied_profiles"
SOURCE_SCHEMAS = {
    RAW_TRANSACTIONS: schema.TRANSACTION_SCHEMA,
    SUPPLIED_PROFILES: schema.PROFILE_SCHEMA,
    "transaction_feed": schema.FEED_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "score_requests": schema.SCORE_REQUEST_SCHEMA,
    "legacy_scores": schema.MODEL_OUTPUT_SCHEMA,
    "explorer_requests": schema.EXPLORER_REQUEST_SCHEMA,
}

# Directory names of the prepared tables.
CLEAN_TRANSACTIONS = "clean_transactions"
TRANSACTION_SAMPLE = "transaction_sample"
PROFILES_PARQUET = "customer_profiles"
PROFILES_CSV = "customer_profiles_csv"
CUSTOMER_SEGMENTS = "customer_segments"

_SAMPLE_METADATA_PATH = f"{TRANSACTION_SAMPLE}/_origin.json"


def _read_with_schema(
    spark: SparkSession, path: str, table_schema: StructType | str
) -> DataFrame:
    files.require_exists(spark, path, "Table")
    return spark.read.schema(table_schema).parquet(str(path))


def read_table(
    spark: SparkSession, path: str, table_schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at `path`. Raises FileNotFoundError if it is missing, ValueError if it lacks a column.

    Without this check, Spark would fill missing columns with nulls and accept any table.
    """
    df = _read_with_schema(spark, path, table_schema)
    if missing_columns := set(df.columns) - set(spark.read.parquet(str(path)).columns):
        raise ValueError(f"The table {path} lacks {', '.join(sorted(missing_columns))}")
    return df


def read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in `SOURCE_SCHEMAS`, with nulls for absent columns. Raises FileNotFoundError if it is missing."""
    return _read_with_schema(spark, f"{data_dir}/{name}.parquet", SOURCE_SCHEMAS[name])


def transaction_store(spark: SparkSession, data_dir: str) -> TransactionStore:
    """Return the prepared table of clean transactions."""
    return TransactionStore(spark, f"{data_dir}/{CLEAN_TRANSACTIONS}")


def segment_store(spark: SparkSession, data_dir: str) -> UpdatableTable:
    """Return the table of customer segment assignments, partitioned by movement type."""
    path = f"{data_dir}/{CUSTOMER_SEGMENTS}"
    return UpdatableTable(
        spark, path, schema.SEGMENT_ASSIGNMENT_SCHEMA, "kind", F.col("movement")
    )


def _is_prepared(spark: SparkSession, data_dir: str) -> bool:
    return transaction_store(spark, data_dir).exists()


def read_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = schema.TRANSACTION_COLUMNS,
    few_ids: bool = False,
) -> DataFrame:
    """Read `columns` from the prepared transactions, falling back to `cleaning.deduplicate` on the raw table."""
    if _is_prepared(spark, data_dir):
        return transaction_store(spark, data_dir).read().select(*columns)
    return cleaning.deduplicate(
        read_source_table(spark, data_dir, RAW_TRANSACTIONS), columns, few_ids
    )


def read_transactions_where(
    spark: SparkSession,
    data_dir: str,
    condition: Column,
    columns: Sequence[str] = schema.TRANSACTION_COLUMNS,
) -> DataFrame:
    """Read clean transactions that match a `condition` on `columns`, without deduplicating those that cannot match."""
    if _is_prepared(spark, data_dir):
        return read_clean_transactions(spark, data_dir, columns).filter(condition)
    return cleaning.deduplicate_where(
        read_source_table(spark, data_dir, RAW_TRANSACTIONS), condition, columns
    )


def read_transactions_for_ids(
    spark: SparkSession, data_dir: str, ids_df: DataFrame
) -> DataFrame:
    """Read clean transactions prefiltered for a join with `ids_df`. The result may still include other ids."""
    if _is_prepared(spark, data_dir):
        return narrow_to(
            transaction_store(spark, data_dir).read(), ids_df, "transaction_id"
        )
    return cleaning.deduplicate_for_ids(
        read_source_table(spark, data_dir, RAW_TRANSACTIONS), ids_df
    )


def materialize_transactions(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = schema.TRANSACTION_COLUMNS,
) -> DataFrame:
    """Return `columns` of the clean transactions, materialized for repeated reads."""
    transactions = read_clean_transactions(spark, data_dir, columns)
    return (
        transactions
        if _is_prepared(spark, data_dir)
        else materialize(transactions, "clean")
    )


def ensure_prepared(spark: SparkSession, data_dir: str) -> str:
    """Return `data_dir` if it has prepared transactions, else prepare them in a temporary directory and return that."""
    if _is_prepared(spark, data_dir):
        return data_dir
    raw_df = read_source_table(spark, data_dir, RAW_TRANSACTIONS)
    working_dir = temporary_folder(spark, "prepared")
    transaction_store(spark, working_dir).replace(
        cleaning.deduplicate(raw_df), expected_rows=raw_df.count()
    )
    return working_dir


def count_transactions(spark: SparkSession, data_dir: str) -> int:
    """Count the clean transactions, reading only the id column."""
    return read_clean_transactions(spark, data_dir, ["transaction_id"]).count()


def _draw_sample(spark: SparkSession, data_dir: str, target_rows: int) -> DataFrame:
    total_rows = count_transactions(spark, data_dir)
    # Rebalance to avoid writing one small file per scan task.
    return sampling.stratified_sample(
        read_clean_transactions(spark, data_dir), total_rows, target_rows
    ).hint("rebalance")


def _sample_metadata(
    spark: SparkSession, data_dir: str, target_rows: int
) -> dict[str, str | int]:
    return {
        "revision": transaction_store(spark, data_dir).revision(),
        "target": target_rows,
    }


def write_sample(spark: SparkSession, data_dir: str, target_rows: int) -> None:
    """Replace the stored sample of the prepared transactions with one of about `target` rows."""
    replace_table(
        _draw_sample(spark, data_dir, target_rows), data_dir, TRANSACTION_SAMPLE
    )
    files.write_json(
        spark,
        f"{data_dir}/{_SAMPLE_METADATA_PATH}",
        _sample_metadata(spark, data_dir, target_rows),
    )


def get_or_create_sample(
    spark: SparkSession,
    data_dir: str,
    target_rows: int,
    columns: Sequence[str] = schema.TRANSACTION_COLUMNS,
) -> DataFrame:
    """Return `columns` of a stratified sample of about `target_rows` rows, reusing the stored one if up to date."""
    metadata_path = f"{data_dir}/{_SAMPLE_METADATA_PATH}"
    sample_exists = _is_prepared(spark, data_dir) and files.exists(spark, metadata_path)
    if sample_exists and files.read_json(spark, metadata_path) == _sample_metadata(
        spark, data_dir, target_rows
    ):
        return _read_with_schema(
            spark, f"{data_dir}/{TRANSACTION_SAMPLE}", schema.TRANSACTION_SCHEMA
        ).select(*columns)
    return materialize(
        _draw_sample(spark, data_dir, target_rows).select(*columns), "sample"
    )


def write_profiles(profiles_df: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite the stored profiles, as both Parquet and CSV with a header, and return them."""
    stored_df = replace_table(profiles_df, data_dir, PROFILES_PARQUET)
    stored_df.write.mode("overwrite").csv(f"{data_dir}/{PROFILES_CSV}", header=True)
    return stored_df


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the profiles from Parquet, falling back to CSV. Return None if neither was fully written."""
    reader = spark.read.schema(schema.PROFILE_SCHEMA)
    if files.is_complete(spark, path := f"{data_dir}/{PROFILES_PARQUET}"):
        return reader.parquet(path)
    if files.is_complete(spark, path := f"{data_dir}/{PROFILES_CSV}"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return None


def read_customer_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the six profile measures from a CSV file by column name and materialize them. Empty fields are null.

    Raises FileNotFoundError if the file is missing, ValueError if it lacks a measure column.
    """
    files.require_exists(spark, path, "Customer file")
    raw_df = spark.read.csv(str(path), header=True, escape='"')
    if missing_columns := set(schema.PROFILE_MEASURES) - set(raw_df.columns):
        raise ValueError(
            f"The customer file {path} lacks {', '.join(sorted(missing_columns))}"
        )
    return materialize(
        raw_df.select(
            *(F.col(name).cast("double") for name in schema.PROFILE_MEASURES)
        ),
        "customers",
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materialized profiles from the first available source: prepared, computed, then supplied."""
    if (stored_df := read_profiles(spark, data_dir)) is not None:
        return stored_df
    try:
        transactions = read_clean_transactions(spark, data_dir)
    except FileNotFoundError:
        return read_source_table(spark, data_dir, SUPPLIED_PROFILES)
    return materialize(profiles.customer_profiles(transactions), "profiles")
