"""Streaming ingestion of CSV exports and deduplication of the transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tillwatch.functions import exact, risk
from tillwatch.schema import TRANSACTION_SCHEMA
from tillwatch.sources import csv_exports
from tillwatch.streaming.corrections import first_per_id
from tillwatch.streaming.runs import (
    FILES_PER_BATCH,
    RunConfig,
    landing_reader,
    read_output,
)

_INGESTED_SCHEMA = StructType(
    [StructField("file_name", StringType()), *TRANSACTION_SCHEMA.fields]
)


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    run: RunConfig,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the records of each file in `landing_dir`, with the source file name, to `output_dir/rows`.

    Files with an invalid header are listed under `output_dir/checks` instead. Each micro-batch
    overwrites its own directories, so retries are idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = csv_exports.Exports.from_text(batch_df, landing_dir).load(
            f"{output_dir}/checks/batch={batch_id}"
        )
        records.write.mode("overwrite").parquet(f"{output_dir}/rows/batch={batch_id}")

    text_df = landing_reader(spark, landing_dir, files_per_batch).load(format="text")
    return run.each_batch(
        csv_exports.with_file_metadata(text_df), output_dir, process_batch
    )


def read_ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all rows that `ingest_csv` has loaded so far."""
    return read_output(spark, f"{output_dir}/rows", _INGESTED_SCHEMA).drop("batch")


def build_load_report(df: DataFrame) -> DataFrame:
    """Summarize the loaded rows per file, for reconciliation against the sender's control totals."""
    return df.groupBy("file_name").agg(
        F.count("*").alias("rows_loaded"),
        exact.round_money(exact.total("amount")).alias("total_amount"),
        risk.fraud_count(),
        F.count_if(F.isnull("amount")).alias("null_amounts"),
    )


def dedupe_feed(feed: DataFrame, table_dir: str, run: RunConfig) -> StreamingQuery:
    """Append one record per transaction id to `table_dir`, taken from the first micro-batch that contains it.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every id.
    """
    prededuplicated_df = feed.mapInArrow(
        lambda batches: map(first_per_id, batches), feed.schema
    )
    return run.append(prededuplicated_df.dropDuplicates(["transaction_id"]), table_dir)
