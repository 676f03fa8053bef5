"""Incrementally update daily trends and customer profiles from a feed with late records and corrections.

Only the last record to arrive for each transaction id is counted. Each micro-batch's signed deltas are
merged into exact running totals, reading and rewriting only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import exact, risk
from tillwatch.operators import aggregates, profiles
from tillwatch.schema import PROFILE_SCHEMA
from tillwatch.sources import updatable
from tillwatch.sources.updatable import UpdatableTable
from tillwatch.streaming.corrections import to_signed_changelog
from tillwatch.streaming.runs import RunConfig

CUSTOMER_BUCKETS = 64

_TOTALS = f"count bigint, amount_sum {exact.TOTAL_TYPE}, amount_count bigint, fraud_count bigint"
_DAILY_SCHEMA = f"transaction_date string, {_TOTALS}"
_MERCHANT_SCHEMA = f"customer_id bigint, merchant string, {_TOTALS}, balance_sum {exact.TOTAL_TYPE}, balance_count bigint"


def _compute_deltas(
    feed: DataFrame, keys: list[str], **money_columns: str
) -> DataFrame:
    """Compute each record's signed deltas to the totals by `keys`. `money_columns` maps output prefixes to columns."""
    sign = F.col("sign")
    delta_exprs = {"count": sign, "fraud_count": F.when(risk.is_fraud(), sign)}
    for prefix, column in money_columns.items():
        delta_exprs[f"{prefix}_sum"] = exact.to_decimal(column) * sign
        delta_exprs[f"{prefix}_count"] = F.when(F.col(column).isNotNull(), sign)
    return (
        to_signed_changelog(feed, [*keys, *money_columns.values(), "is_fraud"])
        .withColumns(delta_exprs)
        .select(*keys, *delta_exprs)
    )


def _added(current_totals: DataFrame, deltas: DataFrame, keys: list[str]) -> DataFrame:
    measure_fields = [
        field for field in current_totals.schema if field.name not in keys
    ]
    return (
        current_totals.unionByName(deltas)
        .groupBy(*keys)
        .agg(
            *(
                F.coalesce(F.sum(field.name), F.lit(0))
                .cast(field.dataType)
                .alias(field.name)
                for field in measure_fields
            )
        )
        .filter("count > 0")
    )


def _write_batch_idempotently(
    table: UpdatableTable, df: DataFrame, partitions: set[str], batch_id: int
) -> None:
    """Overwrite `partitions` of `table` with `df`, unless this batch was already committed before a restart."""
    last_batch_id = table.revision() if table.exists() else -1
    if batch_id == last_batch_id + 1:
        table.replace(df, partitions, batch_id)
    elif batch_id != last_batch_id:
        raise RuntimeError(
            f"The totals in {table.path} end with batch {last_batch_id}, so {batch_id} cannot follow"
        )


def _daily_table(spark: SparkSession, output_dir: str) -> UpdatableTable:
    return UpdatableTable(
        spark,
        f"{output_dir}/totals",
        _DAILY_SCHEMA,
        "month",
        updatable.month_partition(),
    )


def _customer_table(
    spark: SparkSession, output_dir: str, name: str, schema: str
) -> UpdatableTable:
    return updatable.bucketed_table(
        spark, f"{output_dir}/{name}", schema, "customer_id", CUSTOMER_BUCKETS
    )


def _foreach_materialized_batch(
    deltas: DataFrame,
    output_dir: str,
    run: RunConfig,
    batch_fn: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Materialize each micro-batch before calling `batch_fn`, so repeated reads do not rerun the stateful operator."""
    path = f"{output_dir}/last_batch"

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(path)
        # Avoid the micro-batch's session: it has AQE disabled, so every task would write a file for every partition.
        batch_fn(
            deltas.sparkSession.read.schema(batch_df.schema).parquet(path), batch_id
        )

    return run.each_batch(deltas, output_dir, materialize_and_process)


def track_daily_trends(
    feed: DataFrame, output_dir: str, run: RunConfig
) -> StreamingQuery:
    """Incrementally update the totals per transaction date in `output_dir`."""
    keys = ["transaction_date"]

    def process_batch(deltas: DataFrame, batch_id: int) -> None:
        table = _daily_table(deltas.sparkSession, output_dir)
        months = table.parts_of(deltas)
        _write_batch_idempotently(
            table, _added(table.read(months), deltas, keys), months, batch_id
        )

    return _foreach_materialized_batch(
        _compute_deltas(feed, keys, amount="amount"), output_dir, run, process_batch
    )


def daily_trends(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the daily time series from the totals last committed by `track_daily_trends`."""
    return aggregates.to_time_series(
        _daily_table(spark, output_dir).read(), "transaction_date"
    )


def track_customer_profiles(
    feed: DataFrame, output_dir: str, run: RunConfig
) -> StreamingQuery:
    """Incrementally update the profiles in `output_dir` from running totals per customer and merchant."""
    keys = ["customer_id", "merchant"]

    def process_batch(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        totals_table = _customer_table(spark, output_dir, "totals", _MERCHANT_SCHEMA)
        buckets = totals_table.parts_of(deltas)
        _write_batch_idempotently(
            totals_table,
            _added(totals_table.read(buckets), deltas, keys),
            buckets,
            batch_id,
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in deltas.columns if name not in keys
        )
        customer_totals = (
            totals_table.read(buckets)
            .groupBy("customer_id")
            .agg(*sum_exprs, F.count("merchant").alias("unique_merchants"))
        )
        profiles_table = _customer_table(
            spark, output_dir, "profiles", PROFILE_SCHEMA.toDDL()
        )
        _write_batch_idempotently(
            profiles_table, profiles.as_profiles(customer_totals), buckets, batch_id
        )

    return _foreach_materialized_batch(
        _compute_deltas(feed, keys, amount="amount", balance="balance_before"),
        output_dir,
        run,
        process_batch,
    )


def customer_profiles(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the profiles last committed by `track_customer_profiles`."""
    return _customer_table(spark, output_dir, "profiles", PROFILE_SCHEMA.toDDL()).read()
