"""Skew handling for joins between rows and their own per-group aggregates."""

from pyspark.sql import DataFrame


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join so that Spark can split a hot key's rows across tasks.

    Spark only optimises a skew join when both sides come directly from a shuffle. By default, the
    final aggregation would run in the join's stage; `coalesce` discards that output partitioning.
    """
    return aggregated_df.coalesce(
        int(aggregated_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
