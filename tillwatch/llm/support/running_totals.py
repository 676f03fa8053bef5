"""Per-group running totals that scale even when one group holds most of the rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.support.workspace import Workspace


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_column: str,
    order: list[str],
    value_column: str,
    workspace: Workspace,
) -> DataFrame:
    """Add `before`, the sum of `value_column` over preceding rows with the same non-null `group_column`.

    Rows are range-partitioned evenly. One window runs within each partition, and another over the
    partition totals. `df` is read twice, so it should be materialised. `order` should have no ties.
    """
    partitioned = workspace.store(
        df.repartitionByRange(group_column, *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    range_sums = partitioned.groupBy(group_column, "range").agg(
        F.sum(value_column).alias("range_sum")
    )
    preceding_sum = F.sum("range_sum").over(
        Window.partitionBy(group_column).orderBy("range")
    ) - F.col("range_sum")
    range_offsets = range_sums.select(
        group_column, "range", preceding_sum.alias("range_start")
    )
    running_window = (
        Window.partitionBy(group_column, "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.col("range_start")
        + F.sum(value_column).over(running_window)
        - F.col(value_column)
    )
    return partitioned.join(range_offsets, [group_column, "range"]).select(
        *df.columns, prefix_sum.alias("before")
    )
