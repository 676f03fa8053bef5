"""Distributed row numbering by a string column, avoiding a single-task sort.

Randomly sampled boundaries split the sort order into blocks. A row's index is the number of rows in
preceding blocks plus its index within its own block. Both functions require materialized input.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import draws
from tillwatch.runtime.frames import collect_table

MAX_BLOCKS = 2**17
MAX_ROWS_PER_TASK = 1_000_000


def block_number(df: DataFrame, order_col: str) -> Column:
    """Return a block number that is non-decreasing in the string column `order_col`, with nulls last.

    Values should be mostly unique. Produces about sqrt(row count) blocks, up to `MAX_BLOCKS`.
    """
    row_count, sort_key = df.count(), F.col(order_col)
    is_sampled = draws.uniform("blocks", order_col) * row_count < min(
        math.isqrt(row_count), MAX_BLOCKS
    )
    boundaries = sorted(
        collect_table(
            df.select(order_col).dropna().filter(is_sampled), "blocks", 2 * MAX_BLOCKS
        )[0].to_pylist()
    )
    # Pass the list as a single JSON literal, which Spark constant-folds into an array.
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<string>")

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    steps = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]
    return F.when(sort_key.isNull(), len(boundaries)).otherwise(
        F.aggregate(F.lit(steps), F.lit(0), bisect)
    )


def with_row_index(
    df: DataFrame,
    group_col: str,
    order_col: str,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add `place`, the zero-based row index within each non-null `group_col` value, ordered by `order_col`."""
    sort_order = F.asc_nulls_last(order_col)
    if df.count() <= max_rows_per_task:
        return df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(group_col).orderBy(sort_order)) - 1,
        )
    blocks_df = df.withColumn("block", block_number(df, order_col))
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("block")
    ) - F.col("count")
    block_offsets = (
        blocks_df.groupBy(group_col, "block")
        .count()
        .select(group_col, "block", preceding_count.alias("earlier"))
    )
    row_index = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy(group_col, "block").orderBy(sort_order)
        )
        - 1
    )
    return blocks_df.join(block_offsets, [group_col, "block"]).select(
        *df.columns, row_index.alias("place")
    )
