"""Size-limited transfer of small tables between Spark and Python."""

from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECTED_ROWS = 1_000_000


def collect_table(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> pa.Table:
    """Collect `df` as an Arrow table, raising ValueError rather than truncating if it exceeds `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"More than {max_rows:,} {description}")
    return table


def collect_records(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[dict[str, Any]]:
    """Collect `df` as one dict per row, enforcing the same row limit as `collect_table`."""
    return collect_table(df, description, max_rows).to_pylist()


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from `records`, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert non-null Arrow columns to a float matrix with one row per input column."""
    return np.array([column.to_numpy() for column in columns], dtype=np.float64)
