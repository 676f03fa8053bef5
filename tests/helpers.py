"""Test helpers for building small DataFrames and comparing results against DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tillwatch.runtime.frames import create_local_dataframe
from tillwatch.schema import FEED_SCHEMA, TRANSACTION_SCHEMA


def make_transactions(spark, *rows):
    """Create a transactions DataFrame from dicts; omitted columns are null."""
    return create_local_dataframe(spark, rows, TRANSACTION_SCHEMA)


def feed(spark, *rows):
    """Create a feed DataFrame from dicts; omitted columns are null."""
    return create_local_dataframe(spark, rows, FEED_SCHEMA)


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_column(df, name):
    return df.select(name).toArrow()[0].to_pylist()


def read_input_rows(data_dir, name):
    """Read a source table as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_exports(data_dir, output_dir):
    """Rebuild the CSV files in `output_dir` from the `export_lines` table in `data_dir`."""
    output_dir.mkdir(exist_ok=True)
    for line in sorted(
        read_input_rows(data_dir, "export_lines"), key=lambda line: line["line_number"]
    ):
        with open(output_dir / line["file_name"], "a", encoding="utf-8") as csv_file:
            print(line["line_text"], file=csv_file)
    return str(output_dir)


def shuffle_rows(df):
    """Return the same rows with different ordering and partitioning."""
    return df.repartition(7).sortWithinPartitions(F.hash(*df.columns))


def collect_by_key(df, key):
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_duckdb(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row):
    non_float_keys = [
        (value is None, str(value))
        for value in row.values()
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row.values() if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows, ignoring row order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(left) == list(right)
        assert all(
            map(_values_match, left.values(), right.values())
        ), f"{left} != {right}"


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_duckdb(data_dir, query)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, **values):
    """Temporarily override `spark.sql` configs. Underscores in keyword names map to dots."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stop_at(monkeypatch, owner, name):
    """Simulate a killed job by raising an error when the block calls the function `name` on `owner`."""

    def raise_interrupt(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, raise_interrupt)
        yield
