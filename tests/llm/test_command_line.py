"""Tests for the corpus jobs CLI."""

from tests.helpers import assert_matches_sql
from tillwatch.llm import queries_sql
from tillwatch.llm.__main__ import main


def test_job_writes_expected_output(spark, small_dir, tmp_path):
    main(["exact_copies", small_dir, f"{tmp_path}/copies"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copies"),
        small_dir,
        queries_sql.EXACT_DUPLICATES,
    )
