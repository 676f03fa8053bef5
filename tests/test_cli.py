"""End-to-end CLI tests covering arguments, printed rows and exit codes."""

import json
import shutil

import pytest

from tests.helpers import write_exports
from tillwatch import cli


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and parses the JSON rows from stdout."""

    def run_command(*args):
        assert cli.main(list(map(str, args))) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_validate_prepare_merge_and_search_end_to_end(run, small_dir, tmp_path):
    exports_dir = write_exports(small_dir, tmp_path / "exports")
    work_dir = tmp_path / "work"
    assert {
        row["header_ok"]
        for row in run("validate", exports_dir, tmp_path / "quarantine")
    } == {True, False}
    assert run("run", exports_dir, work_dir, "--prepare-only") == [
        {"prepared": True, "trained": False}
    ]
    [before] = run("overview", work_dir)
    change_counts = {
        row["change_type"]: row["count"]
        for row in run("merge", f"{small_dir}/transaction_feed.parquet", work_dir)
    }
    [after] = run("report", work_dir)
    assert (
        after["total_transactions"]
        == before["total_transactions"] + change_counts["inserted"]
    )
    page = run("search", work_dir, "--is-fraud", 1, "--per-page", 2)
    assert [(row["position"], row["is_fraud"]) for row in page] == [(1, 1), (2, 1)]
    assert page[0]["total_records"] == after["fraudulent_transactions"]


def test_train_on_sample_of_parquet_export(run, small_dir, tmp_path):
    [summary] = run(
        "prepare", "--parquet", f"{small_dir}/bank_transactions.parquet", tmp_path
    )
    stages = run(
        "train",
        tmp_path,
        tmp_path / "models",
        tmp_path,
        "--sample",
        1000,
        "--forest-trees",
        2,
    )
    assert [stage["models_saved"] for stage in stages] == [3, 1, 1]
    assert stages[0]["input_rows"] == pytest.approx(1000, abs=130)
    assert stages[2]["input_rows"] == summary["total_transactions"]
    assert {
        row["movement"] for row in run("assign", tmp_path, tmp_path / "models")
    } == {"new"}
    assert (
        len(run("score", tmp_path, tmp_path / "models"))
        == summary["total_transactions"]
    )
    assert all(chart["available"] for chart in run("charts", tmp_path))


def test_segment_resolves_customer_csv_columns_by_name(run, tmp_path):
    header = "fraud_count,note,unique_merchants,average_balance_before,transaction_count,average_transaction_amount"
    (tmp_path / "short.csv").write_text(f"{header}\n")
    (tmp_path / "all.csv").write_text(
        f'{header},total_transaction_amount\n1,"a,b",2,,4,5,20\n,,,,,,\n,,,,,,\n'
    )
    segments = run(
        "segment", tmp_path, tmp_path, tmp_path, "--customers", tmp_path / "all.csv"
    )
    metrics = sorted(tuple(row.values())[2:] for row in segments)
    assert metrics == [
        (1, 33.33, 20, 5, 4, 0, 2, 1, 3),
        (2, 66.67, 0, 0, 0, 0, 0, 0, 3),
    ]
    for invalid_file in ("short.csv", "missing.csv"):
        assert (
            cli.main(
                [
                    "segment",
                    *[str(tmp_path)] * 3,
                    "--customers",
                    f"{tmp_path}/{invalid_file}",
                ]
            )
            == 1
        )


def test_stream_runs_until_caught_up(run, small_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small_dir}/transaction_feed.parquet", tmp_path / "landing")
    stream_dirs = (tmp_path / name for name in ("landing", "daily", "checkpoint"))
    assert "2026-01-15" in [
        day["transaction_date"]
        for day in run("stream-trends", *stream_dirs, "--until-caught-up")
    ]


def test_listed_query_can_be_written_to_parquet(spark, run, small_dir, tmp_path):
    assert "fraud_ratio" in [query["name"] for query in run("queries")]
    assert run("--output", tmp_path / "ratio", "query", small_dir, "fraud_ratio") == []
    assert spark.read.parquet(f"{tmp_path}/ratio").count() == 2
