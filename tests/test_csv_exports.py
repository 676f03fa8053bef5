"""Tests for loading and validating CSV files on disk, using synthetic data quality errors."""

import csv
import gzip
from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    collect_records,
    settings,
    write_exports,
)
from tillwatch.functions.csv_lines import HEADER
from tillwatch.queries import quality_sql
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.sources.csv_exports import FAULTY_LINES, REJECTED_FILES, Exports
from tillwatch.streaming import ingest
from tillwatch.streaming.runs import RunConfig

SPLIT_SIZES = ["2000", "128m"]


@pytest.fixture(scope="module")
def exports_dir(awkward_dir, tmp_path_factory):
    return write_exports(awkward_dir, tmp_path_factory.mktemp("ex ports"))


@pytest.mark.parametrize("first_scan", SPLIT_SIZES)
@pytest.mark.parametrize("second_scan", SPLIT_SIZES)
def test_load_is_independent_of_scan_split_size(
    spark, awkward_dir, exports_dir, tmp_path, first_scan, second_scan
):
    with settings(spark, files_maxPartitionBytes=first_scan):
        loaded_df = Exports.from_path(spark, exports_dir).load(tmp_path)
    with settings(spark, files_maxPartitionBytes=second_scan):
        assert_matches_sql(
            loaded_df.drop("file_name"), awkward_dir, quality_sql.LOAD_TRANSACTIONS_CSV
        )
    assert sorted(
        collect_column(spark.read.json(f"{tmp_path}/{REJECTED_FILES}"), "file_name")
    ) == ["bare.csv", "swapped.csv"]


@pytest.mark.parametrize("split_size", SPLIT_SIZES)
def test_quarantined_lines_include_source_line_numbers(
    spark, awkward_dir, exports_dir, tmp_path, split_size
):
    with settings(spark, files_maxPartitionBytes=split_size):
        report_df = Exports.from_path(spark, exports_dir).validate(tmp_path)
    assert_matches_sql(report_df, awkward_dir, quality_sql.VALIDATE_CSV_FILES)
    quarantined = collect_records(spark.read.parquet(f"{tmp_path}/{FAULTY_LINES}"))
    assert len(quarantined) == sum(collect_column(report_df, "faulty_lines")) > 0
    for bad_record in quarantined:
        lines = (
            Path(exports_dir, bad_record["file_name"])
            .read_text(encoding="utf-8")
            .split("\n")
        )
        assert lines[bad_record["line_number"] - 1] == bad_record["line_text"]


def test_python_csv_writer_output_round_trips(spark, tmp_path):
    merchants = [
        'The "Tall", Kettle',
        " padded ",
        "back\\",
        '\\"',
        "#1",
        "null",
        "ज़ेम्वोक",
        '"',
        "x" * 50_000,
    ]
    merchants += ["a\uffffb", 'a,\uffff"b', '"",' * 20_000]
    null_row = dict.fromkeys(TRANSACTION_COLUMNS)
    rows = [
        null_row
        | {"transaction_id": text, "merchant": text, "amount": 1e-7, "is_fraud": -1}
        for text in merchants
    ]
    with gzip.open(
        tmp_path / "export.csv.gz", "wt", encoding="utf-8-sig", newline=""
    ) as csv_file:
        writer = csv.DictWriter(csv_file, TRANSACTION_COLUMNS)
        writer.writeheader()
        writer.writerows(rows)
    loaded_df = Exports.from_path(spark, f"{tmp_path}/export.csv.gz").load(tmp_path)
    assert_same_rows(collect_records(loaded_df.drop("file_name")), rows)


@pytest.mark.parametrize(
    "start", [f"\n{HEADER}", HEADER.upper(), f"{HEADER},", f" {HEADER}"]
)
def test_requires_exact_header_on_first_line(spark, tmp_path, start):
    (tmp_path / "export.csv").write_text(f"{start}\nTXN1\n")
    exports = Exports.from_path(spark, f"{tmp_path}/export.csv")
    assert exports.load(tmp_path).isEmpty()
    assert collect_column(exports.validate(tmp_path), "header_ok") == [False]


def test_lines_with_many_extra_fields_load_in_batch_and_stream_and_are_quarantined(
    spark, tmp_path
):
    valid_line = 'TXN1,7,,,,,1.5,2,3,"a\uffff,b",,,,,1'
    lines = [
        valid_line + ",x" * 25_000,
        valid_line.replace('"a\uffff,b"', "a\uffffb") + "," * 25_000,
        valid_line,
    ]
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "wide.csv").write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    exports = Exports.from_path(spark, landing_dir)
    run_config = RunConfig(f"{tmp_path}/checkpoint", until_caught_up=True)
    ingest.ingest_csv(
        spark, landing_dir, f"{tmp_path}/stream", run_config
    ).awaitTermination()
    for loaded_df in (
        exports.load(tmp_path),
        ingest.read_ingested_rows(spark, f"{tmp_path}/stream"),
    ):
        expected = [(fields[9], int(fields[14])) for fields in csv.reader(lines)]
        assert sorted(loaded_df.select("merchant", "is_fraud").collect()) == sorted(
            expected
        )
    assert exports.validate(tmp_path).collect() == [("wide.csv", True, 3, 0, 2, 0, 2)]
    assert sorted(
        collect_column(spark.read.parquet(f"{tmp_path}/{FAULTY_LINES}"), "line_text")
    ) == sorted(lines[:2])


def test_quarantine_in_input_directory_preserves_source_files(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{HEADER}\nTXN1\n")
    assert (
        Exports.from_path(spark, tmp_path).validate(tmp_path).first().short_lines == 1
    )
    assert (tmp_path / "export.csv").exists()


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="CSV input"):
        Exports.from_path(spark, f"{tmp_path}/nowhere")
