"""Tests that streaming jobs match batch results regardless of micro-batching, arrival order and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    collect_column,
    feed,
    stop_at,
    write_exports,
)
from tillwatch.queries import quality_sql, shared_sql
from tillwatch.runtime import files
from tillwatch.schema import FEED_SCHEMA
from tillwatch.sources import tables
from tillwatch.sources.csv_exports import REJECTED_FILES
from tillwatch.sources.updatable import UpdatableTable
from tillwatch.streaming import ingest, totals
from tillwatch.streaming.runs import RunConfig, read_parquet_stream

DAILY_TRENDS_SQL = shared_sql.trend("latest", "transaction_date", "transaction_date")
TOTALS_CASES = [
    (totals.track_daily_trends, totals.daily_trends, DAILY_TRENDS_SQL),
    (
        totals.track_customer_profiles,
        totals.customer_profiles,
        shared_sql.profiles("latest"),
    ),
]


class StreamReplay:
    """Replays a source table as a stream of three files, with rows in random order."""

    def __init__(self, spark, data_dir, name, base_dir):
        self.table = tables.read_source_table(spark, data_dir, name)
        self.landing = base_dir / "landing"
        self.output = f"{base_dir}/output"
        self.landing.mkdir()
        self.stream = read_parquet_stream(
            spark, self.landing, self.table.schema, files_per_batch=1
        )
        self.run = RunConfig(f"{base_dir}/checkpoint", until_caught_up=True)
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        self.parts = [
            arrow_table.take(shuffled_indices[index::3]) for index in range(3)
        ]

    def land(self, *part_indices):
        for index in part_indices:
            pq.write_table(self.parts[index], self.landing / f"{index}.parquet")


def delete_checkpoint_commit(run_config, batch_id):
    """Simulate a crash after a batch's output is written but before it is committed to the checkpoint."""
    for path in Path(run_config.checkpoint_dir, "commits").glob(f"*{batch_id}*"):
        path.unlink()


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    return StreamReplay(spark, awkward_dir, "transaction_feed", tmp_path)


@pytest.mark.parametrize(
    ("track", "read", "statement"), TOTALS_CASES, ids=["daily", "customers"]
)
def test_totals_recover_from_crashes_before_and_after_publish(
    spark, awkward_dir, arrivals, monkeypatch, track, read, statement
):
    def run_stream():
        track(arrivals.stream, arrivals.output, arrivals.run).awaitTermination()

    arrivals.land(0)
    run_stream()
    delete_checkpoint_commit(arrivals.run, 0)
    arrivals.land(1, 2)
    with stop_at(monkeypatch, files, "write_json"):
        run_stream()
    pq.write_table(arrivals.parts[0], arrivals.landing / "sent_again.parquet")
    run_stream()
    assert_matches_sql(
        read(spark, arrivals.output),
        awkward_dir,
        f"WITH {shared_sql.LATEST} {statement}",
    )


def test_long_feed_does_not_rescan_history_or_rewrite_unchanged_partitions(
    spark, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    files_read = []
    original_replace = UpdatableTable.replace

    def write_record(delivery_id, **fields):
        record_df = feed(
            spark,
            {"delivery_id": delivery_id, "received_at": datetime(2026, 1, 1)} | fields,
        )
        pq.write_table(record_df.toArrow(), landing / f"{delivery_id}.parquet")

    def run_and_get_mtimes():
        stream = read_parquet_stream(spark, landing, FEED_SCHEMA, files_per_batch=1)
        run_config = RunConfig(f"{tmp_path}/checkpoint", True)
        totals.track_daily_trends(stream, str(output), run_config).awaitTermination()
        return {
            path: path.stat().st_mtime_ns
            for path in (output / "totals" / "month=2025-12").rglob("*")
        }

    def spy_replace(table, df, *args):
        files_read.append(len(df.inputFiles()))
        original_replace(table, df, *args)

    monkeypatch.setattr(UpdatableTable, "replace", spy_replace)
    landing.mkdir()
    write_record(0, transaction_id="old", transaction_date="2025-12-31")
    december_mtimes = run_and_get_mtimes()
    for delivery_id in range(1, 31):
        write_record(
            delivery_id,
            transaction_id=f"T{delivery_id % 10}",
            transaction_date="2026-01-01",
            amount=delivery_id,
        )
    assert december_mtimes and run_and_get_mtimes() == december_mtimes
    assert len(files_read) == 31 and max(files_read) <= 3
    assert totals.daily_trends(spark, output).collect() == [
        ("2025-12-31", 1, None, 0),
        ("2026-01-01", 10, 255, 0),
    ]


def test_corrections_use_native_state_operator_and_write_one_file_per_bucket(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    output = tmp_path / "output"
    run_config = RunConfig(f"{tmp_path}/checkpoint", True)
    landing.mkdir()
    for day in (2, 3, 1):
        common = {
            "received_at": datetime(2026, 1, day),
            "customer_id": 2**62 + day,
            "amount": day,
        }
        rows = (
            common
            | {
                "delivery_id": 50 * day + n,
                "transaction_id": str(n),
                "merchant": str(n),
            }
            for n in range(40)
        )
        pq.write_table(feed(spark, *rows).toArrow(), landing / f"{day}.parquet")
        query = totals.track_customer_profiles(
            read_parquet_stream(spark, landing, FEED_SCHEMA), str(output), run_config
        )
        query.awaitTermination()
    assert totals.customer_profiles(spark, output).collect() == [
        (2**62 + 3, 120, 3, 40, None, 40, 0)
    ]
    assert [
        state["operatorName"] for state in query.lastProgress["stateOperators"]
    ] == ["stateStoreSave"]
    assert {
        len(list(slot.glob("*.parquet")))
        for slot in output.glob("totals/bucket=*/slot=*")
    } == {1}


def test_uses_rocksdb_state_store_without_changing_session_config(spark, arrivals):
    arrivals.land(0)
    (
        query := ingest.dedupe_feed(arrivals.stream, arrivals.output, arrivals.run)
    ).awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert "HDFSBacked" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("job", [totals.track_daily_trends, ingest.dedupe_feed])
def test_existing_output_rejects_new_checkpoint(arrivals, tmp_path, job):
    arrivals.land(0)
    job(arrivals.stream, arrivals.output, arrivals.run).awaitTermination()
    with pytest.raises(ValueError, match="does not belong"):
        job(arrivals.stream, arrivals.output, RunConfig(f"{tmp_path}/other"))


def test_new_totals_table_rejects_existing_checkpoint(arrivals, tmp_path):
    arrivals.land(0)
    totals.track_daily_trends(
        arrivals.stream, arrivals.output, arrivals.run
    ).awaitTermination()
    arrivals.land(1)
    with pytest.raises(Exception, match="cannot follow"):
        totals.track_daily_trends(
            arrivals.stream, f"{tmp_path}/other", arrivals.run
        ).awaitTermination()


def test_dedupe_emits_each_id_once_from_its_first_batch(spark, arrivals):
    emitted = {}
    for index, part in enumerate(arrivals.parts):
        arrivals.land(index)
        ingest.dedupe_feed(
            arrivals.stream, arrivals.output, arrivals.run
        ).awaitTermination()
        previous = emitted
        emitted = collect_by_key(spark.read.parquet(arrivals.output), "transaction_id")
        assert emitted.keys() == previous.keys() | set(
            part["transaction_id"].to_pylist()
        )
        for transaction_id, record in emitted.items():
            assert record in (
                [previous[transaction_id]]
                if transaction_id in previous
                else part.to_pylist()
            )


def test_each_csv_file_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    landing = write_exports(awkward_dir, tmp_path / "landing")
    output = f"{tmp_path}/output"
    run_config = RunConfig(f"{tmp_path}/checkpoint", until_caught_up=True)
    ingest.ingest_csv(
        spark, landing, output, run_config, files_per_batch=3
    ).awaitTermination()
    delete_checkpoint_commit(run_config, 1)
    Path(landing, "late.csv").write_text("no header\n")
    ingest.ingest_csv(
        spark, landing, output, run_config, files_per_batch=3
    ).awaitTermination()
    ingested_df = ingest.read_ingested_rows(spark, output)
    assert_matches_sql(
        ingested_df.drop("file_name"), awkward_dir, quality_sql.LOAD_TRANSACTIONS_CSV
    )
    assert sorted(
        collect_column(ingest.build_load_report(ingested_df), "file_name")
    ) == ["a.csv", "b c+d%.csv"]
    rejected_df = spark.read.json(f"{output}/checks/*/{REJECTED_FILES}")
    assert sorted(collect_column(rejected_df, "file_name")) == [
        "bare.csv",
        "late.csv",
        "swapped.csv",
    ]
