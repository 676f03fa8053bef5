"""Tests for shared storage, completion markers and size limits on collects and broadcasts."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.helpers import collect_column, get_physical_plan, settings
from tillwatch.operators.joins import broadcast_if_small, narrow_to
from tillwatch.runtime import files, markers, scratch
from tillwatch.runtime.frames import collect_records, create_local_dataframe


def fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = scratch.new_folder(session, "rows")
    second = scratch.new_folder(session, "rows")
    assert first.startswith("hdfs:///shared/rows-")
    assert first != second


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(fake_cluster_session({}), "rows")


def test_materialize_truncates_lineage(spark):
    materialized_df = scratch.materialize(
        spark.range(100).groupBy("id").count(), "counts"
    )
    assert materialized_df.count() == 100
    assert "Exchange" not in get_physical_plan(materialized_df)


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_records(spark.range(5), "numbers", 5)) == 5
    with pytest.raises(ValueError, match="More than 4 numbers"):
        collect_records(spark.range(5), "numbers", 4)


def test_write_json_overwrites_without_leaving_temp_files(spark, tmp_path):
    for document in ({"first": 1}, {"town": "Évrosh", "rate": None}):
        files.write_json(spark, f"{tmp_path}/report.json", document)
        assert files.read_json(spark, f"{tmp_path}/report.json") == document
    assert files.list_names(spark, tmp_path) == ["report.json"]


def test_write_json_overwrites_atomically(spark, tmp_path):
    path = tmp_path / "manifest.json"
    files.write_json(spark, path, 0)
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(files.write_json, spark, path, version)
            for version in range(1, 100)
        ]
        while not futures[-1].done():
            assert int(path.read_text()) < 100
    assert files.read_json(spark, path) == 99


def test_interrupted_rewrite_is_not_marked_finished(spark, tmp_path):
    assert not markers.is_finished(spark, tmp_path)
    with markers.writing(spark, tmp_path):
        pass
    assert markers.is_finished(spark, tmp_path)
    with pytest.raises(InterruptedError), markers.writing(spark, tmp_path):
        raise InterruptedError
    assert not markers.is_finished(spark, tmp_path)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(spark, length, is_broadcast):
    lookup_df = create_local_dataframe(
        spark, [{"id": 1, "text": "x" * length}], "id bigint, text string"
    )
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        joined_df = spark.range(10).join(
            broadcast_if_small(lookup_df, max_bytes=500), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(("words", "most_kept"), [(2**22, 1600), (100, 5000)])
def test_key_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, words, most_kept
):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    matched_keys = collect_column(
        narrow_to(df, df.filter("key IS NULL OR key < 1600"), "key", words=words), "key"
    )
    assert {None, *range(1, 1600)} <= set(matched_keys)
    assert len(matched_keys) <= most_kept


def test_key_prefilter_is_skipped_for_too_many_keys(spark):
    df = spark.range(17)
    assert narrow_to(df, df, "id", words=1) is df
