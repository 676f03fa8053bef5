"""Tests for curriculum targets, positions and ordering against hand-computed values."""

from collections import Counter, defaultdict

import pytest

from tests.helpers import (
    collect_by_key,
    collect_column,
    read_input_rows,
    collect_records,
    shuffle_rows,
)
from tests.llm import corpora
from tillwatch.llm import curriculum, queries
from tillwatch.runtime.frames import create_local_dataframe


def make_schedules(spark, schedules_by_source):
    rows = [
        {"source": source, "schedule": schedule}
        for source, schedule in schedules_by_source.items()
    ]
    return create_local_dataframe(spark, rows, "source string, schedule array<double>")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = ["a"] * 1 + ["b"] * 12 + [None] * 87
    docs = corpora.table(
        spark, [(n, "two words", source) for n, source in enumerate(sources)]
    )
    plan_rows = collect_records(
        curriculum.plan(docs, curriculum.assign_schedules(docs, [[5], [2], [1]]))
    )
    # Of the 200-word budget, source a is capped at 6. Source b would then get 129 but is capped at 72, leaving 122.
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(
        {"a": 6, "b": 72, None: 122}
    )
    doc_counts = Counter((row["source"], row["taken"]) for row in plan_rows)
    assert doc_counts == {("a", 6): 1, ("b", 6): 12, (None, 2): 61, (None, 0): 26}


def test_positions_follow_inverse_schedule_cdf_and_determine_order(spark):
    docs = corpora.table(
        spark, [(n, "word", ("rising", "level", "late")[n % 3]) for n in range(300)]
    )
    plan_df = curriculum.plan(
        docs,
        make_schedules(spark, {"rising": [0, 2], "level": [1], "late": [0, 0, 4]}),
        2.0,
    )
    occurrences = sorted(
        (position, row["doc_id"], row["source"])
        for row in collect_records(plan_df)
        for position in row["positions"]
    )
    inverse_cdfs = {
        "rising": lambda q: q**0.5,
        "level": float,
        "late": lambda q: (1 + q**0.5) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [
            position for position, _, doc_source in occurrences if doc_source == source
        ]
        assert positions == pytest.approx(
            [inverse_cdf((n + 0.5) / 200) for n in range(200)]
        )
    mixed_df = curriculum.order_by_curriculum(docs, plan_df)
    assert mixed_df.columns == docs.columns and collect_column(mixed_df, "doc_id") == [
        doc_id for _, doc_id, _ in occurrences
    ]


def test_counts_words_in_edge_case_rows_and_skips_unscheduled_sources(spark):
    rows = [*corpora.edge_case_rows(), (1, "left out", "unscheduled")]
    plan_by_id = collect_by_key(
        curriculum.plan(corpora.table(spark, rows), make_schedules(spark, {None: [1]})),
        "doc_id",
    )
    expected_sizes = {
        doc_id: len(corpora.split_words(text))
        for doc_id, text in corpora.texts_by_id(rows).items()
    }
    assert {doc_id: row["size"] for doc_id, row in plan_by_id.items()} == expected_sizes
    assert (
        plan_by_id[1]["target"],
        plan_by_id[1]["taken"],
        plan_by_id[-1]["positions"],
    ) == (0, 0, [])


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="not negative"):
        curriculum.plan(
            corpora.table(spark, [(1, "x", "a")]), make_schedules(spark, {"a": [1, -1]})
        )


def test_empty_input_returns_no_rows(spark):
    docs = corpora.table(spark, [])
    assert curriculum.plan(docs, curriculum.assign_schedules(docs, [[1]])).count() == 0


def test_query_meets_targets_regardless_of_partitioning(spark, data_dir):
    mix_by_id = collect_by_key(queries.source_mix(spark, data_dir), "doc_id")
    by_source = defaultdict(list)
    for row in mix_by_id.values():
        by_source[row["source"]].append(row)
    total_words = sum(
        len(corpora.split_words(row["text"]))
        for row in read_input_rows(data_dir, "documents")
    )
    assert sum(rows[0]["target"] for rows in by_source.values()) == pytest.approx(
        total_words
    )
    for rows in by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in rows)
    docs = shuffle_rows(queries.read_table(spark, data_dir, "documents"))
    shuffled_plan = collect_records(
        curriculum.plan(docs, curriculum.assign_schedules(docs, queries.SCHEDULES))
    )
    assert all(
        row["taken"] == mix_by_id[row["doc_id"]]["taken"] for row in shuffled_plan
    )
