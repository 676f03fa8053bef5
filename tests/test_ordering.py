"""Tests that single-task and block-based row indexing both match a plain sort."""

import pytest

from tests.helpers import assert_same_rows, collect_records, shuffle_rows
from tillwatch.operators import ordering
from tillwatch.runtime.frames import create_local_dataframe

TEXTS = sorted(
    ["", " ", "É", "e", '"', "\\", "\n", "\uffee", "\U0001f600", *map(str, range(3000))]
)


@pytest.mark.parametrize("max_rows_per_task", [10, ordering.MAX_ROWS_PER_TASK])
def test_row_index_follows_code_point_order(spark, max_rows_per_task):
    groups = {"large": [*TEXTS, None], "sparse": TEXTS[::400], "single": ["x"]}
    expected = [
        {"kind": kind, "text": text, "place": index}
        for kind in groups
        for index, text in enumerate(groups[kind])
    ]
    df = shuffle_rows(
        create_local_dataframe(spark, expected, "kind string, text string")
    )
    assert_same_rows(
        collect_records(ordering.with_row_index(df, "kind", "text", max_rows_per_task)),
        expected,
    )


def test_block_sizes_are_not_skewed(spark):
    df = spark.range(90_000).selectExpr("concat('same prefix ', id) AS text")
    sizes = (
        df.groupBy(ordering.block_number(df, "text").alias("block"))
        .count()
        .toPandas()["count"]
    )
    assert len(sizes) == pytest.approx(300, abs=70)
    assert sizes.max() < 90_000 / 20
