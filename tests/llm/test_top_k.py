"""Tests for pruned top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, collect_column
from tillwatch.llm import queries, queries_sql, top_k
from tillwatch.runtime.frames import create_local_dataframe


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_queries_and_vectors(spark, rows, step=1):
    records = [{"vec_id": vec_id, "vector": vector} for vec_id, vector in rows]
    vectors_df = create_local_dataframe(
        spark, records, "vec_id long, vector array<long>, id int, score int"
    )
    return (
        vectors_df.filter(F.col("vec_id") % step == 0).withColumnRenamed(
            "vec_id", "query_id"
        ),
        vectors_df,
    )


@pytest.mark.parametrize(
    ("width", "scale", "spread"),
    [(1, 5, 1), (2, 2, 0), (3, 50, 1), (8, 99, 2), (4, 10**8, 0.1)],
)
def test_pruned_search_is_exact_and_breaks_ties_by_id(
    monkeypatch, width, scale, spread
):
    monkeypatch.setattr(top_k, "_QUERIES_AT_ONCE", 32)
    rng = np.random.default_rng(width)
    vectors = (
        rng.normal(size=(3000, width)) * scale * rng.lognormal(0, spread, (3000, 1))
    ).astype(np.int64)
    table = pa.table({"id": range(3000), "vector": vectors.tolist()})
    query_ids = range(0, 3000, 60)
    actual = top_k.search_tile(
        table.take(list(query_ids)), table, 5, skip_own_id=True
    ).to_pylist()
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, 5)
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_search_uses_both_pruning_strategies_and_skips_most_buckets(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = {"_by_length": 0, "_by_coordinates": 0}
    for name in pair_counts:

        def count_and_prune(
            search,
            rows,
            cosines,
            bucket,
            name=name,
            prune=getattr(top_k._TopKSearch, name),
        ):
            pair_counts[name] += len(rows) * (bucket.stop - bucket.start)
            return prune(search, rows, cosines, bucket)

        monkeypatch.setattr(top_k._TopKSearch, name, count_and_prune)
    table = pa.table(
        {
            "id": range(5000),
            "vector": (rng.normal(size=(5000, 4)) * 100).astype(int).tolist(),
        }
    )
    top_k.search_tile(table[:100], table, 5, skip_own_id=False)
    assert all(pair_counts.values()) and sum(pair_counts.values()) < 100 * 5000 / 5


def test_ranking_matches_brute_force_across_blocks_and_shards(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 5))
    vectors[::3] = vectors[0]
    result_df = top_k.search(
        *make_queries_and_vectors(spark, enumerate(vectors.tolist()), 20),
        4,
        True,
        48,
        500
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 600, 20), 4
    )


def test_search_handles_null_short_zero_and_duplicate_vectors(spark):
    rows = [
        (0, [1, 2]),
        (1, [-3]),
        (2, []),
        (3, None),
        (5, [1, None]),
        (None, [9, 9]),
        (7, [0, 1]),
        (7, [0, 1]),
    ]
    assert sorted(
        top_k.search(
            *make_queries_and_vectors(spark, rows, 2), 9, skip_own_id=True
        ).collect()
    ) == [
        *[(0, 1, 7, 2), (0, 2, 7, 2), (0, 3, 2, 0), (0, 4, 1, -3)],
        *[(2, 1, 0, 0), (2, 2, 1, 0), (2, 3, 7, 0), (2, 4, 7, 0)],
    ]


def test_empty_queries_or_vectors_return_no_rows(spark):
    queries_df, vectors_df = make_queries_and_vectors(spark, [(0, [1])])
    assert (
        top_k.search(queries_df.limit(0), vectors_df, 1).count()
        == top_k.search(queries_df, vectors_df.limit(0), 1).count()
        == 0
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [-float("inf")], [None], None]
    df = create_local_dataframe(
        spark, [{"v": vector} for vector in vectors], "v array<float>"
    )
    assert collect_column(
        df.select(top_k.quantise(F.col("v"), 256).alias("v")), "v"
    ) == [[128, -1], None, None, None, None]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, queries_sql.NEAREST_VECTORS
    )
