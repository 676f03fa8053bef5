"""Exact top-k maximum inner product search over vectors bucketed by norm.

A vector can only enter a query's top k if its cosine similarity reaches the current k-th best score
divided by both norms. Buckets are scanned in descending norm order, so this local threshold rises.
Above 1 the query is done; a high threshold allows coordinate pruning; a low one only norm pruning
(Teflioudi, Gemulla and Mykytiuk, 2015). Each candidate's inner product is then computed exactly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.support import arrays, parcels

# Each side is replicated per partition of the other, so equal sizes minimise the shuffle for a given task memory.
COMPONENTS_PER_BLOCK = 2**21
COMPONENTS_PER_SHARD = 2**21

_QUERIES_AT_ONCE = 2048
_BUCKET_SIZES = 32, 512
_BUCKET_LENGTH_RATIO = 0.9
_COORDINATE_PRUNING_MIN_COSINE = 0.9
_FOCUS_COORDINATES = 4
_LENGTH_STEP = 64
# Bounds are loosened by this much, so that rounding can never prune a tie.
_TOLERANCE = 1e-6
_SENTINEL_SCORE = np.iinfo(np.int64).min

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to `floor(scale * x)`. Return null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


class _Vectors:
    """A table's `id` and `vector` columns as arrays, sorted by descending norm and zero-padded to `dim`."""

    def __init__(self, table: pa.Table, dim: int):
        vectors = table["vector"].combine_chunks()
        values = np.zeros((len(vectors), dim), np.int64)
        values[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
            vectors.flatten().to_numpy()
        )
        norms = np.linalg.norm(values, axis=1)
        order = np.argsort(-norms)
        self.ids = table["id"].to_numpy()[order]
        self.values = values[order]
        self.lengths = norms[order]

    def directions(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.clip(
            self.values[rows] / np.maximum(self.lengths[rows], 1)[:, None], -1, 1
        )

    def buckets(self) -> Iterator[slice]:
        start, negated_norms = 0, -self.lengths
        while start < len(negated_norms):
            num_similar = (
                negated_norms.searchsorted(
                    negated_norms[start] * _BUCKET_LENGTH_RATIO, side="right"
                )
                - start
            )
            yield slice(
                start,
                start := min(
                    len(negated_norms), start + np.clip(num_similar, *_BUCKET_SIZES)
                ),
            )


class _TopKSearch:
    """Search state holding each query's current top k vectors, in descending score order."""

    def __init__(self, queries: _Vectors, vectors: _Vectors, k: int, skip_own_id: bool):
        self.queries = queries
        self.vectors = vectors
        self.k = k
        self.skip_own_id = skip_own_id
        self.scores = np.full((len(queries.ids), k), _SENTINEL_SCORE)
        self.ids = np.zeros_like(self.scores)
        max_product = (
            queries.lengths.max(initial=0)
            * vectors.lengths.max(initial=0)
            * (1 + _TOLERANCE)
        )
        if max_product >= 2**63:
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits"
            )
        # Multiplying in float64 is much faster, and is exact for integers below 2**53.
        self._exact_type = np.float64 if max_product < 2**53 else np.int64

    def _by_length(
        self, query_rows: np.ndarray, min_cosines: np.ndarray, bucket: slice
    ) -> Iterator[Matches]:
        """Score each query against the prefix of the bucket whose norms are large enough to reach its top k."""
        norms = self.vectors.lengths[bucket]
        prefix_sizes = (
            -(
                -(-norms).searchsorted(-min_cosines * norms[0], side="right")
                // _LENGTH_STEP
            )
            * _LENGTH_STEP
        )
        for size in np.unique(prefix_sizes[prefix_sizes > 0]):
            active_rows = query_rows[prefix_sizes == size]
            values = self.vectors.values[bucket][:size].astype(self._exact_type)
            products = (
                self.queries.values[active_rows].astype(self._exact_type) @ values.T
            ).astype(np.int64)
            min_scores = self.scores[active_rows, -1]
            num_excess = len(values) - self.k - self.skip_own_id
            if num_excess > 0 and min_scores.min() == _SENTINEL_SCORE:
                min_scores = np.maximum(
                    min_scores, np.partition(products, num_excess)[:, num_excess]
                )
            query_idx, vector_idx = np.nonzero(products >= min_scores[:, None])
            yield active_rows[query_idx], bucket.start + vector_idx, products[
                query_idx, vector_idx
            ]

    def _by_coordinates(
        self, query_rows: np.ndarray, min_cosines: np.ndarray, bucket: slice
    ) -> Iterator[Matches]:
        """Score each query against vectors whose directions are feasible in the query's largest coordinates."""
        unit_queries = self.queries.directions(query_rows)
        unit_vectors = self.vectors.directions(bucket)
        focus_coords = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(unit_queries, focus_coords, axis=1))
        margins = np.arccos(min_cosines)[:, None]
        low = np.cos(np.minimum(angles + margins, np.pi)) - _TOLERANCE
        high = np.cos(np.maximum(angles - margins, 0)) + _TOLERANCE
        # Shift each coordinate into a disjoint value range, so one sorted array indexes all coordinates.
        shifted = (unit_vectors + 4 * np.arange(dim := unit_vectors.shape[1])).ravel()
        order = np.argsort(shifted)
        starts, stops = (
            shifted[order].searchsorted(bound[:, 0] + 4 * focus_coords[:, 0])
            for bound in (low, high)
        )
        for batch in arrays.chunk_slices(
            arrays.lengths_to_offsets(stops - starts), COMPONENTS_PER_SHARD // dim
        ):
            counts = (stops - starts)[batch]
            query_idx = batch.start + arrays.parent_indices(counts)
            vector_idx = order[arrays.concat_ranges(starts[batch], counts)] // dim
            values = unit_vectors[vector_idx[:, None], focus_coords[query_idx]]
            is_feasible = (
                (low[query_idx] <= values) & (values <= high[query_idx])
            ).all(axis=1)
            query_idx = query_rows[query_idx[is_feasible]]
            vector_idx = bucket.start + vector_idx[is_feasible]
            yield query_idx, vector_idx, np.einsum(
                "ij,ij->i",
                self.queries.values[query_idx],
                self.vectors.values[vector_idx],
            )

    def _admit(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, products: np.ndarray
    ) -> None:
        ids = self.vectors.ids[vector_idx]
        is_eligible = (products >= self.scores[query_idx, -1]) & ~(
            self.skip_own_id & (ids == self.queries.ids[query_idx])
        )
        affected_rows = np.unique(query_idx[is_eligible])
        query_idx = np.concatenate(
            (np.repeat(affected_rows, self.k), query_idx[is_eligible])
        )
        scores = np.append(self.scores[affected_rows], products[is_eligible])
        ids = np.append(self.ids[affected_rows], ids[is_eligible])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k_idx = order[
            query_idx[order].searchsorted(affected_rows)[:, None] + np.arange(self.k)
        ]
        self.scores[affected_rows], self.ids[affected_rows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

    def run(self) -> pa.Table:
        for bucket in self.vectors.buckets():
            max_scores = np.maximum(
                self.queries.lengths * self.vectors.lengths[bucket.start], 0.5
            )
            min_cosines = self.scores[:, -1] / max_scores - _TOLERANCE
            if np.all(min_cosines > 1):
                break
            use_coords = min_cosines >= _COORDINATE_PRUNING_MIN_COSINE
            for prune, query_mask in (
                (self._by_length, ~use_coords),
                (self._by_coordinates, use_coords & (min_cosines <= 1)),
            ):
                if query_mask.any():
                    for matches in prune(
                        np.flatnonzero(query_mask), min_cosines[query_mask], bucket
                    ):
                        self._admit(*matches)
        query_idx, rank_idx = np.nonzero(self.scores != _SENTINEL_SCORE)
        return pa.table(
            {
                "query_id": self.queries.ids[query_idx],
                "vec_id": self.ids[query_idx, rank_idx],
                "score": self.scores[query_idx, rank_idx],
            }
        )


def search_tile(
    queries: pa.Table, vectors: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top `k` matches in one shard of vectors for each query in one block."""
    dims = [
        table["vector"].combine_chunks().value_lengths().to_numpy()
        for table in (queries, vectors)
    ]
    max_dim = np.concatenate(dims).max(initial=1)
    shard = _Vectors(vectors, max_dim)
    batches = (
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, len(queries) or 1, _QUERIES_AT_ONCE)
    )
    return pa.concat_tables(
        _TopKSearch(_Vectors(batch, max_dim), shard, k, skip_own_id).run()
        for batch in batches
    )


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    return df.filter(F.col("id").isNotNull() & ~F.exists("vector", F.isnull))


def _count_components(df: DataFrame) -> int:
    """Count the values in `df`, including ids, once all vectors are padded to the same dimension."""
    return df.agg(F.count("*") * F.max(F.size("vector") + 1)).first()[0] or 0


def _replicate_to_tiles(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row to a hash partition and replicate it for every partition of the other side."""
    partition_id = F.pmod(F.hash("id", "vector"), F.lit(num_partitions)).alias(
        partition_column
    )
    return df.select(
        "*",
        partition_id,
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_column),
    )


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    components_per_block: int = COMPONENTS_PER_BLOCK,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Find the top `k` `vectors` (`vec_id`, `vector`) by inner product for each query (`query_id`, `vector`).

    Vectors hold integers. The result has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties go
    to the smaller id, and a query with fewer than `k` candidates returns them all. Neither side is
    broadcast: each task searches one bounded shard for one bounded block of queries. Shards are
    hash-partitioned, so each has high-norm vectors with which to prune its low-norm ones.

    Rows with a null id, vector or component are dropped. Lower-dimensional vectors are zero-padded.
    Duplicate candidate rows count separately, and query rows with the same id share one ranking. If
    either input is empty, so is the result. Inner products that may overflow 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _select_valid_vectors(queries, "query_id").distinct()
    vectors = _select_valid_vectors(vectors, "vec_id")
    num_blocks = max(1, math.ceil(_count_components(queries) / components_per_block))
    num_shards = parcels.bucket_count(
        vectors.sparkSession, _count_components(vectors), components_per_shard
    )
    grouped_queries = _replicate_to_tiles(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    grouped_vectors = _replicate_to_tiles(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    matches = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        lambda block, shard: search_tile(block, shard, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
