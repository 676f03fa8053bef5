"""Exact quantiles and histograms of a numeric column, without sorting it.

These functions run multiple aggregation passes, so their input should be materialized.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.conditions import any_of
from tillwatch.runtime.frames import collect_records, create_local_dataframe

HISTOGRAM_BINS = 10
SEARCH_BUCKETS = 2**14

_HISTOGRAM_SCHEMA = "bin int, bin_start double, bin_end double, label string"


@dataclass(frozen=True)
class ValueRange:
    """A range of `count` values from `least` to `greatest`. `below` is the number of smaller values."""

    below: int
    count: int
    least: float | int | None
    greatest: float | int | None

    @classmethod
    def of(cls, df: DataFrame, value: Column) -> Self:
        """Compute the range of all non-null values. Raises ValueError if it is not finite."""
        count, min_value, max_value = df.agg(
            F.count(value), F.min(value), F.max(value)
        ).first()
        if count and not math.isfinite(max_value - min_value):
            raise ValueError(
                f"Values from {min_value} to {max_value} cannot be cut into equal parts"
            )
        return cls(0, count, min_value, max_value)


def _split_into_buckets(
    df: DataFrame, value: Column, ranges: Sequence[ValueRange], buckets: int
) -> list[ValueRange]:
    """Split each of the disjoint `ranges` into equal-width buckets in one pass, omitting empty buckets."""
    in_range = [value.between(r.least, r.greatest) for r in ranges]
    bucket_ids = [
        F.width_bucket(value - r.least, F.lit(0), F.lit(r.greatest - r.least), buckets)
        for r in ranges
    ]
    parent = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(in_range))
    )
    bucket_stats = (
        df.filter(any_of(in_range))
        .groupBy(
            parent.alias("parent"),
            F.coalesce(*map(F.when, in_range, bucket_ids)).alias("bucket"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    subranges = []
    rank_offsets = [r.below for r in ranges]
    for bucket in sorted(
        collect_records(bucket_stats, "buckets"), key=lambda bucket: bucket["least"]
    ):
        subranges.append(
            ValueRange(
                rank_offsets[bucket["parent"]],
                bucket["count"],
                bucket["least"],
                bucket["greatest"],
            )
        )
        rank_offsets[bucket["parent"]] += bucket["count"]
    return subranges


def values_at_ranks(
    df: DataFrame,
    value: Column,
    full_range: ValueRange,
    ranks: Sequence[int],
    buckets: int = SEARCH_BUCKETS,
) -> list[ValueRange]:
    """Return the value at each zero-based ascending rank, as a range that includes its ties.

    `full_range` must cover all values. Each pass counts values per bucket, and the next pass refines
    only the buckets containing a requested rank. Three passes isolate one of a trillion uniformly
    distributed values. Ties are only counted, never collected.
    """
    ranges = [full_range] * len(ranks)
    while unresolved := list({r for r in ranges if r.least < r.greatest}):
        resolved = [r for r in ranges if r not in unresolved]
        subranges = sorted(
            resolved + _split_into_buckets(df, value, unresolved, buckets),
            key=lambda r: r.below,
        )
        ranges = [
            subranges[bisect_right(subranges, rank, key=lambda r: r.below) - 1]
            for rank in ranks
        ]
    return ranges


@dataclass(frozen=True)
class QuantileCutoff:
    """A quantile of `count` values. `below` is the number of values strictly less than `value`."""

    count: int
    value: float | None
    below: int


def quantile(df: DataFrame, name: str, level: Fraction) -> QuantileCutoff:
    """Compute the exact quantile of column `name`, interpolating linearly between adjacent values."""
    full_range = ValueRange.of(df, F.col(name))
    if full_range.count == 0:
        return QuantileCutoff(0, None, 0)
    position = level * (full_range.count - 1)
    lower, upper = values_at_ranks(
        df, F.col(name), full_range, [math.floor(position), math.ceil(position)]
    )
    value = lower.least + float(position % 1) * (upper.least - lower.least)
    return QuantileCutoff(
        full_range.count, value, upper.below if value > lower.least else lower.below
    )


def _bin_edges(min_value: float, max_value: float, bins: int) -> list[Decimal]:
    # Use Decimal so that an amount exactly on an edge falls into the upper bin.
    start, end = Decimal(repr(min_value)), Decimal(repr(max_value))
    if start == end:
        start, end = start - Decimal("0.5"), end + Decimal("0.5")
    return [start + (end - start) * step / bins for step in range(bins + 1)]


def _round_bin_edge(edge: Decimal) -> Decimal:
    # Adding zero turns -0 into 0.
    return edge.quantize(Decimal("0.001"), ROUND_HALF_UP).normalize() + 0


def histogram(
    df: DataFrame,
    name: str,
    full_range: ValueRange | None = None,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram of column `name` between its min and max, with chart labels.

    Bins include their lower edge, and the last bin also includes its upper edge. Empty bins are kept;
    a column with no values produces no bins. Pass a precomputed `full_range` to save a scan.
    """
    value = F.col(name)
    full_range = full_range or ValueRange.of(df, value)
    edges = (
        _bin_edges(full_range.least, full_range.greatest, bins)
        if full_range.count
        else []
    )
    bin_records = [
        dict(
            bin=bin_number,
            bin_start=float(start),
            bin_end=float(end),
            label=f"{start:f} to {end:f}",
        )
        for bin_number, (start, end) in enumerate(
            pairwise(map(_round_bin_edge, edges)), start=1
        )
    ]
    bin_number = sum(
        ((value >= float(edge)).cast("int") for edge in edges[1:-1]), F.lit(1)
    )
    counts = df.filter(value.isNotNull()).groupBy(bin_number.alias("bin")).count()
    return (
        create_local_dataframe(df.sparkSession, bin_records, _HISTOGRAM_SCHEMA)
        .join(F.broadcast(counts), "bin", "left")
        .selectExpr(
            "bin", "bin_start", "bin_end", "coalesce(count, 0) AS count", "label"
        )
        .orderBy("bin")
    )
