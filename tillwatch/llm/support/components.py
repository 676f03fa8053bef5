"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, followed by a join whose
skewed partitions Spark can split. This scales even when one component holds most of the nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.support.skew import prepare_for_skew_join
from tillwatch.llm.support.workspace import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents = (
        edges.groupBy("high")
        .agg(F.min("low").alias("parent"))
        .withColumnRenamed("high", "low")
    )
    return edges.join(prepare_for_skew_join(parents), "low", "left").select(
        "high", F.coalesce("parent", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(prepare_for_skew_join(parents), "high")
        .select(child, "parent")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_child)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_child) = 1 AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `doc_id` to `component_id`, the smallest id in its connected component.

    `pairs` is an edge list with two id columns. The smallest id of each component gets no output row.
    """
    ordered_pairs = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = workspace.store(ordered_pairs.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")
