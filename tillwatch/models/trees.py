"""Vectorised inference for binary trees stored as a table of nodes.

A node has `tree_id`, `node_id` (0 for the root), `feature`, `threshold`, `left_id` and
`right_id`; the last four are null for a leaf. Rows at or below the threshold go left.

Scoring one row at a time against the whole forest, as MLlib does, causes a CPU cache miss at
almost every node. Instead, a batch of rows traverses one tree at a time, level by level.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime.frames import collect_table, to_matrix

# Enough for 256 complete trees of depth 15, at 40 bytes per node.
MAX_NODES = 2**24


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the elements at `indices`, which must be in bounds. Wrap mode is faster than bounds checking."""
    return array.take(indices, mode="wrap")


def _traverse_trees(
    features: np.ndarray,
    roots: np.ndarray,
    axes: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
    values: np.ndarray,
    depth: int,
) -> np.ndarray:
    num_rows = features.shape[1]
    flat_features = features.T.ravel()
    row_offsets = np.arange(num_rows) * len(features)
    total = np.zeros(num_rows)
    for root in roots:
        node = np.full(num_rows, root)
        for _ in range(depth):
            feature_indices = take_unchecked(axes, node)
            feature_indices += row_offsets
            goes_right = take_unchecked(
                flat_features, feature_indices
            ) > take_unchecked(thresholds, node)
            node += node
            node += goes_right
            node = take_unchecked(children, node)
        total += take_unchecked(values, node)
    return total / len(roots)


def _flatten_trees(
    nodes: DataFrame, features: list[str]
) -> dict[str, np.ndarray | int]:
    """Flatten the trees for `_traverse_trees`. Node n's `children` are at 2n and 2n+1; a leaf points to itself."""

    def to_global_id(name: str) -> Column:
        return F.expr(
            f"shiftleft(bigint(tree_id), 32) + coalesce({name}, node_id)"
        ).alias(name)

    indexed_nodes = nodes.select(
        *map(to_global_id, ("node_id", "left_id", "right_id")),
        (F.col("node_id") == 0).alias("is_root"),
        (F.array_position(F.lit(features), F.col("feature")) - 1).alias("axis"),
        "threshold",
        "value",
    )
    table = collect_table(indexed_nodes.fillna(0), "tree nodes", MAX_NODES).sort_by(
        "node_id"
    )
    node_ids, left, right, is_root, axes, thresholds, values = (
        column.to_numpy() for column in table.columns
    )
    children = np.searchsorted(node_ids, np.column_stack([left, right]))
    roots = np.flatnonzero(is_root)
    is_split = left != node_ids
    depth, level = 0, roots
    while is_split[level].any():
        depth = depth + 1
        level = children[level[is_split[level]]].ravel()
    return dict(
        roots=roots,
        axes=axes,
        thresholds=thresholds,
        children=children.ravel(),
        values=values,
        depth=depth,
    )


def _predict_masked_rows(
    mask: pa.Array, columns: Sequence[pa.Array], forest: dict[str, np.ndarray | int]
) -> pa.Array:
    predictions = _traverse_trees(
        to_matrix(column.filter(mask) for column in columns), **forest
    )
    return pc.replace_with_mask(
        pa.nulls(len(mask), pa.float64()), mask, pa.array(predictions)
    )


def mean_leaf_value(
    nodes: DataFrame, features: Mapping[str, Column], mask: Column | bool = True
) -> Column:
    """Return each row's leaf `value` averaged over all trees. `features` must not contain nulls.

    The result is null if there are no trees or `mask` excludes the row. Excluded rows skip traversal,
    which an enclosing `when` cannot guarantee: Spark evaluates Python UDFs before any condition.
    """
    forest = _flatten_trees(nodes, list(features))
    if len(forest["roots"]) == 0:
        return F.lit(None).cast("double")
    broadcast_forest = nodes.sparkSession.sparkContext.broadcast(forest)

    @F.arrow_udf("double")
    def walk_trees(*columns: pa.Array) -> pa.Array:
        return _predict_masked_rows(columns[0], columns[1:], broadcast_forest.value)

    return walk_trees(F.lit(mask), *features.values())
