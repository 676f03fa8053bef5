"""Partition counts for iterative training, based only on data size so models are reproducible across clusters."""

import math

_MIN_PARTITIONS = 2
_MAX_PARTITIONS_FOR_PARALLELISM = 8


def partition_count(row_count: int, target_rows: int, max_rows: int) -> int:
    """Aim for `target_rows` per partition, exceeding the parallelism cap only to keep each within `max_rows`."""
    return max(
        _MIN_PARTITIONS,
        min(_MAX_PARTITIONS_FOR_PARALLELISM, math.ceil(row_count / target_rows)),
        math.ceil(row_count / max_rows),
    )
