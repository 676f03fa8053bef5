"""Deterministic pseudo-random values derived from row keys.

`rand(seed)` and `sample` depend on partitioning and row order, so they can select different
rows after a repartition or task retry. A seeded hash of the key is stable across both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
HASH_RANGE = 2**62


def uniform_hash(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniformly distributed integer in [0, `HASH_RANGE`).

    Different salts produce independent values.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 2)


def uniform(salt: str, *keys: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniformly distributed double in [0, 1)."""
    # Truncate to a double's 53 bits of precision first, so the result never rounds up to 1.
    return F.shiftright(uniform_hash(salt, *keys, seed=seed), 9) / float(2**53)
