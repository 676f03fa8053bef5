"""Size-aware broadcast join helpers. Above the size limits, callers fall back to shuffle joins."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime.frames import collect_table, create_local_dataframe
from tillwatch.runtime.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
BLOOM_FILTER_WORDS = 2**22

_ROW_OVERHEAD_BYTES = 32
# Keeps the Bloom filter's false positive rate below 20%.
_MAX_KEYS_PER_WORD = 16


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of `df` is at most `max_bytes`.

    Estimating the size scans `df`, so it should be materialized or cheap to compute.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df


def _bloom_word_and_bits(keys: tuple[str, ...], words: int) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask in a Bloom filter of `words` 64-bit words."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({key_hash}, {words})"), F.expr(bit_mask)


def narrow_to(
    df: DataFrame, keys_df: DataFrame, *keys: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Drop most rows whose key is not in `keys_df`, without shuffling `df`.

    This is only a prefilter for a later exact join or filter. The keys are broadcast as a Bloom
    filter of at most `words` 64-bit words, with three bits per key. If they exceed its capacity,
    `df` is returned unchanged. Rows with the same key are kept or dropped together, and null is
    treated as a regular key.
    """
    if keys_df.count() > words * _MAX_KEYS_PER_WORD:
        return df
    word_index, bit_mask = _bloom_word_and_bits(keys, words)
    bloom_df = keys_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("word"))
        & (F.col("bits").bitwiseAND(bit_mask) == bit_mask),
        "semi",
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized `df`, without shuffling it, into rows whose `key` may be in `keys_df` and the rest.

    Only the first DataFrame needs an exact join. Uses the same Bloom filter as `narrow_to`, but as a
    scalar, so both outputs are plain scans. A more saturated filter adds more false positives to the first.
    """
    word_index, bit_mask = _bloom_word_and_bits((key,), words)
    nonzero_words = collect_table(
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask)), "words of a filter", words
    )
    while words % 2 == 0 and words > len(nonzero_words):
        words //= 2
    bloom = np.zeros(words, np.int64)
    np.bitwise_or.at(
        bloom, nonzero_words[0].to_numpy() % words, nonzero_words[1].to_numpy()
    )
    bloom_df = materialize(
        create_local_dataframe(
            df.sparkSession, [{"bloom": bloom}], "bloom array<bigint>"
        ),
        "filter",
    )
    word_index, bit_mask = _bloom_word_and_bits((key,), words)
    might_contain = (
        F.get(bloom_df.scalar(), word_index.cast("int"))
        .bitwiseAND(bit_mask)
        .eqNullSafe(bit_mask)
    )
    return df.filter(might_contain), df.filter(~might_contain)


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on `key` using null-safe equality, keeping only the left key column."""
    right = right.withColumnRenamed(key, "right_key")
    return left.join(right, F.col(key).eqNullSafe(F.col("right_key")), how).drop(
        "right_key"
    )
