"""Vectorised 64-bit hashing of byte ranges and words in batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.support import arrays

# The increment and the multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_CHUNKS_PER_BATCH = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return mix64(first * _STEP + second)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read eight bytes as a uint64 at every offset up to and including `len(data)`, padding with zeros."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range of `data`. Hashes depend only on content, not position."""
    windows = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    for batch in arrays.chunk_slices(
        arrays.lengths_to_offsets(chunk_counts), _CHUNKS_PER_BATCH
    ):
        chunk_idx = arrays.concat_ranges(0, chunk_counts[batch])
        offsets = arrays.lengths_to_offsets(chunk_counts[batch])
        chunks = windows[np.repeat(starts[batch], chunk_counts[batch]) + 8 * chunk_idx]
        chunks[offsets[1:] - 1] &= _LOW_BYTE_MASKS[
            lengths[batch] - 8 * (chunk_counts[batch] - 1)
        ]
        prefix_sums = np.cumsum(
            mix64(chunks + (chunk_idx + 1).view(np.uint64) * _STEP)
        )[offsets[1:] - 1]
        hashes[batch] = combine_hashes(
            lengths[batch].astype(np.uint64), np.diff(prefix_sums, prepend=np.uint64(0))
        )
    return hashes


def find_words(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, lengths and per-text counts. A word is a maximal run of `in_word` within a text."""
    continues_word = np.zeros(len(in_word) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    return starts, last_indices - starts + 1, np.diff(np.searchsorted(starts, offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count per text.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    data, offsets = arrays.byte_view(pc.ascii_lower(texts))
    starts, lengths, counts = find_words(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return hash_ranges(data, starts, lengths), counts
