"""Vectorized 64-bit hashing of numeric and string arrays, deterministic across machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from closingbell.llm.ragged import concat_ranges, segment_sums, string_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to `0 .. num_buckets - 1`, using the high bits to preserve sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string in 8-byte chunks. Nulls are treated as empty strings."""
    data, offsets = string_bytes(strings)
    lengths = np.diff(offsets)
    chunk_counts = np.maximum((lengths + 7) >> 3, 1)
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(offsets[1:], chunk_counts) - starts
    sliding_windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    chunks = sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return segment_sums(mix(mix(chunks) + remaining.view(np.uint64)), chunk_counts)
