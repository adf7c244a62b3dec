"""Minimal perfect hashing using hash-and-displace: maps n distinct keys one-to-one to the slots 0 .. n - 1.

Keys are partitioned into small buckets, processed largest first. Each bucket is assigned the first pilot value that
maps all its keys to free slots. Single-key buckets store a remaining slot directly. A lookup reads only one pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from closingbell.llm.hashing import assign_buckets, mix
from closingbell.llm.ragged import lengths_to_offsets

_KEYS_PER_BUCKET = 2


def pilot_count(num_keys: int) -> int:
    return num_keys // _KEYS_PER_BUCKET + 1


def get_pilot_indices(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the pilot index of each hash in a table of `num_keys` keys."""
    return assign_buckets(hashes, pilot_count(num_keys))


def get_slots(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the slot of each hash, given its pilot. A hash outside the key set maps to an arbitrary key's slot."""
    return np.where(
        pilots < 0, ~pilots, assign_buckets(mix(hashes + mix(pilots)), num_keys)
    )


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map each hash to a unique slot. `hashes` must be distinct, well-mixed 64-bit values."""
    num_keys = len(hashes)
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        raise ValueError("A perfect hash needs distinct keys")
    bucket_sizes = np.bincount(
        get_pilot_indices(sorted_hashes, num_keys), minlength=pilot_count(num_keys)
    )
    starts = lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), np.int32)
    is_free = np.ones(num_keys, bool)

    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        pilot_values = count()
        while len(pending):
            pilots[pending] = next(pilot_values)
            slots = get_slots(
                sorted_hashes[starts[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates], return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse].reshape(-1, size) == 1).all(axis=1)
            ]
            is_free[slots[placed]] = False
            pending = np.delete(pending, placed)
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
