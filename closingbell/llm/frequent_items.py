"""Mergeable Misra-Gries summaries, based on Agarwal, Cormode, Huang, Phillips, Wei and Yi (2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from closingbell.llm.ragged import run_boundaries, segment_sums


@dataclass(frozen=True)
class FrequencySummary:
    """Sorted `keys` and their `counters`, which undercount by at most `error`. Missing keys have a counter of 0."""

    keys: np.ndarray
    counters: np.ndarray
    error: int = 0

    def merge(self, other: FrequencySummary, capacity: int) -> FrequencySummary:
        """Sum the counters by key, then decrement them all equally until at most `capacity` remain.

        Each unit of error removes more than `capacity` from the total count. For a total count M, the error is
        therefore at most M / (capacity + 1), regardless of merge order.
        """
        keys = np.concatenate([self.keys, other.keys])
        counters = np.concatenate([self.counters, other.counters])
        order = np.argsort(keys, kind="stable")
        bounds = run_boundaries(keys[order])
        keys = keys[order[bounds[:-1]]]
        counters = segment_sums(counters[order], np.diff(bounds))
        decrement = (
            int(np.partition(counters, -capacity - 1)[-capacity - 1])
            if len(keys) > capacity
            else 0
        )
        keep_mask = counters > decrement
        return FrequencySummary(
            keys[keep_mask],
            counters[keep_mask] - decrement,
            self.error + other.error + decrement,
        )

    def candidates(self, threshold: int) -> np.ndarray:
        """Return keys that may occur at least `threshold` times, with no false negatives if `error < threshold`."""
        return self.keys[self.counters + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that keeps the error below `threshold` for a summary of `total_count` items."""
    return total_count // threshold + 1
