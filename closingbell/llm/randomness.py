"""Stateless random number generation. A sample depends only on its key, not on the task or batch that computes it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from closingbell.llm.hashing import mix


@dataclass(frozen=True)
class Streams:
    """One random stream per 64-bit key. Each always yields the same sample; use `branch` to derive new streams."""

    keys: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> Streams:
        return Streams(self.keys[indices])

    def branch(self, *salts: int | np.ndarray) -> Streams:
        keys = self.keys
        for salt in salts:
            keys = mix(keys) + np.asarray(salt).astype(np.uint64)
        return Streams(keys)

    def uniform(self) -> np.ndarray:
        """Sample uniformly from the open interval (0, 1)."""
        return ((mix(self.keys) >> 12) + 0.5) * 2.0**-52

    def normal(self) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.branch(0).uniform())) * np.cos(
            2 * np.pi * self.branch(1).uniform()
        )

    def gamma(self, shape: np.ndarray) -> np.ndarray:
        """Sample gamma variates by Marsaglia-Tsang at `shape + 1`, then scale down so that any positive shape works."""
        samples = np.empty(len(shape))
        pending = np.arange(len(shape))
        attempt = 0
        while len(pending):
            attempt += 1
            rng = self[pending].branch(attempt)
            center = shape[pending] + 2 / 3
            normal = rng.branch(0).normal()
            cube = np.maximum(1 + normal / np.sqrt(9 * center), 1e-100) ** 3
            samples[pending] = center * cube
            pending = pending[
                np.log(rng.branch(1).uniform())
                >= normal**2 / 2 + center * (1 - cube + np.log(cube))
            ]
        return samples * self.branch(0).uniform() ** (1 / shape)
