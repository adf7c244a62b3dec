"""Weighted sets of word shingles: shingling, consistent weighted sampling and weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from closingbell.llm.hashing import GOLDEN_RATIO_64, hash_strings, mix
from closingbell.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_boundaries,
    segment_sums,
)
from closingbell.llm.texts import LETTERS_AND_DIGITS, chunks, split_words

# One member of a weighted set.
MEMBER_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<f4")])

# Keeps rounding error in sums of float32 weights from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-6

_SAMPLING_BATCH_SIZE = 1024
# Well above the relative error of a draw computed in float32.
_ROUNDING_MARGIN = 1e-3


@dataclass(frozen=True)
class Shingles:
    """Sparse shingle counts for a batch of texts.

    `hashes` holds the sorted distinct shingle hashes, and `sizes` the number of consecutive members for each text.
    Each member has an index into `hashes` (`place`) and the `count` of that shingle in the text.
    """

    hashes: np.ndarray
    sizes: np.ndarray
    place: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
        """Shingle `texts`. A text under `width` words yields one shingle, hashed from its raw bytes if it has no words."""
        chunk_results = [
            _shingle_hashes(texts[chunk], width) for chunk in chunks(texts)
        ]
        occurrences, lengths = (
            np.concatenate(column) for column in zip(*chunk_results, strict=True)
        )
        hashes, inverse = np.unique(occurrences, return_inverse=True)
        members, counts = np.unique(
            segment_ids(lengths) << 32 | inverse, return_counts=True
        )
        return cls(
            hashes,
            np.bincount(members >> 32),
            (members & 0xFFFFFFFF).astype(np.int32),
            counts.astype(np.int32),
        )


def consistent_weighted_samples(
    members: np.ndarray, sizes: np.ndarray, num_samples: int, margin: float = 7
) -> np.ndarray:
    """Draw `num_samples` values from each weighted set using Ioffe's improved consistent weighted sampling (ICWS).

    The probability that two sets match on a sample equals their weighted Jaccard similarity. For each sample, a
    shingle's hash seeds r and c from Gamma(2, 1) and b from Uniform(0, 1). With t = floor(ln(weight) / r + b),
    the value is a hash of the (shingle, t) pair that minimizes a = c / exp(r * (t - b + 1)).

    Most draws are pruned. A set's minimum a is exponential with mean 1 / total weight, and every a has a lower
    bound of u * v / weight, where u and v are two of its underlying uniforms. Draws whose bound exceeds `margin`
    times that mean are skipped. If a sample has no draw below that cutoff, its set is resampled with twice the
    margin, so `margin` never affects the result.
    """
    min_a = np.full(len(sizes) * num_samples, np.inf, np.float32)
    values = np.zeros(len(min_a), np.uint64)
    set_ids = segment_ids(sizes)
    cutoffs = margin / segment_sums(members["weight"], sizes)
    multipliers = (mix(np.arange(3 * num_samples)).astype(np.uint32) | 1).reshape(
        3, num_samples
    )

    for start in range(0, len(members), _SAMPLING_BATCH_SIZE):
        batch = members[start : start + _SAMPLING_BATCH_SIZE]
        batch_set_ids = set_ids[start : start + _SAMPLING_BATCH_SIZE]
        seeds = mix(batch["shingle"] + np.arange(3, dtype=np.uint64)[:, None]).astype(
            np.uint32
        )
        member_idx, sample_idx = _find_sample_candidates(
            seeds, multipliers, batch["weight"] * cutoffs[batch_set_ids]
        )
        a, t = _draw_icws_values(
            seeds.take(member_idx, axis=1) * multipliers.take(sample_idx, axis=1),
            batch["weight"][member_idx],
        )
        output_idx = batch_set_ids[member_idx] * num_samples + sample_idx
        np.minimum.at(min_a, output_idx, a)
        min_idx = np.flatnonzero(a == min_a[output_idx])
        values[output_idx[min_idx]] = batch["shingle"][member_idx[min_idx]] + t[
            min_idx
        ].astype(np.int64).view(np.uint64)

    values = mix(values).reshape(-1, num_samples)
    needs_retry = min_a.reshape(-1, num_samples).max(axis=1) > cutoffs * (
        1 - _ROUNDING_MARGIN
    )
    if needs_retry.any():
        values[needs_retry] = consistent_weighted_samples(
            members[needs_retry[set_ids]], sizes[needs_retry], num_samples, 2 * margin
        )
    return values


def _find_sample_candidates(
    seeds: np.ndarray, multipliers: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (member, sample) indices where u * v may be within the member's limit, using the top 16 bits of each."""
    u = np.multiply.outer(seeds[0], multipliers[0])
    v = np.multiply.outer(seeds[1], multipliers[1])
    u >>= 16
    v >>= 16
    u *= v
    scaled_limits = np.minimum(limits * 2**32, 2**32 - 1).astype(np.uint32)
    flat_idx = np.flatnonzero(u <= scaled_limits[:, None])
    member_idx = flat_idx // u.shape[1]
    return member_idx, flat_idx - member_idx * u.shape[1]


def _draw_icws_values(
    bits: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a and t for `consistent_weighted_samples` from three rows of random bits.

    A sum of two exponentials is Gamma(2, 1), and either term's fraction of the sum is uniform and independent of it.
    The fraction from c is therefore reused as one of the two uniforms that generate r, and the fraction from r as b.
    """
    u, v, w = ((bits >> 9).view(np.int32).astype(np.float32) + 0.5) * np.float32(
        2.0**-23
    )
    rb, c_term = -np.log(u), -np.log(1 - v)
    c = c_term - np.log(w)
    r = rb + np.log(c / c_term)
    t = np.floor((np.log(weights) + rb) / r)
    return c_term * np.exp(-r * t), t


def lsh_band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each row's samples into `num_bands` equal bands and hash each band to one key."""
    hashes = mix(samples + np.arange(samples.shape[1], dtype=np.uint64))
    return (
        hashes.reshape(len(samples), num_bands, samples.shape[1] // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def build_filter_prefixes(
    members: np.ndarray, frequency: np.ndarray, sizes: np.ndarray, threshold: float
) -> pa.ListArray:
    """Return each set's prefix for prefix filtering: the shingles that could be the rarest shared with a similar set.

    Similar sets overlap by at least threshold / (1 + threshold) of their combined weight, and none of that overlap
    precedes their rarest shared shingle. The suffix weight from that shingle therefore bounds the other set's total
    weight, and this bound is returned as `reach`. Only the rarest `1 - threshold` of a set's weight can qualify.
    Each set's members must be sorted by shingle.
    """
    order = np.argsort(segment_ids(sizes) << 40 | frequency, kind="stable")
    relaxed_threshold = threshold - 10 * TOLERANCE
    weights = members["weight"][order].astype(np.float64)
    cumulative_weight = np.cumsum(weights)
    total_weight = np.repeat(segment_sums(weights, sizes), sizes)
    suffix_weight = (
        np.repeat(cumulative_weight[np.cumsum(sizes) - 1], sizes)
        - cumulative_weight
        + weights
    )
    max_match_weight = (
        suffix_weight * (1 + relaxed_threshold) / relaxed_threshold - total_weight
    )
    in_prefix = (max_match_weight >= relaxed_threshold * total_weight) & (
        frequency[order] > 1
    )
    columns = [
        members["shingle"][order][in_prefix].view(np.int64),
        max_match_weight[in_prefix].astype(np.float32),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["shingle", "reach"]),
        segment_sums(in_prefix, sizes),
    )


class WeightedJaccard:
    """Computes exact weighted Jaccard similarity between sets: the sum of minimum weights over the sum of maximums."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray):
        unique_shingles, self.place = np.unique(members["shingle"], return_inverse=True)
        self.weights = members["weight"].copy()
        self.sizes = sizes
        self.starts = lengths_to_offsets(sizes)
        self.masses = segment_sums(self.weights, sizes)
        self.spread = np.zeros(len(unique_shingles), np.float32)

    def similarities(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_slice = slice(*self.starts[probe : probe + 2])
        member_idx = concat_ranges(self.starts[candidates], self.sizes[candidates])
        self.spread[self.place[probe_slice]] = self.weights[probe_slice]
        overlap = segment_sums(
            np.minimum(self.spread[self.place[member_idx]], self.weights[member_idx]),
            self.sizes[candidates],
        )
        self.spread[self.place[probe_slice]] = 0
        return overlap / (self.masses[probe] + self.masses[candidates] - overlap)

    def links(
        self,
        cluster_ids: np.ndarray,
        is_probe: np.ndarray,
        get_candidate_mask: Callable[[int], np.ndarray],
        threshold: float,
    ) -> Iterator[tuple[int, int]]:
        """Compare each probe with its candidates and yield only the edges needed to merge clusters of similar sets."""
        cluster_ids = cluster_ids.copy()
        for probe in np.flatnonzero(is_probe):
            candidates = np.flatnonzero(
                get_candidate_mask(probe) & (cluster_ids != cluster_ids[probe])
            )
            if len(candidates):
                matched_ids = np.unique(
                    cluster_ids[
                        candidates[
                            self.similarities(probe, candidates)
                            >= threshold - TOLERANCE
                        ]
                    ]
                )
                yield from (
                    (cluster_ids[probe], matched_id) for matched_id in matched_ids
                )
                cluster_ids[np.isin(cluster_ids, matched_ids)] = cluster_ids[probe]


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, lengths = split_words(texts, LETTERS_AND_DIGITS)
    # Pad each text with zeros so that no shingle crosses into the next text.
    starts = lengths_to_offsets(lengths + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = hash_strings(words)
    padded_hashes[starts[:-1][lengths == 0]] = hash_strings(texts.filter(lengths == 0))
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[offset : offset + len(rolling_hashes)]
        )
    counts = np.maximum(lengths - width + 1, 1)
    return mix(rolling_hashes[concat_ranges(starts[:-1], counts)]), counts
