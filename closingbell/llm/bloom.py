"""Blocked Bloom filters over a vocabulary, sharded by word length, and word hashes that update incrementally on edits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closingbell.llm.hashing import mix
from closingbell.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    string_bytes,
)

BLOCK_BYTES = 8

_BITS_PER_WORD = 6
# Longer words have more edits to probe, so sizing by letter count gives them sparser filters.
_LETTERS_PER_BLOCK = 12


@dataclass(frozen=True)
class Shards:
    """Shard layout: the sorted word `lengths` and the `offsets` of their filters in one array of 64-bit blocks."""

    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_counts_by_length: Mapping[int, int]) -> Shards:
        lengths, word_counts = (
            np.array(sorted(word_counts_by_length.items()), np.int64).reshape(-1, 2).T
        )
        return cls(
            lengths, lengths_to_offsets(lengths * word_counts // _LETTERS_PER_BLOCK + 1)
        )

    def extents(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filter's start block and block count for each of `lengths`; the count is 0 for unseen lengths."""
        starts, ends = (
            self.offsets[np.searchsorted(self.lengths, lengths, side)]
            for side in ("left", "right")
        )
        return starts, ends - starts

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return the minimum and maximum word length covered by a range of blocks."""
        return tuple(
            self.lengths[
                np.searchsorted(self.offsets, [blocks[0], blocks[-1]], "right") - 1
            ].tolist()
        )


def get_block_indices(
    hashes: np.ndarray, start_blocks: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Map each hash to a block of its filter. All its bits are in that block, so a probe needs one memory read."""
    return start_blocks + (mix(hashes) >> 1).view(np.int64) % block_counts


def get_bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = mix(~hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(_BITS_PER_WORD):
        masks |= np.uint64(1) << (mixed >> 6 * i & 63)
    return masks.view(np.int64)


class WordCodePoints:
    """Flattened code points of an array of words, each with its `word` index, `position` and word `length`.

    A word's hash is the sum of its code points, each multiplied by a pseudorandom factor for its position.
    """

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        text = string_bytes(words)[0].tobytes().decode()
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        self.word, self.position = segment_ids(self.lengths), concat_ranges(
            0, self.lengths
        )
        self.length, self.factor = self.lengths[self.word], mix(self.position)
        self.hashes = self._from_here(self.factor)[self.position == 0]

    def edits(
        self, alphabet: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield (replacement, code point indices, edited word hashes) for deletion ("") and each letter of `alphabet`.

        At most one edit links any pair of words: a deletion only removes the first letter of a run of equal letters,
        and a substitution only increases the code point.
        """
        word_hashes = self.hashes[self.word]
        shifted_suffix_hashes = self._from_here(
            mix(self.position - 1)
        ) - self.codes * mix(self.position - 1)
        indices = np.flatnonzero(
            (self.position == 0) | (self.codes != np.roll(self.codes, 1))
        )
        yield "", indices, (
            word_hashes - self._from_here(self.factor) + shifted_suffix_hashes
        )[indices]
        hashes_without_letter = word_hashes - self.codes * self.factor
        for code_point in alphabet:
            indices = np.flatnonzero(self.codes < code_point)
            yield chr(code_point), indices, hashes_without_letter[
                indices
            ] + code_point * self.factor[indices]

    def _from_here(self, factors: np.ndarray) -> np.ndarray:
        """Return the inclusive suffix sums of the code points weighted by `factors`, within each word."""
        prefix_sums = np.cumsum(self.codes * factors)
        return (
            prefix_sums[np.cumsum(self.lengths) - 1][self.word]
            - prefix_sums
            + self.codes * factors
        )
