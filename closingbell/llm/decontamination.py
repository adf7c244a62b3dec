"""Detect benchmark contamination in documents with word-level Wu-Manber multi-pattern search.

The patterns are all word n-grams of the benchmark items. The search looks up the last block of words of each
text window in a shift table, which gives the distance the window can advance without skipping a match.
When the shift is zero, the block's hash selects a bucket of candidate patterns, which are verified word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from closingbell.llm.hashing import GOLDEN_RATIO_64, assign_buckets
from closingbell.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from closingbell.llm.tables import stored
from closingbell.llm.texts import LETTERS_AND_DIGITS, map_text_chunks, split_words

DEFAULT_WINDOW_SIZE = 10
SLICE_BYTES = 8 << 20

_MATCHES_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"
_MAX_BLOCK_SIZE = 3
_WORDS_PER_CURSOR = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Search the full text of `docs` (doc_id, text) for every `window`-word n-gram in `benchmark` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    `window` is a single pattern. Each document gets `n_words`, the sorted zero-based positions of its matched
    words in `hit_words`, and the matching `item_ids`, sorted as strings.

    The benchmark is sent to the executors in slices of at most `slice_bytes` of text (a larger item gets its own
    slice), and the documents are scanned once per slice. Document text is never shuffled.

    In both inputs, null and empty texts have no words and duplicate rows count once. An item with a null id still
    matches but is omitted from `item_ids`. An empty benchmark matches nothing, and empty `docs` returns no rows.
    Other columns are ignored.
    """
    versioned_docs = docs.select("doc_id", "text", xxhash64("text").alias("version"))
    slice_results = [
        stored(
            versioned_docs.select("doc_id", "version", matches.alias("found")),
            "benchmark-hits",
        )
        for matches in _iter_match_columns(benchmark, window, slice_bytes)
    ]

    def union_arrays(name: str) -> Column:
        return sort_array(
            array_distinct(flatten(collect_set(col("found")[name])))
        ).alias(name)

    by_document = reduce(DataFrame.union, slice_results).groupBy("doc_id", "version")
    merged = by_document.agg(
        F.max("found.n_words").alias("n_words"),
        union_arrays("hit_words"),
        union_arrays("item_ids"),
    )
    return merged.drop("version")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match, preserving all columns and without shuffling `docs`."""
    for slice_index, matches in enumerate(
        _iter_match_columns(benchmark, window, slice_bytes)
    ):
        # Materialize the result of earlier slices so that a task holds only one slice in memory at a time.
        docs = (stored(docs, "decontaminated") if slice_index else docs).filter(
            size(matches["hit_words"]) == 0
        )
    return docs


def _iter_match_columns(
    benchmark: DataFrame, window: int, slice_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark slice that computes the slice's matches in `text`."""
    if window < 1:
        raise ValueError("A window has at least one word")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    item_hash = xxhash64("item_id", "text")
    total_bytes = F.sum(octet_length("text"))

    def get_max_splittable_bytes(num_slices: int) -> int:
        slice_sizes = items.groupBy(pmod(item_hash, lit(num_slices))).agg(
            total_bytes.alias("size"), count("text").alias("items")
        )
        return slice_sizes.filter(col("items") > 1).agg(F.max("size")).first()[0] or 0

    num_slices = 1
    while (largest_bytes := get_max_splittable_bytes(num_slices)) > slice_bytes:
        num_slices = math.ceil(num_slices * min(1.1 * largest_bytes / slice_bytes, 4))
    for slice_index in range(num_slices):
        slice_items = items.filter(
            pmod(item_hash, lit(num_slices)) == slice_index
        ).toArrow()
        if len(slice_items) or slice_index == 0:
            yield map_text_chunks(
                _BenchmarkIndex(slice_items, window), _MATCHES_SCHEMA, "text"
            )


class _BenchmarkIndex:
    """Dictionary-encoded benchmark items, with one search table per pattern length so short items don't limit shifts."""

    def __init__(self, items: pa.Table, window: int):
        words, lengths = split_words(items["text"], LETTERS_AND_DIGITS)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        self.tables = []
        widths = np.minimum(lengths, window)
        for width in set(widths.tolist()) - {0}:
            window_counts = np.where(widths == width, lengths - width + 1, 0)
            windows = _sliding_windows(encoded.indices.to_numpy(), width)[
                concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)
            ]
            self.tables.append(WuManber(windows, segment_ids(window_counts)))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, lengths = split_words(texts, LETTERS_AND_DIGITS)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        word_to_text = segment_ids(lengths)
        hit_mask = np.zeros(len(word_ids), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for table in self.tables:
            starts, pattern_ids = table.search(word_ids)
            within_text = word_to_text[starts] == word_to_text[starts + table.width - 1]
            starts = starts[within_text]
            pattern_ids = pattern_ids[within_text]
            hit_mask[starts[:, None] + np.arange(table.width)] = True
            text_indices, text_pattern_ids = np.unique(
                np.column_stack([word_to_text[starts], pattern_ids]), axis=0
            ).T
            source_items, counts = table.sources_of(text_pattern_ids)
            text_item_pairs.append(
                np.column_stack([np.repeat(text_indices, counts), source_items])
            )

        text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs), axis=0
        ).T
        has_id = (
            self.item_ids.take(item_indices).is_valid().to_numpy(zero_copy_only=False)
        )
        item_ids = to_list_array(
            self.item_ids.take(item_indices[has_id]),
            np.bincount(text_indices[has_id], minlength=len(texts)),
        )
        hit_words = to_list_array(
            concat_ranges(0, lengths)[hit_mask],
            np.bincount(word_to_text[hit_mask], minlength=len(texts)),
        )
        return pa.StructArray.from_arrays(
            [lengths, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )


class WuManber:
    """Wu-Manber search tables for the equal-length patterns in `windows`. `sources` gives the source of each row."""

    def __init__(self, windows: np.ndarray, sources: np.ndarray):
        self.patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.sources = sources[np.argsort(pattern_ids)]
        self.source_offsets = lengths_to_offsets(np.bincount(pattern_ids))
        self.width = windows.shape[1]
        self.block = min(math.ceil(self.width / 3), _MAX_BLOCK_SIZE)

        max_shift = self.width - self.block + 1
        self.shifts = np.full(
            max(16 * len(self.patterns), 1 << 16),
            max_shift,
            np.min_scalar_type(max_shift),
        )
        for start in range(max_shift):
            self.shifts[self._slots(self.patterns[:, start : start + self.block])] = (
                max_shift - 1 - start
            )
        keys = self._keys(self.patterns)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping matches."""
        windows = _sliding_windows(symbols, self.width)
        starts = self.stops(symbols)
        keys = self._keys(windows[starts])
        left = np.searchsorted(self.keys, keys)
        right = np.searchsorted(self.keys, keys, side="right")
        starts = np.repeat(starts, right - left)
        pattern_ids = self.bucketed[concat_ranges(left, right - left)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return candidate start positions, where the shift is zero. Cursors scan separate segments in lockstep."""
        last_blocks = _sliding_windows(symbols, self.width)[:, -self.block :]
        cursors = np.arange(0, len(last_blocks), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(last_blocks))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def sources_of(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sources of the given patterns and the number of sources per pattern."""
        starts = self.source_offsets[pattern_ids]
        counts = self.source_offsets[pattern_ids + 1] - starts
        return self.sources[concat_ranges(starts, counts)], counts

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return assign_buckets(_hash_rows(blocks), len(self.shifts))

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Build each window's sort key: its last block's bucket, then a prefix hash to order large buckets."""
        return self._slots(windows[:, -self.block :]) << 31 | assign_buckets(
            _hash_rows(windows[:, : -self.block]), 1 << 31
        )


def _sliding_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    if len(symbols) < width:
        return np.empty((0, width), symbols.dtype)
    return np.lib.stride_tricks.sliding_window_view(symbols, width)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64) + 2) * GOLDEN_RATIO_64
    return hashes
