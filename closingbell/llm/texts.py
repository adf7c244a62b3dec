"""Helpers for applying vectorized functions to a text column in bounded chunks and splitting texts into words."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from closingbell.llm.ragged import (
    to_string_array,
    run_boundaries,
    segment_sums,
    string_bytes,
)

_CHUNK_BYTES = 1 << 20


def _build_translation_table(allowed_ascii: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII characters not in `allowed_ascii` to spaces."""
    return bytes(
        code if code > 127 or chr(code) in allowed_ascii else ord(" ")
        for code in range(256)
    ).lower()


# Translation tables that define word characters. All three treat every non-ASCII character as a word character.
LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)
ALL_BUT_SPACE = bytes(range(256)).lower()


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the word count per text. Null texts have no words."""
    data, offsets = string_bytes(texts)
    word_lists = pc.ascii_split_whitespace(
        to_string_array(
            data.tobytes().translate(translation_table), offsets, pa.string()
        )
    )
    return drop_empty_strings(
        word_lists.flatten(), word_lists.value_lengths().to_numpy()
    )


def drop_empty_strings(
    strings: pa.Array, lengths: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop empty strings from a flattened ragged array and return it with the updated segment lengths."""
    non_empty = pc.binary_length(strings).to_numpy() > 0
    return strings.filter(non_empty), segment_sums(non_empty, lengths)


def chunks(
    values: pa.Array, chunk_bytes: int = _CHUNK_BYTES, row_overhead: int = 0
) -> list[slice]:
    """Split a string or binary column into row slices of at most `chunk_bytes` bytes plus one value.

    Each row counts as its own size plus `row_overhead` bytes.
    """
    start_offsets = string_bytes(values)[1][:-1] + row_overhead * np.arange(len(values))
    return [
        slice(*bounds)
        for bounds in pairwise(run_boundaries(start_offsets // chunk_bytes))
    ]


def release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks, and the allocators would retain peak memory."""
    pa.default_memory_pool().release_unused()
    # The system pool wraps the C allocator, which NumPy and the tokenizer also use.
    pa.system_memory_pool().release_unused()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column one chunk at a time as an Arrow UDF, producing one value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield func(texts[chunk])
            del texts
        release_memory()

    return arrow_udf(map_batches, return_type)(text)
