"""Find spelling variants: words at edit distance 1 from a much more frequent word.

The vocabulary is inserted into blocked Bloom filters, one per word length, which are broadcast. Every word probes
the filters with its deletions and its substitutions by each letter in the alphabet; an insertion is covered by the
other word's deletion. Of those hundreds of edits, only the few that pass a filter are built as strings and
shuffled, and a join with the vocabulary removes the false positives. Bloom filters have no false negatives, so the
result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    make_valid_utf8,
    overlay,
    split,
    struct,
    when,
)

from closingbell.llm.bloom import (
    BLOCK_BYTES,
    WordCodePoints,
    Shards,
    get_bit_masks,
    get_block_indices,
)
from closingbell.llm.ragged import to_string_array, string_bytes
from closingbell.llm.tables import stored
from closingbell.llm.texts import LETTERS, chunks, split_words
from closingbell.operators.skew import salted_join
from closingbell.runtime import checkpoint_and_count, create_local_dataframe

# UTF-8 lead byte of the two-byte code points U+00C0 to U+00FF, and of no others.
_ACCENTED_LEAD_BYTE = 0xC3
_COUNT_CHUNK_BYTES = 8 << 20
_PROBE_CHUNK_BYTES = 64 << 10
_EDIT_SCHEMA = "word string, position bigint, letter string, n bigint"


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for grouping variants. A preferred form must be at least `dominance` times as frequent as its variant.

    `filter_bytes` caps the broadcast size. Larger filters are probed one block range at a time, using only the words
    relevant to that range.
    """

    min_letters: int = 5
    min_count: int = 3
    dominance: float = 2
    filter_bytes: int = 64 << 20

    def __post_init__(self):
        if self.dominance <= 1:
            raise ValueError(
                "dominance must exceed 1, or two words could be each other's form"
            )


_DEFAULT_CONFIG = SpellingConfig()


def group_spellings(
    docs: DataFrame, config: SpellingConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Return each `word` from `count_words` with its count `n`, neighbor count `n_near`, preferred `form` and `root`.

    The preferred form is the most frequent single-edit neighbor, with ties broken by code point order. If it does
    not meet the dominance threshold, `form` and `form_n` are null. Following forms transitively gives the root,
    which identifies the word's group.

    Null and empty texts have no words, and long texts and words are not truncated. Duplicate rows are counted each
    time, and empty input returns no rows. Only `text` is read, so other columns may be null or have any name.
    """
    words = stored(count_words(docs, config), "words")
    pairs = find_single_edit_pairs(words, config)
    # Include both directions of every pair, plus one row per word to retain words with no neighbors.
    edges = pairs.union(pairs.select("near", "near_n", "word", "n")).unionByName(
        words, allowMissingColumns=True
    )
    best_neighbor = F.min(
        when(isnotnull("near"), struct((-col("near_n")).alias("rank"), "near"))
    )
    neighbor_stats = edges.groupBy("word", "n").agg(
        count("near").alias("n_near"), best_neighbor.alias("best")
    )
    form = when(-col("best.rank") >= config.dominance * col("n"), col("best"))
    forms = neighbor_stats.select(
        "word",
        form["near"].alias("form"),
        "n",
        "n_near",
        (-form["rank"]).alias("form_n"),
    )
    forms = stored(forms, "forms")
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def extract_latin_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the runs of A-Z, a-z and U+00C0 to U+00FF, and the word count per text. Only A-Z is lowercased."""
    data, offsets = string_bytes(texts)
    keep_mask = (
        (data < 128)
        | (data == _ACCENTED_LEAD_BYTE)
        | (np.roll(data, 1) == _ACCENTED_LEAD_BYTE)
    )
    return split_words(
        to_string_array(
            np.where(keep_mask, data, np.uint8(ord(" "))), offsets, pa.binary()
        ),
        LETTERS,
    )


def count_words(docs: DataFrame, config: SpellingConfig = _DEFAULT_CONFIG) -> DataFrame:
    """Count words from `extract_latin_words`, keeping those with `min_letters` or more code points and `n` >= `min_count`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], _COUNT_CHUNK_BYTES):
                words, _ = extract_latin_words(batch["text"][chunk])
                counts = pc.value_counts(
                    words.filter(
                        pc.greater_equal(pc.utf8_length(words), config.min_letters)
                    )
                )
                yield pa.record_batch(counts.flatten(), ["word", "n"])

    counts = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        count_batches, "word string, n bigint"
    )
    return (
        counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= config.min_count)
    )


def find_single_edit_pairs(
    words: DataFrame, config: SpellingConfig = _DEFAULT_CONFIG
) -> DataFrame:
    """Return one row (word, n, near, near_n) per pair that differs by one inserted, deleted or substituted code point.

    `words` (word, n) must contain distinct, non-empty words, which may be in any script.
    """
    spark = words.sparkSession
    length = F.length("word")
    shards = Shards.of(dict(words.groupBy(length).count().collect()))
    letters = (
        words.select(explode(array_distinct(split("word", "")))).distinct().collect()
    )
    alphabet = np.array(sorted(ord(letter) for (letter,) in letters), np.uint64)
    filter_blocks = stored(_build_filter_blocks(words, shards), "filters")

    candidate_edits = [create_local_dataframe(spark, [], _EDIT_SCHEMA)]
    all_blocks = range(shards.offsets[-1])
    step = math.ceil(config.filter_bytes / BLOCK_BYTES)
    for block_range in (
        all_blocks[start : start + step] for start in all_blocks[::step]
    ):
        block_rows = filter_blocks.filter(
            col("block").between(block_range[0], block_range[-1])
        ).toArrow()
        bits = np.zeros(len(block_range), np.int64)
        bits[block_rows["block"].to_numpy() - block_range.start] = block_rows[
            "bits"
        ].to_numpy()
        broadcast_bits, (min_length, max_length) = spark.sparkContext.broadcast(
            bits
        ), shards.lengths_in(block_range)
        # Probing is expensive even for a small word table, so repartition to spread it across all tasks.
        probe_words = words.filter(length.between(min_length, max_length + 1))
        repartitioned = probe_words.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "word"
        )
        candidate_edits.append(
            stored(
                repartitioned.mapInArrow(
                    _make_filter_probe(shards, alphabet, block_range, broadcast_bits),
                    _EDIT_SCHEMA,
                ),
                "edits",
            )
        )
        broadcast_bits.destroy()

    edited_word = overlay("word", "letter", col("position").cast("int") + 1, 1).alias(
        "near"
    )
    candidate_pairs = reduce(DataFrame.union, candidate_edits).select(
        "word", "n", edited_word
    )
    vocabulary = words.select(col("word").alias("near"), col("n").alias("near_n"))
    return candidate_pairs.join(vocabulary.hint("merge"), "near").select(
        "word", "n", "near", "near_n"
    )


def _build_filter_blocks(words: DataFrame, shards: Shards) -> DataFrame:
    """Return the `bits` of every non-empty Bloom filter `block`."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, code_points in _iter_letter_chunks(batches):
            blocks = get_block_indices(
                code_points.hashes, *shards.extents(code_points.lengths)
            )
            yield pa.record_batch(
                {"block": blocks, "bits": get_bit_masks(code_points.hashes)}
            )

    word_masks = words.select("word").mapInArrow(
        hash_words, "block bigint, bits bigint"
    )
    return word_masks.groupBy("block").agg(bit_or("bits").alias("bits"))


def _make_filter_probe(
    shards: Shards, alphabet: np.ndarray, block_range: range, broadcast_bits: Broadcast
):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edits that hash into `block_range` and pass the Bloom filter."""
        for words, code_points in _iter_letter_chunks(batches):
            deletion_extents, substitution_extents = shards.extents(
                code_points.length - 1
            ), shards.extents(code_points.length)
            matches = []
            for letter, indices, hashes in code_points.edits(alphabet):
                shard_start, shard_size = (
                    column[indices]
                    for column in (substitution_extents if letter else deletion_extents)
                )
                block = (
                    get_block_indices(hashes, shard_start, np.maximum(shard_size, 1))
                    - block_range.start
                )
                missing_bits = get_bit_masks(hashes) & ~broadcast_bits.value.take(
                    block, mode="clip"
                )
                indices = indices[
                    (missing_bits == 0)
                    & (shard_size > 0)
                    & (block >= 0)
                    & (block < len(block_range))
                ]
                edits = {
                    "position": code_points.position[indices],
                    "letter": pa.repeat(letter, len(indices)),
                }
                source_words = words.take(code_points.word[indices])
                matches.append(
                    pa.record_batch(
                        {"word": source_words["word"], **edits, "n": source_words["n"]}
                    )
                )
            yield from pa.Table.from_batches(matches).combine_chunks().to_batches()

    return probe


def _iter_letter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordCodePoints]]:
    for batch in batches:
        for chunk in chunks(batch["word"], _PROBE_CHUNK_BYTES):
            yield batch[chunk], WordCodePoints(batch["word"][chunk])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer jumping.

    Each pass doubles the number of hops followed. Word counts increase along a chain, so chains are short.
    """
    roots = forms.filter(isnotnull("form")).select("word", col("form").alias("root"))
    num_updated = True
    while num_updated:
        joined = salted_join(roots, roots.toDF("root", "further"), ["root"], "left")
        joined, num_updated = checkpoint_and_count(
            joined, isnotnull("further").cast("int")
        )
        roots = joined.select("word", coalesce("further", "root").alias("root"))
    return roots
