"""Collocation mining: find phrases that occur far more often than the frequencies of their parts predict.

Nearly all n-grams in a corpus are rare, so they are pruned before being materialized as text or counted exactly.

1. Each block of documents sends short n-gram fingerprints to hash partitions. Each partition merges them into a
   Misra-Gries summary and tells the blocks which of their fingerprints are candidates. The summary's capacity exceeds
   the partition's total count divided by the threshold, so no frequent n-gram can be evicted.
2. The blocks materialize the candidates, which are then counted exactly by text. Fingerprint collisions can only
   add candidates, so they never change the result.
3. Self-joins on the frequent n-grams score each phrase and drop those subsumed by a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    isnull,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
)

from closingbell.llm.exchange import (
    MESSAGE_SCHEMA,
    Inbox,
    group_by_node,
    partition_into_blocks,
    read_replies,
    build_replies,
)
from closingbell.llm.frequent_items import FrequencySummary, required_capacity
from closingbell.llm.hashing import assign_buckets, hash_strings, mix
from closingbell.llm.packing import unpack
from closingbell.llm.ragged import (
    to_list_array,
    to_string_array,
    isin_sorted,
    concat_ranges,
    string_bytes,
)
from closingbell.llm.ranking import top_k_per_group
from closingbell.llm.tables import stored
from closingbell.llm.texts import ALL_BUT_SPACE, split_words
from closingbell.operators.skew import salted_join

# Segment delimiters. A phrase never spans one of these characters.
_BREAK_CHARS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.array([code in _BREAK_CHARS for code in range(256)])
_ALPHABET = ALL_BUT_SPACE.translate(
    bytes.maketrans(_BREAK_CHARS, b" " * len(_BREAK_CHARS))
)

_FINGERPRINT_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Settings:
    """Collocation mining settings.

    A phrase is dropped if a longer phrase containing it accounts for at least `absorbed_percent` of its occurrences.
    """

    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    per_language: int = 2000

    def __post_init__(self):
        if min(self.min_count, self.max_words, self.per_language) < 1:
            raise ValueError("min_count, max_words and per_language must be positive")


_DEFAULT_SETTINGS = Settings()


def mine_collocations(
    docs: DataFrame, settings: Settings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top-scoring phrases per language in `docs` (doc_id, text, lang). See `rank_phrases` for scoring."""
    return rank_phrases(count_frequent_ngrams(docs, settings), settings)


def count_frequent_ngrams(
    docs: DataFrame, settings: Settings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Return exact counts of the n-grams of up to `max_words` words that occur at least `min_count` times in a language.

    The output columns are `lang`, `phrase`, `words` and `count`. Texts are split into segments at `.,;:!?` and line
    breaks, then into words at spaces and tabs, with A-Z lower-cased. Occurrences may overlap but never span segments.
    The empty phrase holds the total word count of its language.

    A null language becomes `und`. Null or empty texts have no words, and long texts are not truncated. Duplicate rows
    are each counted, ids may be null, and empty input returns no rows. Other columns are ignored.
    """
    blocks = partition_into_blocks(
        docs.select("doc_id", "text", coalesce("lang", lit("und")).alias("lang"))
    )
    network = blocks.network

    def send_fingerprints(key: tuple, block: pa.Table) -> pa.Table:
        fingerprints, counts = _Ngrams(
            block, network.nodes, settings.max_words
        ).fingerprints()
        return network.send(
            key[0].as_py(),
            fingerprints >> 32,
            fingerprints & _FINGERPRINT_MASK,
            count=counts.astype(np.int32),
        )

    def select_candidates(messages: pa.Table) -> pa.Table:
        """Flag fingerprints that may be frequent, holding only the summary and one unpacked message at a time."""

        def iter_summaries() -> Iterator[FrequencySummary]:
            return (
                FrequencySummary(entries["key"], entries["count"])
                for entries in (unpack([payload]) for payload in messages["parcel"])
            )

        capacity = required_capacity(
            sum(int(summary.counters.sum()) for summary in iter_summaries()),
            settings.min_count,
        )
        candidates = reduce(
            partial(FrequencySummary.merge, capacity=capacity), iter_summaries()
        ).candidates(settings.min_count)
        return build_replies(
            messages,
            (
                {"survives": isin_sorted(summary.keys, candidates).view(np.int8)}
                for summary in iter_summaries()
            ),
        )

    def count_candidates(key: tuple, block: pa.Table, replies: pa.Table) -> pa.Table:
        ngrams = _Ngrams(block, network.nodes, settings.max_words)
        fingerprints, _ = ngrams.fingerprints()
        candidates = ngrams.count(
            fingerprints[read_replies(replies)["survives"] > 0]
            if len(replies)
            else fingerprints
        )
        partition_ids = assign_buckets(hash_strings(candidates["key"]), network.nodes)
        texts, counts = candidates.take(np.argsort(partition_ids)).columns
        return network.send(
            key[0].as_py(),
            np.sort(partition_ids),
            texts.combine_chunks(),
            count=counts.to_numpy(),
        )

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        return pa.table(Inbox(messages).entries).filter(
            pc.field("count") >= settings.min_count
        )

    requests = network.deliver(
        blocks.grouped().applyInArrow(send_fingerprints, MESSAGE_SCHEMA)
    )
    replies = requests.back(
        requests.at_homes().applyInArrow(select_candidates, MESSAGE_SCHEMA)
    )
    partial_counts = network.deliver(
        blocks.grouped()
        .cogroup(group_by_node(replies))
        .applyInArrow(count_candidates, MESSAGE_SCHEMA)
    )
    counts = partial_counts.at_homes().applyInArrow(
        aggregate_counts, "key string, count bigint"
    )
    phrase, lang = (split("key", "\n", 2)[index] for index in (0, 1))
    num_words = regexp_count(phrase, lit("[^ ]+"))
    return stored(
        counts.select(
            lang.alias("lang"),
            phrase.alias("phrase"),
            num_words.alias("words"),
            "count",
        ),
        "ngrams",
    )


def rank_phrases(
    ngrams: DataFrame, settings: Settings = _DEFAULT_SETTINGS
) -> DataFrame:
    """Score the multi-word phrases from `count_frequent_ngrams` and return each language's best with a 1-based `rank`.

    A phrase occurs `a` times among `n` words. A split whose left and right parts occur `l` and `r` times scores
    exactly floor(1000 * a * n / (l * r)). The phrase takes its lowest-scoring split, or the first of them on a tie.
    Phrases with equal scores are ordered by descending `a`, then by byte order.
    """
    phrases = ngrams.filter(col("words") > 1).withColumnRenamed("count", "a")
    num_words = col("words")
    split_pos = col("cut")
    # If any longer phrase subsumes a phrase, so does one that is just one word longer, so only those need checking.
    subphrases = phrases.select(
        "lang",
        explode(
            array(_slice_phrase(num_words - 1), _slice_phrase(1 - num_words))
        ).alias("phrase"),
        "a",
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("around")
    )
    not_subsumed = isnull("around") | (
        100 * col("around") < settings.absorbed_percent * col("a")
    )
    candidates = phrases.join(extension_counts, ["lang", "phrase"], "left").filter(
        not_subsumed
    )

    splits = candidates.select(
        "lang",
        "phrase",
        "words",
        "a",
        explode(sequence(lit(1), num_words - 1)).alias("cut"),
    )
    sides = create_map(
        lit("l"),
        _slice_phrase(split_pos),
        lit("r"),
        _slice_phrase(split_pos - num_words),
        lit("n"),
        lit(""),
    )
    parts = splits.select("*", explode(sides).alias("side", "part"))
    part_counts = salted_join(
        parts,
        ngrams.select("lang", col("phrase").alias("part"), "count"),
        ["lang", "part"],
    )
    count_aggs = (
        F.max(when(col("side") == side, col("count"))).alias(side) for side in "lrn"
    )
    score = expr("CAST(a AS DECIMAL(19)) * n * 1000 DIV (CAST(l AS DECIMAL(19)) * r)")
    scored = (
        part_counts.groupBy("lang", "phrase", "a", "cut")
        .agg(*count_aggs)
        .withColumn("score", score)
    )

    min_scores = scored.groupBy("lang", "phrase", "a").agg(
        F.min(struct("score", "cut", "l", "r", "n")).alias("weakest")
    )
    order_by = [desc("score"), desc("a"), "phrase"]
    top_phrases = top_k_per_group(
        min_scores.select("lang", "phrase", "a", "weakest.*"),
        "lang",
        order_by,
        settings.per_language,
    )
    return top_phrases.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _slice_phrase(num_words: Column) -> Column:
    """Return the first `num_words` words of the phrase, or the last `-num_words` if negative."""
    return call_function("substring_index", col("phrase"), lit(" "), num_words)


class _Ngrams:
    """The n-grams of one block. A fingerprint is a hash partition id followed by the low 32 bits of the hash."""

    def __init__(self, block: pa.Table, num_partitions: int, max_words: int):
        data, offsets = string_bytes(block["text"])
        boundaries = np.union1d(offsets, np.flatnonzero(_IS_BREAK[data]))
        words, lengths = split_words(
            to_string_array(data, boundaries, pa.binary()), _ALPHABET
        )
        self.partitions = num_partitions
        self.max_words = max_words
        self.words = words.dictionary_encode()
        self.languages = block["lang"].combine_chunks().dictionary_encode()
        self.codes = self.words.indices.to_numpy()
        doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        self.language = np.repeat(
            self.languages.indices.to_numpy()[doc_indices], lengths
        )
        self.left_in_piece = (
            np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        ).astype(np.int32)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct fingerprints and their counts."""
        return np.unique(
            np.concatenate([fingerprints for _, fingerprints in self._by_length()]),
            return_counts=True,
        )

    def count(self, candidates: np.ndarray) -> pa.Table:
        """Return the `count` of each n-gram whose fingerprint, and those of all its prefixes, are in `candidates`.

        The `key` column holds the phrase and its language, separated by a newline.
        """
        # Equal n-grams share an id. Start from the language id, then dictionary-encode each (prefix id, next word) pair.
        ids = self.language.astype(np.int64)
        tables = [self._spelled(np.arange(len(ids)), ids, 0)]
        for length, (starts, _) in enumerate(self._by_length(pa.array(candidates)), 1):
            extended_ids = (
                ids[starts] * len(self.words.dictionary)
                + self.codes[starts + length - 1]
            )
            ids[starts] = pa.array(extended_ids).dictionary_encode().indices.to_numpy()
            tables.append(self._spelled(starts, ids[starts], length))
        return pa.concat_tables(tables)

    def _by_length(
        self, candidates: pa.Array | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram start positions and fingerprints for each length from 1 to `max_words`."""
        word_hashes = hash_strings(self.words.dictionary)[self.codes]
        starts = np.arange(len(self.codes))
        hashes = hash_strings(self.languages.dictionary)[self.language]
        for length in range(1, self.max_words + 1):
            fits_segment = self.left_in_piece[starts] >= length
            starts = starts[fits_segment]
            hashes = mix(hashes[fits_segment] + word_hashes[starts + length - 1])
            fingerprints = (
                assign_buckets(hashes, self.partitions) << 32
                | hashes.view(np.int64) & _FINGERPRINT_MASK
            )
            if candidates is not None:
                is_candidate = pc.is_in(fingerprints, candidates).to_numpy(
                    zero_copy_only=False
                )
                starts = starts[is_candidate]
                hashes = hashes[is_candidate]
                fingerprints = fingerprints[is_candidate]
            yield starts, fingerprints

    def _spelled(self, starts: np.ndarray, ids: np.ndarray, length: int) -> pa.Table:
        counts = np.bincount(ids)
        example_starts = np.empty(len(counts), np.int64)
        example_starts[ids] = starts
        example_starts = example_starts[counts > 0]
        lengths = np.full(np.count_nonzero(counts), length, np.int32)
        words = self.words.dictionary.take(
            self.codes[concat_ranges(example_starts, lengths)]
        )
        phrases = pc.binary_join(to_list_array(words, lengths), " ")
        languages = self.languages.dictionary.take(self.language[example_starts])
        return pa.table(
            {
                "key": pc.binary_join_element_wise(phrases, languages, "\n"),
                "count": counts[counts > 0],
            }
        )
