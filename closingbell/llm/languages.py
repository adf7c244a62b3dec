"""Word-level language identification with a linear-chain CRF, supporting code-switched text.

A word's features are its prefixes and suffixes of up to three characters, its character n-grams of up to four,
and its rank in each language's lexicon of frequent words. Learned transition weights use neighbouring words
to disambiguate words shared by several languages.

Words are runs of Unicode letters and marks. In scripts written without spaces, each letter is treated as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, xxhash64

from closingbell.llm.crf import fit_crf, forward_backward
from closingbell.llm.examples import sample_labelled_rows, sample_excerpts
from closingbell.llm.hashing import GOLDEN_RATIO_64, assign_buckets, hash_strings
from closingbell.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_boundaries,
    segment_sums,
)
from closingbell.llm.ranking import top_k_per_group
from closingbell.llm.texts import LETTERS, chunks, map_text_chunks, split_words
from closingbell.operators.skew import lookup_join

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: bigint, n_words: bigint>>"
# Scripts written without spaces, plus the long-vowel mark shared by hiragana and katakana.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\x{30FC}]"
)
_MAX_NGRAM_LENGTH = 4
_NGRAM_BUCKETS = 1 << 16
# Lexicon features indicate whether a word is among a language's 10, 100 or 1000 most frequent words.
_RANK_TIERS = (10, 100, 1000)
_EXCERPTS_PER_CHAIN = 3
_FIT_STEPS = 40
_COUNTED_BYTES = 8 << 20
_LABELLED_BYTES = 2 << 20


@dataclass(frozen=True)
class Lexicon:
    """Hashes of all languages' frequent words, each with a row that one-hot encodes its rank tier per language."""

    words: pa.Array
    marks: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, lengths = _tokenize(texts)
        scores = _WordFeatures(words, self.lexicon).emit(self.weights)
        marginals, _ = forward_backward(scores, self.transitions, lengths)
        letter_counts = (
            pc.utf8_length(words.dictionary)
            .to_numpy()
            .astype(np.float32)[words.indices.to_numpy(), None]
        )
        shares = segment_sums(marginals * letter_counts, lengths) / np.maximum(
            segment_sums(letter_counts, lengths), 1
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = language_names.take(
            np.where(lengths > 0, shares.argmax(axis=1), len(self.languages))
        )
        columns = [
            predictions,
            shares.max(axis=1).clip(0, 1),
            _build_spans(marginals.argmax(axis=1), lengths, language_names),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])


def fit_languages(
    docs: DataFrame, max_documents: int = 6000, max_words: int = 24
) -> LanguageModel:
    """Train a language identification model on the rows of `docs` (doc_id, text, lang) with a non-null `lang`.

    The lexicons are built from all labelled rows. The weights are fitted on a hash-based sample of `max_documents`
    documents, roughly balanced across languages, using an excerpt of at most `max_words` words from anywhere in
    each. Excerpts are concatenated in groups of three so that the transition weights can learn language switches.

    Long words are not truncated. Without training data, the only language is `und`.
    """
    labelled_df = docs.filter(col("lang").isNotNull()).select(
        "doc_id", "text", col("lang").alias("label")
    )
    doc_labels_df = lookup_join(
        labelled_df.select("doc_id", "label"),
        labelled_df.groupBy("label").count(),
        ["label"],
    )
    sampled_df = sample_labelled_rows(
        labelled_df,
        doc_labels_df,
        (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count"),
        max_documents,
    )

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        words, lengths = _tokenize(texts)
        word_indices, excerpt_lengths = sample_excerpts(texts, lengths, max_words)
        return to_list_array(
            words.take(word_indices).dictionary_decode(), excerpt_lengths
        )

    sample = sampled_df.select(
        "draw",
        "label",
        map_text_chunks(
            extract_excerpts, "array<string>", make_valid_utf8("text")
        ).alias("words"),
    )
    sample = sample.toArrow().sort_by("draw")
    languages = tuple(sorted(set(sample["label"].to_pylist()))) or (UNDETERMINED,)
    lengths = pc.list_value_length(sample["words"]).to_numpy()
    labels = np.repeat(
        pc.index_in(sample["label"], pa.array(languages)).to_numpy(), lengths
    )

    lexicon = _build_lexicon(labelled_df, languages)
    features = _WordFeatures(
        pc.list_flatten(sample["words"]).combine_chunks().dictionary_encode(), lexicon
    )
    shape = (_NGRAM_BUCKETS + lexicon.marks.shape[1], len(languages))
    chain_lengths = np.bincount(segment_ids(lengths) // _EXCERPTS_PER_CHAIN)
    crf_params = fit_crf(
        features.emit,
        features.collect,
        shape,
        labels,
        chain_lengths,
        _FIT_STEPS,
        rate=0.15,
    )
    return LanguageModel(languages, lexicon, *crf_params)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score`, and `spans` of consecutive words in the same language.

    `lang_pred` is the language with the largest expected share of the text's letters, with ties broken by name,
    and `score` is that share. Word indices are zero-based. Null texts and texts without letters get `und`, 0 and no
    spans. Texts are labelled independently and without truncation: duplicate rows are preserved and empty input
    gives empty output. Other columns are ignored.
    """
    prediction = map_text_chunks(
        model, _RESULT_SCHEMA, make_valid_utf8("text"), _LABELLED_BYTES
    )
    return docs.select("doc_id", prediction.alias("labelled")).select(
        "doc_id", "labelled.*"
    )


class _WordFeatures:
    """The sparse words-by-features matrix of a word sequence. Features are computed once per distinct word."""

    def __init__(self, words: pa.DictionaryArray, lexicon: Lexicon):
        self.codes = words.indices.to_numpy()
        lexicon_indices = (
            pc.index_in(hash_strings(words.dictionary), lexicon.words)
            .fill_null(-1)
            .to_numpy()
        )
        self.listed = np.flatnonzero(lexicon_indices >= 0)
        self.marks = lexicon.marks[lexicon_indices[self.listed]]

        # Pad each word with spaces so that n-grams containing a space represent its prefixes and suffixes.
        padded = "".join(f" {word} " for word in words.dictionary.to_pylist())
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        self.sizes = pc.utf8_length(words.dictionary).to_numpy() + 2
        remaining = np.repeat(self.sizes, self.sizes) - concat_ranges(0, self.sizes)
        hashes = np.zeros_like(code_points)
        self.grams = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes + np.roll(code_points, -offset) * (offset < remaining) + 1
            ) * GOLDEN_RATIO_64
            self.grams.append(assign_buckets(hashes, _NGRAM_BUCKETS))

    def emit(self, weights: np.ndarray) -> np.ndarray:
        scores = segment_sums(
            sum(weights.take(ngrams, axis=0) for ngrams in self.grams), self.sizes
        )
        scores[self.listed] += self.marks @ weights[_NGRAM_BUCKETS:]
        return scores.astype(np.float32).take(self.codes, axis=0)

    def collect(self, residuals: np.ndarray) -> np.ndarray:
        word_residuals = [
            np.bincount(self.codes, column, len(self.sizes)) for column in residuals.T
        ]
        char_residuals = [np.repeat(column, self.sizes) for column in word_residuals]
        ngram_residuals = [
            sum(np.bincount(ngrams, column, _NGRAM_BUCKETS) for ngrams in self.grams)
            for column in char_residuals
        ]
        return np.vstack(
            [
                np.column_stack(ngram_residuals),
                self.marks.T @ np.column_stack(word_residuals)[self.listed],
            ]
        )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words and the word count of each text.

    For speed, texts are first split on ASCII delimiters, and Unicode rules are applied only to the distinct tokens.
    """
    tokens, lengths = split_words(texts, LETTERS)
    tokens = tokens.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+", " "
    )
    subtokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(
            normalized, rf"{_UNSPACED_SCRIPT_PATTERN}\pM*", r" \0 "
        )
    )
    has_letter = pc.match_substring_regex(subtokens.flatten(), r"\pL").to_numpy(
        zero_copy_only=False
    )
    words = subtokens.flatten().filter(has_letter).dictionary_encode()
    sizes = subtokens.value_lengths().to_numpy()

    sizes = segment_sums(has_letter, sizes)
    token_ids = tokens.indices.to_numpy()
    return words.take(
        concat_ranges(lengths_to_offsets(sizes)[token_ids], sizes[token_ids])
    ), segment_sums(sizes[token_ids], lengths)


def _build_lexicon(labelled_df: DataFrame, languages: tuple[str, ...]) -> Lexicon:
    language_names = pa.array(languages)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], _COUNTED_BYTES):
                words, lengths = _tokenize(batch["text"][chunk])
                language_ids = np.repeat(
                    pc.index_in(batch["label"][chunk], language_names).to_numpy(),
                    lengths,
                )
                keys = (
                    words.indices.to_numpy().astype(np.int64) * len(language_names)
                    + language_ids
                )
                keys, counts = np.unique(keys, return_counts=True)
                word_ids, language_ids = np.divmod(keys, len(language_names))
                hashes = hash_strings(words.dictionary).view(np.int64)
                yield pa.record_batch(
                    {"language": language_ids, "word": hashes[word_ids], "uses": counts}
                )

    texts_df = labelled_df.filter(col("label").isin(*languages)).select(
        "label", make_valid_utf8("text").alias("text")
    )
    counts_df = texts_df.mapInArrow(
        count_words, "language bigint, word bigint, uses bigint"
    )
    totals_df = counts_df.groupBy("language", "word").agg(F.sum("uses").alias("uses"))
    top_words = top_k_per_group(
        totals_df, "language", [desc("uses"), "word"], _RANK_TIERS[-1]
    ).toArrow()

    words = top_words["word"].combine_chunks().dictionary_encode()
    tiers = np.searchsorted(_RANK_TIERS, top_words["rank"].to_numpy())
    tier_flags = np.zeros(
        (len(words.dictionary), len(languages) * len(_RANK_TIERS)), bool
    )
    tier_flags[
        words.indices.to_numpy(),
        top_words["language"].to_numpy() * len(_RANK_TIERS) + tiers,
    ] = True
    return Lexicon(words.dictionary.view(pa.uint64()), tier_flags)


def _build_spans(
    labels: np.ndarray, lengths: np.ndarray, language_names: pa.Array
) -> pa.ListArray:
    word_text_ids = segment_ids(lengths)
    bounds = run_boundaries(word_text_ids * len(language_names) + labels)
    starts = bounds[:-1]
    span_text_ids = word_text_ids[bounds[:-1]]
    columns = [
        language_names.take(labels[starts]),
        starts - lengths_to_offsets(lengths)[span_text_ids],
        np.diff(bounds),
    ]
    spans = pa.StructArray.from_arrays(columns, ["lang", "first_word", "n_words"])
    return to_list_array(spans, np.bincount(span_text_ids, minlength=len(lengths)))
