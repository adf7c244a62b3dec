"""Document quality scoring with a linear-chain CRF that labels every line good or bad.

Each line is described by its own surface features (character classes, word lengths, repetition) and by those of the
previous and next lines. A document's score is the length-weighted mean of its lines' probabilities of "good",
computed by forward-backward. There are no lexical features, so one model serves all space-delimited languages.

Features are extracted one window of lines at a time, so a text of millions of lines needs only on the order of a
hundred bytes per line. Repetition is still detected across the whole text, and the chain covers all its lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from closingbell.llm.crf import fit_crf, forward_backward
from closingbell.llm.examples import sample_labelled_rows, sample_excerpts
from closingbell.llm.hashing import GOLDEN_RATIO_64, hash_strings, mix
from closingbell.llm.ragged import (
    to_list_array,
    isin_sorted,
    segment_ids,
    segment_sums,
    string_bytes,
)
from closingbell.llm.texts import (
    ALL_BUT_SPACE,
    chunks,
    map_text_chunks,
    split_words,
    drop_empty_strings,
)

QUALITY_THRESHOLD = 0.5

# ASCII character classes whose fraction of a line is a feature. Other ASCII and non-ASCII bytes are two more classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    ";:'\"()-",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
            len(_CHAR_CLASSES) + code // 128,
        )
        for code in range(256)
    ],
    np.uint8,
)
_SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)
_SHORT_WORD_LENGTH = 3
# Character class fractions, seven more line-level features, and two document-level repetition features.
_NUM_FEATURES = len(_CHAR_CLASSES) + 2 + 7 + 2
_WINDOW_LINES = 8192
_WINDOW_BYTES = 1 << 20
_STEP_QUANTILES = (0.005, 0.02, 0.05, 0.15, 0.5, 0.85, 0.95, 0.98, 0.995)
_DOCUMENTS_PER_CHAIN = 2
_FIT_STEPS = 120


@dataclass(frozen=True)
class QualityModel:
    """CRF over the features of a line and both neighbours, each standardised and also binarised at `thresholds`."""

    center: np.ndarray
    scale: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        lines, lengths = _split_lines(texts)
        line_scores = forward_backward(
            self._potentials(lines, lengths), self.transitions, lengths
        )[0][:, 1]
        line_sizes = pc.binary_length(lines).to_numpy()
        score = segment_sums(line_scores * line_sizes, lengths) / np.maximum(
            segment_sums(line_sizes, lengths), 1
        )
        return pa.StructArray.from_arrays(
            [score.clip(0, 1), to_list_array(line_scores, lengths)],
            ["score", "line_scores"],
        )

    def _potentials(self, lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
        features = _extract_line_features(lines, lengths)
        terms = np.empty((len(lines), 3 * 2), np.float32)
        for start in range(0, len(lines), _WINDOW_LINES):
            window = slice(start, start + _WINDOW_LINES)
            terms[window] = _compute_score_terms(
                _encode_features(
                    features[window], self.center, self.scale, self.thresholds
                ),
                self.weights,
            )
        return _sum_neighbour_terms(terms, _adjacency_mask(lengths))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = 6000, max_lines: int = 24
) -> QualityModel:
    """Fit a model on `docs` (doc_id, text) and `labels` (doc_id, quality), where 1 is good and 0 is bad.

    Training uses up to `max_documents` labelled documents sampled by hash, each contributing at most `max_lines`
    consecutive lines from any position. Lines inherit their document's label, and documents are concatenated in
    pairs so that the model learns label transitions within a text.

    Labels other than 0 and 1, labels without a document and blank texts are ignored. If a document has several
    labels, the lowest is used. With no training data, every line gets probability 0.5.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")

    def extract_excerpt_features(texts: pa.Array) -> pa.Array:
        lines, lengths = _split_lines(texts)
        sampled_lines, excerpt_lengths = sample_excerpts(texts, lengths, max_lines)
        return to_list_array(
            _extract_line_features(lines, lengths)[sampled_lines].ravel(),
            excerpt_lengths * _NUM_FEATURES,
        )

    sampled_docs = sample_labelled_rows(
        docs, matched_labels, xxhash64("doc_id"), max_documents
    )
    sample = sampled_docs.select(
        "draw",
        "label",
        map_text_chunks(extract_excerpt_features, "array<float>", "text").alias(
            "lines"
        ),
    )
    sample = sample.toArrow().sort_by("draw")
    features = pc.list_flatten(sample["lines"]).to_numpy().reshape(-1, _NUM_FEATURES)
    return _fit_model(
        features,
        pc.list_value_length(sample["lines"]).to_numpy() // _NUM_FEATURES,
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], `predicted` label, and `line_scores` for its non-blank lines.

    Texts are scored independently and in full, and duplicate rows are preserved. A null or blank text scores 0. A
    score of exactly 0.5 predicts 1. Ids may be null, and empty input returns no rows. Other columns are ignored.
    """
    scored = docs.select("doc_id", _prediction_column(model).alias("judged")).select(
        "doc_id", "judged.*"
    )
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "line_scores",
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that `score_quality` predicts as good, with all their columns and without a shuffle."""
    return docs.filter(_prediction_column(model)["score"] >= QUALITY_THRESHOLD)


def _prediction_column(model: QualityModel) -> Column:
    return map_text_chunks(model, "score double, line_scores array<float>", "text")


def _fit_model(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> QualityModel:
    samples = (
        features if len(features) else np.zeros((1, features.shape[1]), np.float32)
    )
    encoding_params = (
        samples.mean(axis=0),
        np.maximum(samples.std(axis=0), 0.1),
        np.quantile(samples, _STEP_QUANTILES, axis=0),
    )
    chain_lengths = np.bincount(segment_ids(lengths) // _DOCUMENTS_PER_CHAIN)
    encoded = _encode_features(features, *encoding_params)
    is_adjacent = _adjacency_mask(chain_lengths)

    def compute_emissions(weights: np.ndarray) -> np.ndarray:
        return _sum_neighbour_terms(_compute_score_terms(encoded, weights), is_adjacent)

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        next_residuals, prev_residuals = np.zeros((2, *residuals.shape))
        next_residuals[:-1], prev_residuals[1:] = (
            residuals[1:] * is_adjacent,
            residuals[:-1] * is_adjacent,
        )
        return np.vstack(
            np.hsplit(
                encoded.T
                @ np.hstack(
                    [residuals, next_residuals, prev_residuals], dtype=np.float32
                ),
                3,
            )
        )

    shape = (3 * encoded.shape[1], 2)
    line_labels = np.repeat(labels, lengths).astype(int)
    return QualityModel(
        *encoding_params,
        *fit_crf(
            compute_emissions,
            compute_gradient,
            shape,
            line_labels,
            chain_lengths,
            _FIT_STEPS,
            rate=0.05,
        ),
    )


def _encode_features(
    features: np.ndarray, center: np.ndarray, scale: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    indicators = (features > threshold for threshold in thresholds)
    return np.hstack(
        [np.ones((len(features), 1)), (features - center) / scale, *indicators],
        dtype=np.float32,
    )


def _compute_score_terms(encoded: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each line's contribution to the two label scores of itself, the next line and the previous line."""
    return encoded @ np.hstack(np.vsplit(weights, 3), dtype=np.float32)


def _sum_neighbour_terms(terms: np.ndarray, is_adjacent: np.ndarray) -> np.ndarray:
    current_terms, prev_terms, next_terms = np.hsplit(terms, 3)
    scores = current_terms.copy()
    scores[1:] += prev_terms[:-1] * is_adjacent
    scores[:-1] += next_terms[1:] * is_adjacent
    return scores


def _adjacency_mask(lengths: np.ndarray) -> np.ndarray:
    return (np.diff(segment_ids(lengths)) == 0)[:, None]


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the trimmed, non-blank lines and their count per text."""
    raw_lines = pc.split_pattern(texts.fill_null(""), "\n")
    return drop_empty_strings(
        pc.ascii_trim_whitespace(raw_lines.flatten()),
        raw_lines.value_lengths().to_numpy(),
    )


def _extract_line_features(lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Extract features for every line. Only hashes are retained across windows to detect repetition within a text."""
    features = np.empty((len(lines), _NUM_FEATURES), np.float32)
    doc_salts = mix(segment_ids(lengths))
    windows = chunks(lines, _WINDOW_BYTES, _WINDOW_BYTES // _WINDOW_LINES)
    counts_by_window = []
    trigrams_by_window = []
    lines_by_window = []
    for window in windows:
        features[window, :-2], word_counts, hashes = _extract_window_features(
            lines[window]
        )
        counts_by_window.append(word_counts.astype(np.int32))
        trigrams_by_window.append(hashes + np.repeat(doc_salts[window], word_counts))
        lines_by_window.append(hash_strings(lines[window]) + doc_salts[window])
    duplicate_trigrams = _find_duplicate_hashes(trigrams_by_window)
    duplicate_lines = _find_duplicate_hashes(lines_by_window)
    for window, word_counts, trigram_hashes, line_hashes in zip(
        windows, counts_by_window, trigrams_by_window, lines_by_window, strict=True
    ):
        features[window, -2] = (
            segment_sums(isin_sorted(trigram_hashes, duplicate_trigrams), word_counts)
            / word_counts
        )
        features[window, -1] = isin_sorted(line_hashes, duplicate_lines)
    return features


def _extract_window_features(
    lines: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line-level features, the word count of each line, and the hash of the trigram ending at each word."""
    data, offsets = string_bytes(lines)
    line_sizes = np.diff(offsets)
    char_classes = _CHAR_CLASS_BY_BYTE[data]
    num_classes = len(_CHAR_CLASSES) + 2
    class_counts = np.bincount(
        segment_ids(line_sizes) * num_classes + char_classes,
        minlength=len(line_sizes) * num_classes,
    ).reshape(-1, num_classes)

    words, word_counts = split_words(lines, ALL_BUT_SPACE)
    hashes = hash_strings(words)
    line_ids = segment_ids(word_counts)
    prev_hashes = _lag_hashes(hashes, line_ids, 1)
    trigram_hashes = (
        _lag_hashes(hashes, line_ids, 2) * GOLDEN_RATIO_64 + prev_hashes
    ) * GOLDEN_RATIO_64 + hashes
    is_short = pc.binary_length(words).to_numpy() <= _SHORT_WORD_LENGTH
    word_flags = is_short, hashes == prev_hashes, _is_duplicate(hashes + mix(line_ids))
    features = [
        *np.sqrt(class_counts / line_sizes[:, None]).T,
        *(segment_sums(flags, word_counts) / word_counts for flags in word_flags),
        np.log(word_counts),
        np.log(line_sizes / word_counts),
        np.isin(data[offsets[1:] - 1], _SENTENCE_ENDS),
        char_classes[offsets[:-1]] == _CHAR_CLASSES.index(string.ascii_lowercase),
    ]
    return np.column_stack(features), word_counts, trigram_hashes


def _find_duplicate_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct hashes that occur more than once across all arrays."""
    sorted_hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
    sorted_hashes.sort()
    return np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])


def _lag_hashes(hashes: np.ndarray, line_ids: np.ndarray, offset: int) -> np.ndarray:
    """Return the hash of the word `offset` positions earlier in the same line, or 0 if there is none."""
    lagged = np.zeros_like(hashes)
    lagged[offset:] = hashes[:-offset] * (line_ids[offset:] == line_ids[:-offset])
    return lagged


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
