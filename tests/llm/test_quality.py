import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closingbell.llm import quality, queries
from closingbell.llm.quality import fit_quality, filter_by_quality, score_quality
from closingbell.llm.tables import LABELS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    brute_force_marginals,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import make_table_df, read_records, rows


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(n) if n % 4 == 0 else prose(n) for n in range(80)]
    labels = [{"quality": int(n % 4 > 0)} for n in range(80)] + [
        {"quality": 1},
        {"quality": None},
        {"quality": 7},
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return fit_quality(
        docs.union(docs),
        make_table_df(spark, LABELS, [*labels, {"doc_id": 999, "quality": 0}]),
    )


def test_classifies_held_out_documents_accurately(spark, large):
    scored = collect_by_doc_id(queries.quality_scores(spark, large))
    labels = read_records(large, "labels")
    assert len(scored) == len(read_records(large, "documents"))
    for true_class in (0, 1):
        class_rows = [
            scored[label["doc_id"]]
            for label in labels
            if label["quality"] == true_class
        ]
        is_correct = [row.predicted == true_class for row in class_rows if row.held_out]
        assert sum(is_correct) / len(is_correct) > 0.97


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    text = f"{prose(200, 6)}\n\n{junk(201, 2)}"
    (row,) = score_quality(documents(spark, [text]), model).collect()
    lengths = [len(line) for line in text.split("\n") if line]
    assert [round(score) for score in row.line_scores] == [1] * 6 + [0] * 2
    assert row.score == pytest.approx(
        sum(a * b for a, b in zip(lengths, row.line_scores, strict=True)) / sum(lengths)
    )


def compute_reference_features(lines: list[bytes]) -> np.ndarray:
    def get_trigrams(line):
        words = [None, None, *line.lower().split()]
        return list(zip(words, words[1:], words[2:], strict=False))

    trigram_counts = Counter(
        trigram for line in lines for trigram in get_trigrams(line)
    )
    features = []
    for line in lines:
        char_counts = [
            len(re.findall(pattern, line))
            for pattern in (rb"[a-z] [A-Z] \d \s [.,] [!?] [;:'\"()-]").split()
        ]
        non_ascii, words = sum(byte > 127 for byte in line), line.lower().split()
        char_features = np.sqrt(
            np.array(
                [*char_counts, len(line) - sum(char_counts) - non_ascii, non_ascii]
            )
            / len(line)
        )
        word_flags = [
            (len(word) <= 3, word == prev, words.count(word) > 1)
            for _, prev, word in get_trigrams(line)
        ]
        line_features = (
            math.log(len(words)),
            math.log(len(line) / len(words)),
            line[-1] in b".!?\"'",
            line[:1].islower(),
        )
        repetition = (
            np.mean([trigram_counts[trigram] > 1 for trigram in get_trigrams(line)]),
            lines.count(line) > 1,
        )
        features.append(
            [*char_features, *np.mean(word_flags, axis=0), *line_features, *repetition]
        )
    return np.array(features, np.float32)


def test_scores_match_brute_force_marginals_of_reference_features(model, monkeypatch):
    monkeypatch.setattr(quality, "_WINDOW_LINES", 2)
    texts = [
        "x",
        f"{prose(7, 2, 6)}\n\n {junk(8, 1)}\nBuy buy now now, 50% OFF!\né 🙂\nBuy buy now",
        "a b c\nD.\na b c",
    ]
    for text, result in zip(texts, model(pa.array(texts)).to_pylist(), strict=True):
        lines = [line.strip() for line in text.encode().split(b"\n") if line.strip()]
        features = compute_reference_features(lines)
        encoded = [
            [1, *(row - model.center) / model.scale, *(row > model.thresholds).flat]
            for row in features
        ]
        padding = [[0] * len(encoded[0])]
        context_features = np.hstack(
            [encoded, padding + encoded[:-1], encoded[1:] + padding]
        )
        expected = brute_force_marginals(
            context_features @ model.weights, model.transitions
        )[:, 1]
        assert result["line_scores"] == pytest.approx(expected, rel=1e-3)
        assert result["score"] == pytest.approx(
            np.average(expected, weights=list(map(len, lines))), rel=1e-3
        )


def test_scores_one_million_lines_within_memory_limit(model):
    texts = pa.array(["\n".join(str(number % 10_000) for number in range(1_000_000))])
    tracemalloc.start()
    try:
        results, (_, peak) = model(texts), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # tracemalloc does not track Arrow buffers, which hold a few copies of the 5 MB text.
    assert len(results[0]["line_scores"]) == 1_000_000 and peak < 160e6


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = score_quality(
        documents(spark, [f"{prose(1, 4000)}\n{junk(2, 8000)}"]), model
    ).collect()
    assert (len(row.line_scores), row.predicted) == (12_000, 0)


def test_edge_case_texts_are_scored_and_blank_texts_score_zero(spark, model):
    scored = collect_by_doc_id(
        score_quality(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
        )
    )
    assert [scored[n].score for n in (1, 2, 3, 4)] == [0, 0, 0, 0]
    assert len(scored) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in scored.values()
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, [prose(300), junk(301), None]))
    filtered_df = filter_by_quality(docs.union(docs), model)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "score") == [(1, "extra")] * 2


def test_model_without_labels_scores_texts_equally_and_accepts_all(spark):
    docs = documents(spark, [prose(1), junk(2)])
    untrained_model = fit_quality(docs, make_table_df(spark, LABELS, []))
    assert (
        rows(score_quality(docs, untrained_model), "score", "predicted")
        == [(0.5, 1)] * 2
    )
    assert score_quality(documents(spark, []), untrained_model).count() == 0
