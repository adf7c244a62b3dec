import random

import numpy as np
import pytest

from closingbell.definitions import load_statement
from closingbell.llm import queries
from closingbell.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_contamination,
)
from closingbell.llm.tables import BENCHMARK
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_matches_sql, connect_duckdb, make_table_df, rows


def brute_force_contamination(texts, items, window):
    for doc_id, doc_words in enumerate(map(split_words, texts), 1):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item_words in enumerate(map(split_words, items), 1):
            width = min(len(item_words), window)
            ngrams = {
                tuple(item_words[start : start + width])
                for start in range(len(item_words) - width + 1)
            } - {()}
            for start in range(len(doc_words)):
                if tuple(doc_words[start : start + width]) in ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_item_ids.add(str(item_id))
        yield doc_id, len(doc_words), sorted(matched_positions), sorted(
            matched_item_ids
        )


def benchmark(spark, texts):
    return with_conflicting_columns(
        make_table_df(
            spark, BENCHMARK, [t if isinstance(t, dict) else {"text": t} for t in texts]
        )
    )


def test_query_matches_sql_definition(spark, small):
    result_df = queries.benchmark_overlap(spark, small)
    assert_matches_sql(
        result_df, connect_duckdb(small), load_statement("benchmark_overlap")
    )
    assert result_df.filter("contaminated").count() > 0


@pytest.mark.parametrize("slice_bytes", [1 << 20, 200])
def test_overlapping_ngrams_of_varying_length_match_brute_force(spark, slice_bytes):
    rng = random.Random(0)

    def make_text(count):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(count)
        )

    texts = [*(make_text(rng.randrange(700)) for _ in range(30)), *EDGE_CASE_TEXTS]
    items = [
        *(make_text(count) for count in range(4, 16)),
        "X",
        "字 🙂 z",
        None,
        "",
        "?",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    benchmark_df = benchmark(spark, items)
    result_df = find_contamination(
        docs_df.union(docs_df),
        benchmark_df.union(benchmark_df),
        window=7,
        slice_bytes=slice_bytes,
    )
    expected = list(brute_force_contamination(texts, items, 7))
    assert rows(result_df) == expected

    clean_df = drop_contaminated(
        docs_df, benchmark_df, window=7, slice_bytes=slice_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id") == [
        (doc_id,)
        for doc_id, _, matched_positions, _ in expected
        if not matched_positions
    ]


def test_finds_passage_at_end_of_long_text_but_not_across_documents(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [
        " ".join([*words(0, 300_000), passage]),
        "one two three four five",
        "six seven eight nine ten",
    ]
    null_id_benchmark_df = benchmark(spark, [{"item_id": None, "text": passage}])
    result_df = find_contamination(
        documents(spark, texts).coalesce(1), null_id_benchmark_df
    )
    assert rows(result_df) == [
        (1, 300_010, list(range(300_000, 300_010)), []),
        (2, 5, [], []),
        (3, 5, [], []),
    ]


def test_handles_empty_tables(spark):
    assert rows(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    ) == [(1, 2, [], [])]
    assert (
        rows(find_contamination(documents(spark, []), benchmark(spark, ["a b"]))) == []
    )


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 500, (300, 10)), np.arange(300))
    assert matcher.shifts.mean() > 7
    assert len(matcher.stops(rng.integers(0, 500, 100_000))) < 1000
