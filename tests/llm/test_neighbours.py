import random

import pytest

from closingbell.llm.neighbours import with_next_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_matches_sorted_reference(spark, records):
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in records])
    )
    distinct = {(doc_id, text or "") for doc_id, text in records}
    ordered = sorted(
        distinct, key=lambda row: (row[0] is None, row[0], row[1].encode())
    )
    paired_df = with_next_text(docs)
    assert_same_rows(
        paired_df.collect(),
        [(*ordered[n - 1], text) for n, (_, text) in enumerate(ordered)],
    )
    assert not uses_python_udf(paired_df)


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [7],
        [None],
        [-(2**63), *range(-1500, 3000), 10**12, 2**63 - 1],
        random.Random(0).sample(range(2**62), 3000),
    ],
    ids=["none", "one", "only null", "dense with outliers", "sparse"],
)
def test_pairs_each_document_with_next_text(spark, ids):
    assert_matches_sorted_reference(
        spark, [(doc_id, f"text {doc_id}") for doc_id in ids]
    )


def test_handles_null_and_duplicate_ids_in_skewed_ranges(spark, tiny_tasks):
    records = [
        (doc_id, text)
        for doc_id in (None, 0, 5, 4096)
        for text in (*EDGE_CASE_TEXTS, "long " * 100_000)
    ]
    assert_matches_sorted_reference(spark, records * 2 + [(1, "alone")])
