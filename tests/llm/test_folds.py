"""Check that queries that train a model do not leak held-out documents into training."""

import zlib

import pytest

from closingbell.llm import queries
from closingbell.llm.tables import DOCUMENTS, LABELS
from closingbell.runtime import run_in_parallel
from tests.support import assert_same_rows, read_records, rows, write_table


@pytest.mark.parametrize(
    ("query", "fold", "folds", "table", "changes"),
    [
        (queries.quality_scores, 1, 3, LABELS, {"quality": 0}),
        (queries.languages, 2, 4, DOCUMENTS, {"lang": "xx", "source": "other"}),
        (queries.perplexities, 0, 10, DOCUMENTS, {"text": "the the the of of"}),
    ],
    ids=["quality", "languages", "perplexity"],
)
def test_held_out_data_does_not_leak_into_training(
    spark, small, tmp_path, query, fold, folds, table, changes
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    for input_table in (DOCUMENTS, LABELS):
        records = read_records(small, input_table.name)
        modified = [
            (
                row | changes
                if input_table is table and is_held_out(row["doc_id"])
                else row
            )
            for row in records
        ]
        assert (modified != records) == (input_table is table)
        write_table(tmp_path / f"{input_table.name}.parquet", input_table, modified)

    before, after = run_in_parallel(
        spark,
        lambda: rows(query(spark, small)),
        lambda: rows(query(spark, str(tmp_path))),
    )
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in before)
    if "text" in changes:
        before, after = (
            [row for row in result if not row[1]] for result in (before, after)
        )
    assert_same_rows(after, before)
