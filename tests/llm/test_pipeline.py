from collections import Counter

import pytest

import corpus_pipeline
from closingbell.llm.tables import BENCHMARK, DOCUMENTS, LABELS, stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import read_records, write_table

CLEAN, JUNK = range(1, 61), range(61, 81)
EXACT_COPY, NEAR_COPY, LEAK, LONG = 81, 82, 83, 84


@pytest.fixture
def folder(tmp_path):
    labels = [{"doc_id": n, "quality": int(n in CLEAN)} for n in range(1, 81, 2)]
    write_table(tmp_path / "labels.parquet", LABELS, labels)
    write_table(
        tmp_path / "benchmark.parquet",
        BENCHMARK,
        [{"text": prose(500, 1)}, {"text": None}],
    )
    write_table(tmp_path / "documents.parquet", DOCUMENTS, [])
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    injected_texts = [
        prose(1),
        f"{prose(2)} More.",
        f"{prose(400)}\n{prose(500, 1)}",
        prose(401, 3000),
    ]
    texts = [
        *map(prose, CLEAN),
        *map(junk, JUNK),
        *injected_texts,
        *EDGE_CASE_TEXTS[:4],
    ]
    records = [
        {"text": text, "source": ("a", "b", None)[n % 3]}
        for n, text in enumerate(texts)
    ]
    duplicate = records[4] | {"doc_id": 5}
    null_id_record = records[5] | {"doc_id": None}
    docs = with_conflicting_columns(
        documents(spark, [*records, duplicate, null_id_record])
    )
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, folder), name)
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert ids["quality"] == Counter(
        [*CLEAN, EXACT_COPY, NEAR_COPY, LEAK, LONG, 5, None]
    )
    assert ids["near_duplicates"] == Counter([*CLEAN, LEAK, LONG])
    assert ids["decontamination"] == Counter([*CLEAN, LONG])
    assert (
        ids["mixing"].keys() <= ids["decontamination"].keys() and ids["mixing"][1] == 3
    )
    assert ids["tokens"] == ids["mixing"]


def test_pipeline_produces_contiguous_token_stream(spark, small):
    output_rows = corpus_pipeline.run(spark, small).orderBy("start").collect()
    assert [row.start for row in output_rows] == [
        0,
        *(row.start + row.n_tokens for row in output_rows[:-1]),
    ]
    low_quality_ids = {
        label["doc_id"]
        for label in read_records(small, "labels")
        if label["quality"] == 0
    }
    assert len(output_rows) > 100 and not low_quality_ids & {
        row.doc_id for row in output_rows
    }


def test_empty_input_produces_empty_store(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", [None, 4, 4, 5]),
        ("near_duplicates", [1, 4, 5]),
        ("decontamination", [None, 1, 2, 4, 4, 5]),
        ("mixing", [None, 1, 2, 4, 4, 5]),
        ("tokens", [1, 2, 4, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_without_upstream_cleaning(
    spark, folder, tmp_path, name, expected
):
    write_table(tmp_path / "labels.parquet", LABELS, [])
    duplicate = {"doc_id": 4, "text": prose(4)}
    edge_cases = [
        None,
        "",
        {"doc_id": None, "text": prose(3)},
        duplicate,
        prose(5, 3000),
        duplicate,
    ]
    docs = with_conflicting_columns(documents(spark, edge_cases))
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert Counter(row.doc_id for row in output_df.collect()) == Counter(expected)
    assert name == "tokens" or output_df.columns == docs.columns
