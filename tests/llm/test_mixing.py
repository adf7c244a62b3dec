from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from closingbell.llm import queries
from closingbell.llm.mixing import (
    apply_mix,
    count_copies,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from closingbell.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import read_records, rows


def compute_capped_targets(sizes: dict, weights: dict, budget: float = 1.0) -> dict:
    """Compute per-source targets, redistributing the excess until no source exceeds its cap."""
    capped = set()
    while True:
        remaining = budget * sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped) or 1
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_near_targets(count_rows, weights, budget=1.0):
    by_source = defaultdict(list)
    for row in count_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_capped_targets(sizes, weights, budget).items():
        group = by_source[source]
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx([target] * len(group))
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 0.5
        )
        assert max(row.copies for row in group) <= min(
            3, min(row.copies for row in group) + 1
        )


def test_source_mix_meets_targets_without_python_udfs(spark, medium):
    docs = read_records(medium, "documents")
    mix_df = queries.source_mix(spark, medium)
    assert rows(mix_df, "doc_id", "size") == [
        (doc["doc_id"], len(doc["text"].encode().split())) for doc in docs
    ]
    assert_near_targets(
        mix_df.collect(),
        {s: 1 + n % 3 for n, s in enumerate(sorted({doc["source"] for doc in docs}))},
    )
    assert not uses_python_udf(mix_df)


def test_budgets_are_nested_and_met_with_caps_and_refinement(spark):
    sources = (
        ["hot"] * 9000
        + ["small"] * 30
        + ["tiny"] * 3
        + [None] * 900
        + ["unweighted"] * 50
        + [""] * 2000
    )
    records = [(n, source, n % 17) for n, source in enumerate(sources)]
    sizes_df = create_local_dataframe(
        spark, records, "doc_id bigint, source string, size bigint"
    )
    weights = {"hot": 1.0, "small": 5.0, "tiny": 1.0, None: 2.0, "": 2.0}
    weights_df = create_local_dataframe(
        spark,
        [*weights.items(), ("absent", 9.0), ("hot", 0.5)],
        "source string, weight double",
    )
    budgets = (0.0, 0.1, 1.0, 1.7, 5.0)
    count_rows = count_copies(
        sizes_df, plan_mix(sizes_df, weights_df, budgets)
    ).collect()
    for budget in budgets:
        assert_near_targets(
            [row for row in count_rows if row.budget == budget],
            weights | {"unweighted": 0},
            budget,
        )

    copies = defaultdict(list)
    for row in sorted(count_rows, key=lambda row: row.budget):
        copies[row.doc_id].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies.values())
    assert set(
        count_copies(
            sizes_df, plan_mix(sizes_df.repartition(7), weights_df, budgets)
        ).collect()
    ) == set(count_rows)


def test_selection_matches_running_sum_in_hash_order(spark):
    records = [(n, ["a", "a", "a", "b", None][n % 5], n * n % 41) for n in range(6000)]
    sizes_df = create_local_dataframe(
        spark, records, "doc_id bigint, source string, size bigint"
    )
    weights = {"a": 1, "b": 2, None: 3}
    hashes = dict(
        sizes_df.select(
            "doc_id", xxhash64(lit("mix"), col("doc_id").cast("string"))
        ).collect()
    )
    totals = {
        source: sum(size for _, doc_source, size in records if doc_source == source)
        for source in weights
    }

    expected = {}
    for source, target in compute_capped_targets(totals, weights).items():
        passes, remaining = divmod(round(target), totals[source])
        for _, doc_id, size in sorted(
            (hashes[n] % 2**64, n, size)
            for n, doc_source, size in records
            if doc_source == source
        ):
            expected[doc_id], remaining = (
                size * (passes + (2 * remaining >= size)),
                remaining - size,
            )
    counts_df = count_copies(
        sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1, 2, 3)))
    )
    assert dict(rows(counts_df, "doc_id", "taken")) == expected


def test_weights_cycle_by_code_point_with_null_last(spark):
    sizes_df = compute_document_sizes(
        documents(
            spark, [{"source": source} for source in ["b", None, "B", "é", "a", "a"]]
        )
    )
    assert dict(assign_cyclic_weights(sizes_df, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_apply_mix_replicates_edge_case_rows_by_copy_count(spark):
    edge_cases = [{"text": text, "source": "odd"} for text in EDGE_CASE_TEXTS]
    duplicates = [{"doc_id": None, "text": "a b c", "source": None}] * 2
    others = [{"text": "w " * 300_000, "source": "long"}, {"source": "z"}]
    docs = with_conflicting_columns(documents(spark, edge_cases + duplicates + others))
    sizes_df = compute_document_sizes(docs)
    plan = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1, 2, 3)))
    count_rows = count_copies(sizes_df, plan).collect()
    mixed_df = apply_mix(docs, plan)
    assert_near_targets(count_rows, {"long": 1, "odd": 2, "z": 3, None: 1})
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in count_rows for _ in range(r.copies)
    )


def test_empty_input(spark):
    sizes_df = compute_document_sizes(documents(spark, []))
    assert (
        count_copies(
            sizes_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1,)))
        ).count()
        == 0
    )
