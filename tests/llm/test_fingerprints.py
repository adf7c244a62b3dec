import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from closingbell.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from closingbell.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf, with_conflicting_columns


def versions(spark, pairs):
    return with_conflicting_columns(
        create_local_dataframe(spark, pairs, "old string, new string")
    )


def lines(numbers) -> str:
    return "\n".join(f"Paragraph {number}" for number in numbers)


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    random_pairs = [
        [lines(rng.choices(range(size), k=rng.randint(0, size))) for _ in "ab"]
        for size in range(1, 150)
    ]
    pairs = [
        *random_pairs,
        *random_pairs[:3],
        (lines(range(300)), ""),
        *((old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS),
    ]
    passthrough_columns = [
        "old",
        "new",
        paragraph_digests("old").alias("before"),
        paragraph_digests("new").alias("after"),
    ]
    comparison_df = compare_versions(
        versions(spark, pairs), "old", ["new"], passthrough_columns
    )
    assert not uses_python_udf(comparison_df)

    results = comparison_df.collect()
    assert (
        len(results) == len(pairs) and len({new.cells for _, _, (new,) in results}) > 2
    )
    for passthrough, base, (new,) in results:
        before, after = (
            Counter(filter(None, (text or "").split("\n")))
            for text in (passthrough.old, passthrough.new)
        )
        assert new.removed == sorted(set(passthrough.before) - set(passthrough.after))
        assert new.added == sorted(set(passthrough.after) - set(passthrough.before))
        assert (len(new.removed), len(new.added)) == (
            (before - after).total(),
            (after - before).total(),
        )
        union_size = (before | after).total()
        assert new.likeness == pytest.approx(
            (before & after).total() / union_size if union_size else 1
        )
        assert (base.fingerprint == new.fingerprint) == (
            before == after
        ) and base.paragraphs == before.total()


def test_long_text_fingerprints_are_compact_and_recover_small_edits(spark):
    long_text = lines(range(20_000))
    versions_df = versions(
        spark, [(long_text, lines(range(2, 20_001))), (long_text, lines(range(15_000)))]
    )
    fingerprints_df = versions_df.select(
        fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    (passthrough, small_diff), (_, large_diff) = compare_fingerprints(
        fingerprints_df, "a", "b", keep=[length("a").alias("size")]
    ).collect()
    assert (
        passthrough.size,
        len(small_diff.removed),
        len(small_diff.added),
        small_diff.likeness,
    ) == (1632, 2, 1, 19_998 / 20_001)
    assert large_diff is None

    retried_diff = (
        compare_versions(versions_df, "old", ["new"]).collect()[1].versions.new
    )
    assert (len(retried_diff.removed), retried_diff.added, retried_diff.likeness) == (
        5000,
        [],
        0.75,
    )


def test_handles_empty_input(spark):
    assert compare_versions(versions(spark, []), "old", ["new"]).count() == 0
