"""Tests for license detection. The notices are synthetic, built from phrases used in real licenses."""

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from closingbell.llm import queries
from closingbell.llm.licenses import (
    EvidenceKind,
    Match,
    Rule,
    LicenseScanner,
    drop_by_license_family,
    resolve_overlaps,
    read_rules,
    scan_licenses,
)
from closingbell.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_records, rows, write_table

RULES = read_rules()
NOTICES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike License 3.0": ["cc-by-sa-3.0"],
    "CC BY, see https://creativecommons.org/licenses/by-nd/4.0/": [
        "cc-by",
        "cc-by-nd-4.0",
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License,"
    " or\n# (at your option) any later version.": ["gpl-3.0-or-later"],
    "GNU Lesser General Public License, v2.1": ["lgpl-2.1"],
    "GNU General Public License, version 9": ["gpl"],
    "Dual-licensed: MIT License or Apache License, Version 2.0": ["apache-2.0", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "This is not licensed under the MIT License. All Rights Reserved.": [
        "all-rights-reserved"
    ],
    "The MIT licence is compatible with the GNU GPL v3.": ["mit"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Submit license plates; Kaffee mit Milch; access by car": [],
}


def suppresses(match: Match, other: Match) -> bool:
    if match.rule.kind != other.rule.kind:
        return (
            match.rule.kind > other.rule.kind
            and match.start < other.end
            and other.start < match.end
        )
    return (
        match.place < other.place
        if match[:2] == other[:2]
        else match.start <= other.start and other.end <= match.end
    )


def brute_force_resolve_overlaps(matches: list[Match]) -> set[Match]:
    def is_unsuppressed(match):
        return not any(
            suppresses(other, match) and is_unsuppressed(other) for other in matches
        )

    return set(filter(is_unsuppressed, matches))


def brute_force_license_matches(text: str | None) -> list[tuple]:
    """Match every rule against the full text, without keyword prefiltering."""
    normalized = " ".join(split_words(text))
    matches = sorted(
        Match(
            normalized.count(" ", 0, regex_match.start()),
            normalized.count(" ", 0, regex_match.end()) + 1,
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(RULES)
        for regex_match in re.finditer(
            f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized
        )
    )
    unsuppressed = brute_force_resolve_overlaps(matches)
    return [
        (
            match.rule.label,
            match.start,
            match.end - match.start,
            match not in unsuppressed,
        )
        for match in matches
    ]


def test_every_rule_detects_text_matching_its_pattern():
    assert len(set(RULES)) == len(RULES) > 250
    for rule in RULES:

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(
            st.just(LicenseScanner([rule])),
            st.from_regex(rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True),
        )
        def assert_detected(scanner, text):
            assert scanner(pa.array([text]))[0]["detections"].as_py(), scanner.rules

        assert_detected()


def test_assigns_most_specific_labels_to_notices(spark):
    result_df = scan_licenses(documents(spark, NOTICES))
    assert [labels for _, labels in rows(result_df, "doc_id", "labels")] == list(
        NOTICES.values()
    )
    assert all(
        (row.score > 0.5) == bool(row.labels) and row.score < 1
        for row in result_df.collect()
    )
    assert "Exchange" not in get_executed_plan(result_df)


@given(
    st.lists(
        st.tuples(
            st.integers(0, 8),
            st.integers(1, 5),
            st.sampled_from(list(EvidenceKind)[:3]),
        ),
        max_size=8,
    )
)
def test_resolve_overlaps_matches_brute_force(spans):
    matches = [
        Match(start, start + length, rule_index, Rule(kind, "x", (), ""))
        for rule_index, (start, length, kind) in enumerate(spans)
    ]
    assert resolve_overlaps(matches) == brute_force_resolve_overlaps(matches)


def test_scanner_matches_brute_force_on_random_notice_fragments():
    rng = random.Random(0)
    tokenized_notices = [notice.split(" ") for notice in NOTICES]
    texts = [
        " ".join(
            " ".join(tokens[rng.randrange(3) :])
            for tokens in rng.choices(tokenized_notices, k=n % 5)
        )
        for n in range(150)
    ]
    for text, scan in zip(
        texts, LicenseScanner(RULES)(pa.array(texts)).to_pylist(), strict=True
    ):
        actual = [
            (match["label"], match["first_word"], match["n_words"], match["suppressed"])
            for match in scan["detections"]
        ]
        assert actual == brute_force_license_matches(text)


def test_query_reports_every_base_phrase_occurrence(spark, medium, tmp_path):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        "cc cc by by CC_BY; Apache-License é mit licenseé",
    ]
    texts += [doc["text"] for doc in read_records(medium, "documents")]
    write_table(
        tmp_path / "documents.parquet", DOCUMENTS, [{"text": text} for text in texts]
    )
    results = collect_by_doc_id(queries.license_labels(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts, 1):
        row, doc_words = results[doc_id], split_words(text)
        phrases = [
            (phrase.split(), label) for phrase, label in queries.BASE_LICENSES.items()
        ]
        labels_by_offset = {
            start: label
            for words, label in phrases
            for start in range(len(doc_words))
            if doc_words[start : start + len(words)] == words
        }
        assert (row.n_words, row.n_base) == (len(doc_words), len(labels_by_offset))
        assert (row.first_word, row.last_word) == (
            min(labels_by_offset, default=None),
            max(labels_by_offset, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_offset.values())))
        assert row.labels == ",".join(
            sorted({*labels_by_offset.values(), *row.resolved_labels.split(",")} - {""})
        )
    assert results[1].labels == "cc-by,cc-by-nc-sa-4.0"


def test_handles_edge_case_rows(spark):
    long_text = f"{prose(1, 8000)} {'MIT License. ' * 20_000} All rights reserved"
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, {"doc_id": None, "text": long_text}])
    )
    results = rows(
        scan_licenses(docs_df.union(docs_df)), "doc_id", "n_words", "labels", "score"
    )
    assert results[:2] == [(None, 240_003, ["all-rights-reserved", "mit"], 0.6)] * 2
    assert results[2::2] == [
        (n, len(split_words(text)), [], 0) for n, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_drops_excluded_license_families_including_variants(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, ["CC BY-NC-ND 3.0", "CC BY 4.0", None, "GPLv3", "LGPLv3", "GNU GPL"]
        )
    )
    filtered_df = drop_by_license_family(docs_df, ["cc-by-nc", "gpl"])
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "doc_id") == [
        (2,),
        (3,),
        (5,),
    ]
