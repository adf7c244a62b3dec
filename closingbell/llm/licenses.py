"""Detect license statements in text using ordered signature rules.

Rules are regular expressions over a text's words; `license_rules.txt` defines about three hundred. A single keyword
lookup prefilters the rules to run on each text, and most texts have no candidate rules.
When detections overlap, the higher-priority evidence kind wins, and a detection nested in another is suppressed:
"CC BY" within "CC BY-NC 4.0" does not count as a separate license. No shuffle is required.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from importlib.resources import files
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_type

from closingbell.llm.ragged import to_list_array, lengths_to_offsets, run_boundaries
from closingbell.llm.texts import LETTERS_AND_DIGITS, map_text_chunks, split_words


class EvidenceKind(IntEnum):
    """Kinds of evidence, in ascending order of priority."""

    PHRASE, NAME, VERSION, LINK, WORDING, TAG, DENIAL = range(7)


# Confidence that the text itself is under the license, by evidence kind. These values are heuristic, not measured.
_CONFIDENCE_BY_KIND = dict(
    zip(EvidenceKind, (0.5, 0.6, 0.8, 0.85, 0.95, 0.99, 0.0), strict=True)
)

_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


@dataclass(frozen=True)
class Rule:
    """A license signature. Every match of `pattern` must contain one of the `keywords`; denials have no `label`."""

    kind: EvidenceKind
    label: str | None
    keywords: tuple[str, ...]
    pattern: str

    @classmethod
    def of_phrase(cls, phrase: str, label: str) -> Rule:
        """Create a rule that matches an exact lowercase phrase."""
        return cls(EvidenceKind.PHRASE, label, (phrase.split()[0],), re.escape(phrase))


def read_rules(text: str | None = None) -> list[Rule]:
    """Parse rules in the `license_rules.txt` format, reading that file if `text` is None."""
    text = (
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
        if text is None
        else text
    )
    macros, rules = {}, []
    for line in text.splitlines():
        if line.strip() and not line.startswith("#"):
            kind, name, rest = re.sub(
                r"<(\w+)>", lambda match: macros[match[1]], line.strip()
            ).split(maxsplit=2)
            if kind == "define":
                macros[name] = rest
            else:
                label, (keywords, pattern) = None if name == "-" else name, rest.split(
                    maxsplit=1
                )
                rules.append(
                    Rule(
                        EvidenceKind[kind.upper()],
                        label,
                        tuple(keywords.split("|")),
                        pattern,
                    )
                )
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` for each row of `docs` (doc_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. `detections` lists all matches
    in text order, including `suppressed` ones. `labels` holds the sorted, distinct labels of the unsuppressed
    matches, and `score` is their highest confidence, or 0 if there are none. Ties go to the earlier rule.

    A null or empty text has no words. Texts are scanned independently and without truncation: duplicate rows are
    preserved and empty input gives empty output. IDs may be null, and other columns are ignored.
    """
    scanned_df = docs.select("doc_id", _scan(rules).alias("scan")).select(
        "doc_id", "scan.*"
    )
    active_detections = _filter_active_detections(col("detections"))
    score = coalesce(array_max(active_detections["confidence"]), lit(0.0))
    return scanned_df.withColumns(
        {
            "labels": array_sort(array_distinct(active_detections["label"])),
            "score": score,
        }
    )


def drop_by_license_family(
    docs: DataFrame, families: Collection[str], rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Drop rows with a license in any of `families`, keeping all columns. `cc-by-nc` also matches its variants."""

    def is_excluded(label: Column) -> Column:
        prefixes = array(*(lit(f"{family}-") for family in families))
        return exists(
            prefixes, lambda prefix: concat(label, lit("-")).startswith(prefix)
        )

    return docs.where(
        ~exists(
            _filter_active_detections(_scan(rules)["detections"])["label"], is_excluded
        )
    )


class Match(NamedTuple):
    """A rule match over the word range [`start`, `end`). `place` is the rule's index in the rule list."""

    start: int
    end: int
    place: int
    rule: Rule


def resolve_overlaps(matches: Iterable[Match]) -> set[Match]:
    """Select matches by priority, skipping any nested in a selected match or overlapping one of a stronger kind."""
    selected = set()
    max_end_by_word = defaultdict(int)
    kind_by_word = {}
    for match in sorted(
        matches,
        key=lambda match: (-match.rule.kind, match.start - match.end, match.place),
    ):
        kind, word_indices = match.rule.kind, range(match.start, match.end)
        if max_end_by_word[match.start] < match.end and all(
            kind_by_word.get(i, kind) == kind for i in word_indices
        ):
            selected.add(match)
            for i in word_indices:
                max_end_by_word[i], kind_by_word[i] = (
                    max(max_end_by_word[i], match.end),
                    kind,
                )
    return selected


class LicenseScanner:
    """Applies rules to a column of texts inside a task."""

    def __init__(self, rules: Sequence[Rule]):
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword].append(rule_id)
        self.rules = list(rules)
        self.keywords = pa.array(list(rule_ids_by_keyword), pa.string())
        self.gated = list(rule_ids_by_keyword.values())
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, lengths = split_words(texts, LETTERS_AND_DIGITS)
        keyword_ids, offsets = pc.index_in(words, self.keywords), lengths_to_offsets(
            lengths
        )
        text_ids = (
            np.searchsorted(
                offsets, np.flatnonzero(keyword_ids.is_valid()), side="right"
            )
            - 1
        )
        keyword_ids, detections = keyword_ids.drop_null().to_numpy(), [[]] * len(texts)
        for start, end in pairwise(run_boundaries(text_ids)):
            text_id = text_ids[start]
            rule_ids = {
                rule_id
                for keyword_id in set(keyword_ids[start:end])
                for rule_id in self.gated[keyword_id]
            }
            detections[text_id] = self.detect(
                words[offsets[text_id] : offsets[text_id + 1]], rule_ids
            )
        return pa.StructArray.from_arrays(
            [lengths, pa.array(detections, pa.list_(_DETECTION_TYPE))],
            fields=list(_SCAN_RESULT_TYPE),
        )

    def detect(self, words: pa.Array, rule_ids: Iterable[int]) -> list[dict]:
        """Apply the rules indexed by `rule_ids` to one text's words and return the detections."""
        joined = (
            b" "
            + pc.binary_join(
                to_list_array(words.cast(pa.binary()), [len(words)]), b" "
            )[0].as_py()
            + b" "
        )
        spans = [
            (regex_match.span(), rule_id)
            for rule_id in rule_ids
            for regex_match in self.patterns[rule_id].finditer(joined)
        ]
        space_offsets = (
            np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
            if spans
            else None
        )
        matches = sorted(
            Match(
                *space_offsets.searchsorted(span).tolist(), rule_id, self.rules[rule_id]
            )
            for span, rule_id in spans
        )
        selected = resolve_overlaps(matches)
        return [
            {
                "label": match.rule.label,
                "kind": match.rule.kind.name.lower(),
                "first_word": match.start,
                "n_words": match.end - match.start,
                "confidence": _CONFIDENCE_BY_KIND[match.rule.kind],
                "suppressed": match not in selected,
            }
            for match in matches
        ]


def _scan(rules: Sequence[Rule] | None) -> Column:
    return map_text_chunks(
        LicenseScanner(read_rules() if rules is None else rules),
        from_arrow_type(_SCAN_RESULT_TYPE).simpleString(),
        "text",
    )


def _filter_active_detections(detections: Column) -> Column:
    return F.filter(
        detections,
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
