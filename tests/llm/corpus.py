"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from closingbell.llm.tables import DOCUMENTS
from tests.support import make_table_df

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_WHITESPACE = r"[^\x20\x09-\x0D]+"
SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "pe", "du")

# Inputs that commonly break text operators.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r ",
    "\n\n",
    "!!! ???",
    "x",
    "Ünï 字 🙂 z\x00q",
    "a\r\nb\n\nc\n",
)

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "score block row key draw size copies count label kept text_ class_id position version found trained"
_INTERNAL_COLUMN_NAMES += " phrase words word n scan labels detections range next guest"


def split_words(text: str | None, pattern: str = ALPHANUMERIC) -> list[str]:
    """Lowercase ASCII letters only and return all matches of `pattern`."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def words(seed: int, count: int, syllables: Iterable[str] = SYLLABLES) -> list[str]:
    rng, syllables = random.Random(seed), list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, lines: int = 4, per_line: int = 25) -> str:
    return "\n".join(
        " ".join(words(seed * 100_003 + n, per_line)).capitalize() + "."
        for n in range(lines)
    )


def junk(seed: int, lines: int = 4) -> str:
    return prose(seed, lines).upper().replace(" ", "### ")


def documents(spark: SparkSession, texts: Iterable[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 1. Each entry is a text or a dict of column values."""
    return make_table_df(
        spark,
        DOCUMENTS,
        [text if isinstance(text, dict) else {"text": text} for text in texts],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*_INTERNAL_COLUMN_NAMES.split(), "odd.name"], lit("extra"))
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))


def brute_force_marginals(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute per-position label marginals for one short chain by enumerating all label sequences."""
    marginals = np.zeros(scores.shape)
    positions = np.arange(len(scores))
    for labels in product(range(len(transitions)), repeat=len(scores)):
        total = scores[positions, labels].sum(dtype=float) + sum(
            float(transitions[pair]) for pair in pairwise(labels)
        )
        marginals[positions, labels] += np.exp(total)
    return marginals / marginals.sum(axis=1, keepdims=True)
