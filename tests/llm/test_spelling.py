import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkContext

from closingbell.llm.bloom import (
    WordCodePoints,
    Shards,
    get_bit_masks,
    get_block_indices,
)
from closingbell.llm.spelling import (
    SpellingConfig,
    group_spellings,
    extract_latin_words,
    find_single_edit_pairs,
)
from closingbell.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
    words,
)
from tests.support import rows

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def is_within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    first_diff = next((i for i, letter in enumerate(a) if letter != b[i]), len(a))
    return a[first_diff + (len(a) == len(b)) :] == b[first_diff + 1 :]


def brute_force_corrections(occurrences: list[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if n >= 3 and len(word) >= 5
    }
    neighbours = {
        word: sorted(
            (-n, other)
            for other, n in counts.items()
            if is_within_one_edit(word, other)
        )
        for word in counts
    }
    corrections = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


@given(st.lists(st.none() | st.text() | st.text("aZÀÿĀ×¿ 字"), max_size=6))
def test_extract_latin_words_matches_regex(texts):
    extracted, lengths = extract_latin_words(pa.array(texts, pa.string()))
    expected = [split_words(text, LATIN_WORD_PATTERN) for text in texts]
    assert (extracted.to_pylist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_edit_hash_matches_hash_of_edited_word():
    vocabulary = ["abba", "éa", "zzz🙂b"]
    code_points = WordCodePoints(pa.array(vocabulary))
    for letter, indices, hashes in code_points.edits(
        np.array([ord("b"), ord("é")], np.uint64)
    ):
        edits = zip(
            code_points.word[indices], code_points.position[indices], strict=True
        )
        edited = [
            vocabulary[word_index][:pos] + letter + vocabulary[word_index][pos + 1 :]
            for word_index, pos in edits
        ]
        assert hashes.tolist() == WordCodePoints(pa.array(edited)).hashes.tolist()


def test_bloom_filter_has_low_false_positive_rate():
    hashes = WordCodePoints(
        pa.array([f"{number:06d}" for number in range(400_000)])
    ).hashes
    shards, (known, unknown) = Shards.of({6: 20_000}), np.split(hashes, [20_000])
    blocks = np.zeros(shards.offsets[-1], np.int64)
    extent = shards.extents(np.array([6]))
    np.bitwise_or.at(blocks, get_block_indices(known, *extent), get_bit_masks(known))
    assert (
        0
        < np.mean(
            get_bit_masks(unknown) & ~blocks[get_block_indices(unknown, *extent)] == 0
        )
        < 0.001
    )


def test_dense_vocabulary_matches_brute_force(spark, tiny_tasks):
    rng = random.Random(0)
    occurrences = [
        word
        for word in words(1, 900, ["ab", "a", "Éb", "éba", "b"])
        for _ in range(2 ** rng.randrange(6))
    ]
    grouped = rows(
        group_spellings(
            documents(spark, [" ".join(occurrences[n::20]) for n in range(20)])
        )
    )
    assert grouped == brute_force_corrections(occurrences)
    assert (
        sum(correction not in (None, root) for _, correction, root, *_ in grouped) > 10
    )


def test_saturated_bloom_filters_yield_exact_pairs_with_bounded_broadcasts(
    spark, monkeypatch
):
    vocabulary = sorted(set(words(2, 900, ["a", "字b", "🙂", "cab"])))
    sizes = []
    broadcast = SparkContext.broadcast
    monkeypatch.setattr("closingbell.llm.bloom._LETTERS_PER_BLOCK", 150)
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda sc, bits: sizes.append(bits.nbytes) or broadcast(sc, bits),
    )
    counts_df = create_local_dataframe(
        spark, [(word, 1) for word in vocabulary], "word string, n bigint"
    )
    pairs = sorted(
        tuple(sorted(pair))
        for pair in rows(
            find_single_edit_pairs(counts_df, SpellingConfig(filter_bytes=40)),
            "word",
            "near",
        )
    )
    assert pairs == [
        pair for pair in combinations(vocabulary, 2) if is_within_one_edit(*pair)
    ]
    assert len(sizes) > 2 and max(sizes) == 40


def test_handles_ties_correction_chains_and_edge_case_rows(spark):
    chain = [word for length in range(5, 12) for word in ["q" * length] * 2**length]
    tied = (
        ["house"] * 2
        + ["Horse"] * 4
        + ["mouse"] * 4
        + ["hoÜse"] * 2
        + ["hoüse"] * 3
        + ["rare", "rarest"]
    )
    long_words = ["ab" * 50_000] * 4 + ["ab" * 49_999 + "b"] * 2
    texts = [*EDGE_CASE_TEXTS, "1".join(chain), "’".join(tied), " ".join(long_words)]
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": None, "text": text} for text in texts])
    )
    grouped = rows(group_spellings(docs.union(docs)))
    assert grouped == brute_force_corrections(
        [word for text in texts * 2 for word in split_words(text, LATIN_WORD_PATTERN)]
    )
    assert ("house", "horse", "horse", 4, 4, 8) in grouped and (
        "qqqqq",
        "q" * 6,
        "q" * 11,
        64,
        1,
        128,
    ) in grouped


def test_empty_input(spark):
    assert group_spellings(documents(spark, [])).count() == 0


def test_config_requires_dominance_greater_than_one():
    with pytest.raises(ValueError, match="dominance"):
        SpellingConfig(dominance=1)
