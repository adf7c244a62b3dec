import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closingbell.llm import queries
from closingbell.llm.hashing import GOLDEN_RATIO_64, hash_strings
from closingbell.llm.languages import fit_languages, identify_languages
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    brute_force_marginals,
    with_conflicting_columns,
    words,
)
from tests.support import read_records, rows

# Syllables for three synthetic languages. The word "an" is shared by all three.
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "an"),
    "bb": ("sch", "tz", "ür", "an"),
    "cc": ("жи", "ды", "ро", "an"),
}


def text(language: str, seed: int, count: int = 40) -> str:
    return " ".join(words(seed, count, LANGUAGES[language]))


TRAINING_RECORDS = [
    {"text": text(lang, n), "lang": lang}
    for n, lang in enumerate(["aa"] * 300 + ["bb"] * 40 + ["cc"] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        {"text": None, "lang": "aa"},
        {"text": text("aa", 0)},
        {"doc_id": None, "text": "", "lang": "bb"},
    ]
    docs_df = with_conflicting_columns(documents(spark, TRAINING_RECORDS + edge_cases))
    return fit_languages(docs_df.union(docs_df), max_documents=100)


def test_predicts_language_of_held_out_documents(spark, medium):
    predictions = collect_by_doc_id(queries.languages(spark, medium))
    ground_truth = read_records(medium, "documents")
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in ground_truth
        if predictions[doc["doc_id"]].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_detects_language_switch_at_exact_word_offset(spark, model):
    mixed_text = f"{text('aa', 900, 19)} kalomi SCHÜRTZ an an tzürsch жидыро {text('cc', 901, 5)}"
    (row,) = identify_languages(documents(spark, [mixed_text]), model).collect()
    assert list(map(tuple, row.spans)) == [("aa", 0, 20), ("bb", 20, 4), ("cc", 24, 6)]
    word_lengths = [len(word) for word in mixed_text.split()]
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx(sum(word_lengths[:20]) / sum(word_lengths), abs=0.03),
    )


def test_scores_long_text_without_truncation(spark, model):
    long_text = f"{text('aa', 1, 150_000)} {text('cc', 2, 250_000)}"
    (row,) = identify_languages(documents(spark, [long_text]), model).collect()
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.625, abs=0.01))


def test_text_without_letters_is_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "12 + 3", "— … 🙂 ٣", "字"])
    )
    predictions = rows(
        identify_languages(docs_df.union(docs_df), model),
        "doc_id",
        "lang_pred",
        "score",
        "spans",
    )
    assert predictions[:8] == [(n, "und", 0.0, []) for n in (1, 1, 2, 2, 3, 3, 4, 4)]
    assert predictions[8][1] in LANGUAGES and model.languages == tuple(LANGUAGES)


def test_breaks_language_ties_alphabetically(spark):
    no_vocab_model = fit_languages(
        documents(spark, [{"text": "1", "lang": "zz"}, {"text": "2", "lang": "yy"}])
    )
    assert rows(
        identify_languages(documents(spark, ["word"]), no_vocab_model),
        "lang_pred",
        "score",
    ) == [("yy", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_languages(documents(spark, []))
    assert rows(
        identify_languages(documents(spark, ["word"]), empty_model), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents(spark, []), empty_model).count() == 0


def test_scores_match_reference_features_and_brute_force_marginals(spark, model):
    def hash_word(word):
        return hash_strings(pa.array([word])).view(np.int64)[0]

    ranks_by_language = []
    for lang in LANGUAGES:
        word_counts = Counter(
            word
            for doc in TRAINING_RECORDS
            if doc["lang"] == lang
            for word in doc["text"].split()
        )
        ranked = sorted(
            (-count, hash_word(word), word) for word, count in word_counts.items()
        )
        ranks_by_language.append(
            {word: rank for rank, (*_, word) in enumerate(ranked, 1)}
        )

    def iter_feature_indices(word):
        """Yield weight row indices for the word's n-grams and frequency ranks. N-grams with a space are affixes."""
        padded = f" {word} \0\0\0"
        for start in range(len(word) + 2):
            ngram_hash = 0
            for character in padded[start : start + 4]:
                ngram_hash = (
                    (ngram_hash + ord(character) + 1) * int(GOLDEN_RATIO_64) % 2**64
                )
                yield ngram_hash >> 48
        for language_index, word_ranks in enumerate(ranks_by_language):
            if word in word_ranks:
                yield 2**16 + 3 * language_index + (word_ranks[word] > 10) + (
                    word_ranks[word] > 100
                )

    texts = [
        "an",
        "anan An",
        "x yz, q",
        "an KAlo—tzür an",
        "kaжи anananan ды an",
        "éa 12 ro",
    ]
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    for doc_id, doc_text in enumerate(texts, 1):
        doc_words = re.findall(r"[^\W\d]+", doc_text.lower())
        scores = np.array(
            [
                model.weights[list(iter_feature_indices(word))].sum(axis=0)
                for word in doc_words
            ]
        )
        language_shares = np.average(
            brute_force_marginals(scores, model.transitions),
            axis=0,
            weights=list(map(len, doc_words)),
        )
        assert (
            predictions[doc_id].lang_pred == model.languages[language_shares.argmax()]
        )
        assert predictions[doc_id].score == pytest.approx(
            language_shares.max(), abs=1e-4
        )


def test_scripts_without_spaces_are_counted_per_character(spark):
    def make_unspaced_text(seed, alphabet, num_sentences):
        rng = random.Random(seed)
        return "".join(
            "".join(rng.choices(alphabet, k=20)) + rng.choice("。、\u3000")
            for _ in range(num_sentences)
        )

    scripts = {"ja": "あいうえおかきくけこ", "zh": "天地人山水火木金土日"}
    cjk_records = [
        {"text": make_unspaced_text(n, alphabet, 10_000), "lang": lang}
        for lang, alphabet in scripts.items()
        for n in range(10)
    ]
    model = fit_languages(documents(spark, cjk_records + TRAINING_RECORDS[:10]))
    mixed_text = (
        make_unspaced_text(98, scripts["zh"], 100)
        + "kalomi\u00a0lomika，mikalo—kalo miloka loka"
    )
    test_df = documents(
        spark,
        [
            *(make_unspaced_text(99, alphabet, 5000) for alphabet in scripts.values()),
            mixed_text,
        ],
    )
    predictions = collect_by_doc_id(identify_languages(test_df, model))
    assert [(row.lang_pred, round(row.score, 2)) for row in predictions.values()] == [
        ("ja", 1),
        ("zh", 1),
        ("zh", 0.98),
    ]
    assert list(map(tuple, predictions[3].spans)) == [("zh", 0, 2000), ("aa", 2000, 6)]


def test_trains_on_long_words_without_truncation(spark):
    training_records = [
        {"text": "x" * 300 + suffix * 5, "lang": suffix}
        for suffix in "pq"
        for _ in range(5)
    ]
    model = fit_languages(documents(spark, training_records))
    assert len(model.lexicon.words) == 2
    predictions_df = identify_languages(documents(spark, ["qqqq", "pppp"]), model)
    assert rows(predictions_df, "doc_id", "lang_pred") == [(1, "q"), (2, "p")]
