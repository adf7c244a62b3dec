import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, isnull, lit, when

from closingbell.llm import queries
from closingbell.llm.exchange import (
    BLOCK_BYTES_CONF,
    FAN_OUT_CONF,
    Network,
    partition_into_blocks,
    read_replies,
)
from closingbell.llm.hashing import mix
from closingbell.llm.packing import pack
from closingbell.llm.perplexity import score_documents
from closingbell.llm.restaurants import (
    Prior,
    SamplerConfig,
    lookup_pair_counts,
    lookup_word_counts,
    predict,
    sample_seatings,
)
from closingbell.llm.vocabulary import WordPartitioner, WordList
from closingbell.runtime import create_local_dataframe
from tests.llm.corpus import (
    NON_WHITESPACE,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    split_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows, settings

END_TOKEN = ""
FAST_SETTINGS = SamplerConfig(burn_in=0, samples=1)


def tokens(text):
    return [*split_words(text, NON_WHITESPACE), END_TOKEN]


class ChineseRestaurantSampler:
    """Reference Gibbs sampler that tracks tables explicitly and reseats one customer at a time."""

    def __init__(self, prior, parent, rng):
        self.prior = prior
        self.parent = parent
        self.random = rng
        self.tables = {}
        self.customers = 0
        self.opened = 0

    def base(self, word):
        return (
            self.parent if isinstance(self.parent, float) else self.parent.predict(word)
        )

    def predict(self, word):
        discounted_count = sum(
            size - self.prior.discount for size in self.tables.get(word, ())
        )
        return (discounted_count + self.opening(word)) / (
            self.prior.strength + self.customers
        )

    def opening(self, word):
        return (self.prior.strength + self.prior.discount * self.opened) * self.base(
            word
        )

    def move(self, word, delta):
        sizes = self.tables.setdefault(word, [])
        cum_weights = np.cumsum(
            [*(size - self.prior.discount for size in sizes), self.opening(word)]
            if delta > 0
            else sizes
        )
        prev_table_count = len(sizes)
        table = np.searchsorted(cum_weights, self.random.random() * cum_weights[-1])
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        self.customers, self.opened = (
            self.customers + delta,
            self.opened + len(sizes) - prev_table_count,
        )
        if len(sizes) != prev_table_count and isinstance(
            self.parent, ChineseRestaurantSampler
        ):
            self.parent.move(word, delta)


def compute_reference_scores(train_texts, texts, config):
    bigrams = [
        pair for text in train_texts for pair in pairwise([END_TOKEN, *tokens(text)])
    ]
    rng = np.random.default_rng(0)
    parent = ChineseRestaurantSampler(
        config.parent, 1 / (len({word for _, word in bigrams}) + 1), rng
    )
    contexts = {
        context: ChineseRestaurantSampler(config.contexts, parent, rng)
        for context, _ in bigrams
    }
    doc_bigrams = [list(pairwise([END_TOKEN, *tokens(text)])) for text in texts]
    mean_probs = Counter()
    for sweep in range(30):
        for context, word in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].move(word, delta)
        if sweep >= 10:
            mean_probs.update(
                {
                    (u, w): contexts.get(u, parent).predict(w) / 20
                    for pairs in doc_bigrams
                    for u, w in pairs
                }
            )
    return [
        sum(math.log10(mean_probs[pair]) for pair in pairs) for pairs in doc_bigrams
    ]


def test_scores_match_reference_sampler_and_unigram_formula(spark):
    texts = [
        *(" ".join(words(seed, 60, "abC")) for seed in range(40)),
        "never seen a b",
        *EDGE_CASE_TEXTS,
    ]
    train_texts = [text for doc_id, text in enumerate(texts, 1) if doc_id % 4 != 1]
    config = SamplerConfig(Prior(0.6, 2.0), Prior(0.4, 3.0), burn_in=4, samples=4)
    with settings(spark, {BLOCK_BYTES_CONF: "900"}):
        scored = collect_by_doc_id(
            score_documents(
                with_conflicting_columns(documents(spark, texts)),
                col("doc_id") % 4 != 1,
                config,
            )
        )

    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, (text, expected) in enumerate(
        zip(texts, compute_reference_scores(train_texts, texts, config), strict=True), 1
    ):
        row, doc_tokens = scored[doc_id], tokens(text)
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            )
        )
        assert row.score == pytest.approx(
            expected, rel=0.01 if len(doc_tokens) > 50 else 0.08
        )


def test_probabilities_sum_to_one_for_each_context(spark):
    # Word 11 is out of vocabulary, and messages are routed over two hops.
    network = Network.of(9, fan_out=3)
    partitioner = WordPartitioner(network, ranks=2)
    corpus = np.random.default_rng(0).zipf(1.5, 5000) % 11
    all_pairs = np.divmod(np.arange(144), 12)
    order = np.lexsort((partitioner.keys(*all_pairs), partitioner.cells(*all_pairs)))
    (contexts, next_words), pair_counts = np.divmod(order, 12), np.bincount(
        np.roll(corpus, 1) * 12 + corpus, minlength=144
    )
    address = partitioner.cells(contexts, next_words), partitioner.keys(
        contexts, next_words
    )
    pairs_df = spark.createDataFrame(
        network.send(0, *address, customers=pair_counts[order])
    )
    word_counts = np.bincount(corpus, minlength=12)
    word_list = WordList(np.arange(12), network)
    word_shards = [
        (node, pack(hash=mix(np.arange(12))[node::9], customers=word_counts[node::9]))
        for node in range(9)
    ]

    seatings = sample_seatings(
        pairs_df,
        create_local_dataframe(spark, word_shards, "to bigint, words binary"),
        partitioner,
        FAST_SETTINGS,
    )
    pair_replies = read_replies(
        lookup_pair_counts(network.deliver(pairs_df), seatings).toArrow()
    )
    word_replies = read_replies(
        lookup_word_counts(
            network.deliver(spark.createDataFrame(word_list.send(0))), seatings
        ).toArrow()
    )
    probs = predict(
        pair_replies,
        word_replies,
        word_list.place[contexts],
        word_list.place[next_words],
        [seatings[0].totals],
        FAST_SETTINGS,
    )
    assert np.bincount(contexts, probs) == pytest.approx(np.ones(12))


def test_scores_are_independent_of_block_count(spark):
    docs = documents(
        spark, [" ".join(words(seed, 400, "ab")) + " a" * 20 for seed in range(60)]
    )
    config = SamplerConfig(burn_in=1, samples=1)
    baseline = rows(score_documents(docs, col("doc_id") > 5, config))
    with settings(spark, {BLOCK_BYTES_CONF: "700", FAN_OUT_CONF: "12"}):
        assert partition_into_blocks(docs).network.nodes >= 16 * 8
        assert_same_rows(
            rows(score_documents(docs, col("doc_id") > 5, config)), baseline
        )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small):
    held_out = queries.perplexities(spark, small).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 0


def test_token_counts_include_duplicate_rows_null_ids_and_long_text(spark):
    docs = documents(
        spark,
        [{"doc_id": None, "text": "a b"}] * 2
        + ["a " * 500_000, {"text": "c", "lang": "xx"}],
    )
    scored_df = score_documents(docs, when(isnull("lang"), True), FAST_SETTINGS)
    expected = [(None, 3, 3), (None, 3, 3), (3, 500_001, 500_001), (4, 2, 1)]
    assert rows(scored_df, "doc_id", "n_tokens", "n_known", "train_tokens") == [
        (*row, 500_007) for row in expected
    ]
    assert scored_df.filter("doc_id = 3").first().perplexity < 1.01


def test_empty_training_set(spark):
    scored_df = score_documents(documents(spark, ["a b"]), lit(False), FAST_SETTINGS)
    assert rows(scored_df, "n_known", "train_tokens", "base_score", "score") == [
        (0, 0, pytest.approx(0), 0)
    ]
    assert score_documents(documents(spark, []), lit(True), FAST_SETTINGS).count() == 0
