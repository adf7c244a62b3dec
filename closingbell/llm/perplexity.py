"""Score documents with a hierarchical Pitman-Yor language model trained on the corpus itself.

Words are assigned corpus-wide ids, document blocks are stored as word ids, and their bigrams are sent to the sampler
in `restaurants`. Each block then looks up the counts for its own words and bigrams. No word or bigram is pruned, and
neither the vocabulary nor the model is ever collected on a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from closingbell.llm.exchange import (
    MESSAGE_SCHEMA,
    group_by_node,
    partition_into_blocks,
    read_replies,
)
from closingbell.llm.packing import unpack
from closingbell.llm.ragged import (
    distinct,
    lengths_to_offsets,
    run_boundaries,
    segment_sums,
)
from closingbell.llm.restaurants import (
    SamplerConfig,
    lookup_pair_counts,
    lookup_word_counts,
    predict,
    sample_seatings,
)
from closingbell.llm.vocabulary import (
    DOCUMENT_SCHEMA,
    WordPartitioner,
    WordList,
    fast_divmod,
    assign_word_ids,
)

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_DEFAULT_SETTINGS = SamplerConfig()


def score_documents(
    docs: DataFrame, learn_from: Column, config: SamplerConfig = _DEFAULT_SETTINGS
) -> DataFrame:
    """Train on the rows of `docs` (doc_id, text) where `learn_from` is true, and score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased. An end token is appended, which also serves as the
    first word's context. Each output row has its `doc_id`, a `trained` flag, its token count (`n_tokens`), how many
    of those tokens were seen in training (`n_known`), the total training token count (`train_tokens`), and:

    - `score`: the log10 probability of the whole text, with each token's probability averaged over the samples;
    - `perplexity`: the per-token perplexity, 10 ** (-score / n_tokens);
    - `base_score`: the log10 probability under a unigram baseline with additive smoothing.

    A null or empty text contains only the end token. A null `learn_from` is treated as false. Duplicate rows are
    trained on and scored once per occurrence, and ids may be null. With no training data, every token maps to the
    single unknown word and scores 0. Other columns are ignored. Scores are deterministic for the same rows and seed,
    on any cluster and with any block size.
    """
    is_training = coalesce(learn_from, lit(False)).alias("trained")
    corpus = assign_word_ids(
        partition_into_blocks(
            docs.select(col("doc_id").cast("long"), "text", is_training)
        )
    )
    partitioner = corpus.numbering
    network = corpus.numbering.network

    def request_word_counts(block: pa.RecordBatch) -> pa.Table:
        return WordList(unpack(block["numbers"])["key"], network).send(
            block["block"][0].as_py()
        )

    train_pairs = _map_blocks_to_messages(
        corpus.blocks,
        lambda block: _BigramBlock(block, partitioner).send(least_customers=1),
    )
    seatings = sample_seatings(train_pairs, corpus.shares, partitioner, config)
    pair_requests = _map_blocks_to_messages(
        corpus.blocks,
        lambda block: _BigramBlock(block, partitioner).send(least_customers=0),
    )
    word_requests = _map_blocks_to_messages(
        corpus.blocks.select("block", "numbers"), request_word_counts
    )
    replies = lookup_pair_counts(network.deliver(pair_requests), seatings).withColumn(
        "about", lit("pairs")
    )
    replies = replies.union(
        lookup_word_counts(network.deliver(word_requests), seatings).withColumn(
            "about", lit("words")
        )
    )
    totals = [seating.totals for seating in seatings]

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        bigrams = _BigramBlock(block, partitioner)
        is_pair = pc.equal(replies["about"], "pairs")
        pair_counts, word_counts = (
            read_replies(replies.filter(mask)) for mask in (is_pair, pc.invert(is_pair))
        )
        reply_index, (contexts, next_words, inverse) = (
            WordList(bigrams.numbers, network).place,
            bigrams.listed(),
        )
        counts = word_counts["customers"][reply_index]
        log_probs = np.log10(
            predict(
                pair_counts,
                word_counts,
                reply_index[contexts],
                reply_index[next_words],
                totals,
                config,
            )
        )
        token_stats = (
            (counts > 0)[bigrams.tokens],
            np.log10(counts + BASE_SMOOTHING)[bigrams.tokens],
            log_probs[inverse],
        )
        doc_sums = [
            segment_sums(values, bigrams.documents["n_tokens"].to_numpy())
            for values in token_stats
        ]
        column_names = [
            *bigrams.documents.column_names,
            "n_known",
            "log_counts",
            "score",
        ]
        return pa.table([*bigrams.documents.columns, *doc_sums], column_names)

    schema = f"{DOCUMENT_SCHEMA}, n_known bigint, log_counts double, score double"
    scored = (
        group_by_node(corpus.blocks, "block")
        .cogroup(group_by_node(replies))
        .applyInArrow(score_block, schema)
    )
    log_normalizer = log10(
        lit(totals[0].customers + BASE_SMOOTHING * (totals[0].known + 1))
    )
    return scored.select(
        "doc_id",
        "trained",
        "n_tokens",
        "n_known",
        lit(totals[0].customers).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


class _BigramBlock:
    """A stored block with an integer code for the bigram ending at each token. Words are indices into `numbers`.

    Each code is a mixed-radix encoding of (cell, next word's rank, context), so sorting the codes gives send order.
    """

    def __init__(self, block: pa.Table | pa.RecordBatch, partitioner: WordPartitioner):
        self.block = block["block"][0].as_py()
        self.numbering = partitioner
        self.documents = pa.Table.from_struct_array(block["documents"][0].values)
        self.numbers = unpack(block["numbers"])["key"]
        self.tokens = unpack(block["tokens"])["place"]
        # Every text ends with the end token, so rolling by one makes it the context of each text's first word.
        word_ids = self.numbers.take(self.tokens)
        cell_ranks = (
            partitioner.cells(np.roll(word_ids, 1), word_ids) * partitioner.ranks
            + word_ids // partitioner.network.nodes
        )
        self.codes = cell_ranks * len(self.numbers) + np.roll(self.tokens, 1)

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the contexts and next words of the distinct bigrams in send order, and each token's bigram index."""
        codes, inverse = distinct(self.codes)
        next_words = np.empty(len(codes), np.int32)
        next_words[inverse] = self.tokens
        return fast_divmod(codes, len(self.numbers))[1], next_words, inverse

    def send(self, least_customers: int) -> pa.Table:
        """Route the bigrams with at least `least_customers` training occurrences in this block to their cells."""
        is_training = np.repeat(
            self.documents["trained"].to_numpy(), self.documents["n_tokens"].to_numpy()
        )
        flagged_codes = np.sort(self.codes << 1 | is_training)
        partitioner = self.numbering
        bounds = run_boundaries(flagged_codes >> 1)
        train_counts = np.diff(lengths_to_offsets(flagged_codes & 1)[bounds]).astype(
            np.int32
        )
        should_send = train_counts >= least_customers
        cell_ranks, contexts = fast_divmod(
            flagged_codes[bounds[:-1][should_send]] >> 1, len(self.numbers)
        )
        cells, ranks = fast_divmod(cell_ranks, partitioner.ranks)
        # Keys omit the next word's home node, so the first word id with the same rank produces the same key.
        keys = partitioner.keys(
            self.numbers[contexts], ranks * partitioner.network.nodes
        )
        return partitioner.network.send(
            self.block, cells, keys, customers=train_counts[should_send]
        )


def _map_blocks_to_messages(
    blocks: DataFrame, build_messages: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from build_messages(batch.slice(row_index, 1)).to_batches()

    return blocks.mapInArrow(process_batches, MESSAGE_SCHEMA)
