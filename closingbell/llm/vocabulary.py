"""Assign an id to every word in a corpus and store its blocks as word ids.

Words are hash-partitioned across nodes. Each node ranks its vocabulary partition by frequency, and a word's id is
`rank * nodes + partition_id`. Frequent words therefore get small ids, and an id identifies the node that owns it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from closingbell.llm.exchange import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    Inbox,
    Network,
    group_by_node,
    read_replies,
)
from closingbell.llm.hashing import assign_buckets, hash_strings
from closingbell.llm.packing import pack
from closingbell.llm.ragged import distinct
from closingbell.llm.tables import stored
from closingbell.llm.texts import ALL_BUT_SPACE, split_words

DOCUMENT_SCHEMA = "doc_id bigint, trained boolean, n_tokens bigint"


def fast_divmod(numbers: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders. Faster than `divmod` or `%` because NumPy vectorizes only the quotient."""
    quotients = numbers // divisor
    return quotients, numbers - quotients * divisor


@dataclass(frozen=True)
class WordPartitioner:
    """Maps words and word pairs to partitions and keys, given at most `ranks` words per partition.

    A pair's partition is the sum of its words' partition ids modulo the node count. This spreads a frequent word's
    pairs over all partitions, and within a partition the second word can be identified by its rank alone.
    """

    network: Network
    ranks: int

    def __post_init__(self):
        if self.ranks * self.words >= 1 << 63:
            raise ValueError(
                "The vocabulary is too large for word pairs to be keyed; use smaller blocks"
            )

    @property
    def words(self) -> int:
        return self.ranks * self.network.nodes

    def cells(self, context_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        return fast_divmod(context_ids + next_word_ids, self.network.nodes)[1]

    def keys(self, context_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        return next_word_ids // self.network.nodes * self.words + context_ids

    def pairs(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a partition's `keys` into context ids and next-word ids."""
        ranks, context_ids = fast_divmod(keys, self.words)
        return (
            context_ids,
            ranks * self.network.nodes
            + fast_divmod(partition_id - context_ids, self.network.nodes)[1],
        )


class WordList:
    """Deduplicated word ids, sorted by partition and rank. `place` maps each input id to its index in the list."""

    def __init__(self, numbers: np.ndarray, network: Network):
        ranks, partition_ids = fast_divmod(numbers, network.nodes)
        self.network, (self.addresses, self.place) = network, distinct(
            partition_ids << 32 | ranks
        )

    def __len__(self) -> int:
        return len(self.addresses)

    def send(self, node: int, **counts: np.ndarray) -> pa.Table:
        """Build the messages that route each word to its partition, keyed by rank."""
        return self.network.send(
            node, self.addresses >> 32, self.addresses & 0xFFFFFFFF, **counts
        )


@dataclass(frozen=True)
class IndexedCorpus:
    """A corpus encoded as word ids.

    `blocks` holds each block's `documents` and `tokens`. `shares` holds each vocabulary partition's word hashes
    and counts, ordered by rank.
    """

    blocks: DataFrame
    shares: DataFrame
    numbering: WordPartitioner


def assign_word_ids(blocks: DocumentBlocks) -> IndexedCorpus:
    """Encode rows (`doc_id`, `text`, `trained`) as word ids. Only training rows count towards word frequencies."""
    network = blocks.network

    def request_ranks(key: tuple, docs: pa.Table) -> pa.Table:
        word_hashes, tokens, lengths = _tokenize(docs["text"])
        counts = np.bincount(
            tokens[np.repeat(docs["trained"].to_numpy(), lengths)],
            minlength=len(word_hashes),
        )
        return network.send(
            key[0].as_py(),
            assign_buckets(word_hashes, network.nodes),
            word_hashes,
            uses=counts,
        )

    def rank_words(messages: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        return inbox.reply(
            rank=np.argsort(_argsort_by_frequency(inbox)).astype(np.int32)
        )

    def build_vocab_partition(messages: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        order = _argsort_by_frequency(inbox)
        words = pack(
            hash=inbox.entries["key"][order], customers=inbox.entries["uses"][order]
        )
        return pa.table({"to": [inbox.node], "ranks": [len(order)], "words": [words]})

    def encode_block(key: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        word_hashes, tokens, lengths = _tokenize(docs["text"])
        word_ids = read_replies(replies)["rank"].astype(
            np.int64
        ) * network.nodes + assign_buckets(word_hashes, network.nodes)
        word_ids, inverse = distinct(word_ids)
        documents = pa.table(
            {"doc_id": docs["doc_id"], "trained": docs["trained"], "n_tokens": lengths}
        )
        document_list = pa.ListArray.from_arrays(
            [0, len(docs)], documents.to_struct_array().combine_chunks()
        )
        packed_cols = {
            "numbers": [pack(key=word_ids)],
            "tokens": [pack(place=inverse.astype(np.int32)[tokens])],
        }
        return pa.table(
            {"block": [key[0].as_py()], "documents": document_list, **packed_cols}
        )

    requests = network.deliver(
        blocks.grouped().applyInArrow(request_ranks, MESSAGE_SCHEMA)
    )
    ranks = requests.back(requests.at_homes().applyInArrow(rank_words, MESSAGE_SCHEMA))
    schema = f"block bigint, documents array<struct<{DOCUMENT_SCHEMA}>>, numbers binary, tokens binary"
    encoded = (
        blocks.grouped()
        .cogroup(group_by_node(ranks))
        .applyInArrow(encode_block, schema)
    )
    vocab_partitions = requests.at_homes().applyInArrow(
        build_vocab_partition, "to bigint, ranks bigint, words binary"
    )

    # Union both results into one table so that they reuse the same shuffles.
    observation = Observation()
    combined = encoded.unionByName(vocab_partitions, allowMissingColumns=True).observe(
        observation, F.max("ranks").alias("ranks")
    )
    combined = stored(combined, "word-numbers")
    return IndexedCorpus(
        combined.filter(isnotnull("block")).select(*encoded.columns),
        combined.filter(isnotnull("to")).select("to", "words"),
        WordPartitioner(network, observation.get["ranks"] or 1),
    )


def _argsort_by_frequency(inbox: Inbox) -> np.ndarray:
    return np.argsort(-inbox.entries["uses"], kind="stable")


def _tokenize(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit token hashes, each token's index into them, and each text's token count."""
    words, lengths = split_words(texts, ALL_BUT_SPACE)
    encoded = words.dictionary_encode()
    # Words are never empty, so the empty string serves as the end-of-text token.
    hashes = hash_strings(pa.concat_arrays([encoded.dictionary, pa.array([""])]))
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return (
        unique_hashes,
        inverse[
            np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), len(hashes) - 1)
        ],
        lengths + 1,
    )
