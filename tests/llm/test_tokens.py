"""Tests for encoding, counting and storing tokens, using whole-text tokenization as the reference."""

import math
import os
import subprocess
import sys
import zlib
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closingbell.llm import queries, token_store
from closingbell.llm.tables import ARROW_BATCH_BYTES_CONF
from closingbell.llm.texts import chunks
from closingbell.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from closingbell.llm.token_files import TokenStore
from closingbell.llm.token_store import (
    read_documents,
    read_stored_keys,
    write_token_store,
)
from closingbell.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Encoder, Vocabulary
from closingbell.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import read_records, rows

FRAGMENTS = [
    *" \n\t\r.,'1sé字🙂",
    "  ",
    "ab",
    "'ll",
    " ",
    " ",
    "　",
    "\x1c",
    "\x85",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "cuts_words"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_piecewise_encoding_matches_whole_text_encoding(spark, name, cuts_words):
    vocabulary = Vocabulary(spark, name)
    encoder = Encoder(vocabulary)
    tokenizer = vocabulary.tokenizer.value
    assert vocabulary.cuts_words == cuts_words

    @settings(max_examples=300, deadline=None)
    @example(["\n\n<|endoftext|>", "a  <|endoftext|> b"])
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_tokenizer()


def test_histogram_yields_exact_truncated_totals_and_quantiles(
    spark, vocabulary, encode, tiny_tasks
):
    texts = [prose(n, 1, 2 + n % 13) for n in range(50)]
    docs = with_conflicting_columns(documents(spark, texts))
    lengths = sorted(len(encode(text)) for text in texts * 2)
    histogram = length_histogram(docs.union(docs), vocabulary)

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    assert rows(
        histogram,
        "n_tokens",
        "docs",
        "docs_at_least",
        "tokens_at_least",
        "quantile",
        "truncated_tokens",
    ) == [
        (
            n,
            lengths.count(n),
            len(tail),
            sum(tail),
            sum(m <= n for m in lengths) / 100,
            count_retained(n),
        )
        for n in sorted(set(lengths))
        for tail in [[m for m in lengths if m >= n]]
    ]
    limits = range(lengths[-1] + 3)
    assert rows(truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    quantiles = [0, 0.07, 0.5, 0.555, 1]
    expected = [
        (q, lengths[max(math.ceil(Fraction(str(q)) * 100), 1) - 1]) for q in quantiles
    ]
    assert rows(length_quantiles(histogram, quantiles)) == expected


def test_histogram_handles_edge_case_texts_and_empty_input(spark, vocabulary, encode):
    long_text = prose(0, 9000)
    histogram = length_histogram(documents(spark, [None, "", long_text]), vocabulary)
    assert rows(histogram, "n_tokens", "docs") == [(0, 2), (len(encode(long_text)), 1)]
    assert length_histogram(documents(spark, []), vocabulary).count() == 0


def test_round_trip_and_length_queries_cover_all_documents(spark, small, encode):
    docs = sorted(
        (doc["doc_id"], [*encode(doc["text"]), 2])
        for doc in read_records(small, "documents")
    )
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    assert rows(
        queries.token_round_trip(spark, small),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(docs, starts, strict=False)
    ]
    assert sum(
        row.tokens + row.docs for row in queries.token_lengths(spark, small).collect()
    ) == next(starts)


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_store_writes_raw_ids_in_order_and_supports_key_lookup(
    spark, vocabulary, encode, tmp_path, end_id, id_type
):
    texts = dict(
        zip(
            range(300, -300, -7),
            [*EDGE_CASE_TEXTS, prose(0, 3000), *map(prose, range(60))],
            strict=False,
        )
    )
    texts |= {2**63 - 1: "last", -(2**63): "first"}
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": n, "text": text} for n, text in texts.items()])
    )
    write_token_store(
        docs,
        str(tmp_path / "a store"),
        vocabulary,
        end_id,
        shard_bytes=50_000,
        keys_per_part=5,
    )

    store = TokenStore.open(str(tmp_path / "a store"))
    payload = np.concatenate(
        [
            np.fromfile(path, id_type)
            for path in sorted(tmp_path.glob("a store/tokens-*.bin"))
        ]
    )
    assert payload.tolist() == [
        token for _, text in sorted(texts.items()) for token in [*encode(text), end_id]
    ]
    assert all(
        store.get(doc_id).tolist() == [*encode(text), end_id]
        for doc_id, text in texts.items()
    )
    assert all(store.get(doc_id) is None for doc_id in range(301, 400))

    keys_df = create_local_dataframe(
        spark,
        [(300, 0), (300, 0), (300, 1), (301, 0), (None, 0)],
        "doc_id bigint, copy bigint",
    )
    assert (
        rows(read_documents(keys_df, store), "doc_id", "ids")
        == [(300, end_id.to_bytes(4, "little"))] * 2
    )


def test_store_preserves_duplicate_ids_and_drops_null_ids(
    spark, vocabulary, encode, tmp_path, tiny_tasks
):
    docs = documents(
        spark,
        [{"doc_id": 5, "text": "a"}] * 40
        + [{"doc_id": None, "text": "b"}, {"doc_id": 6}],
    )
    store = write_token_store(docs, str(tmp_path / "store"), vocabulary, 2)
    stored_df = read_documents(read_stored_keys(spark, store), store)
    assert rows(stored_df, "doc_id", "copy", "start") == [
        *((5, copy, 2 * copy) for copy in range(40)),
        (6, 0, 80),
    ]
    assert store.get(5, copy=39).tolist() == [*encode("a"), 2]


def test_empty_store_has_no_keys_and_cannot_be_overwritten(spark, vocabulary, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), vocabulary, 2
    )
    assert (
        store.get(1) is None
        and read_documents(read_stored_keys(spark, store), store).count() == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), store.location, vocabulary, 2)


def test_shard_writer_receives_size_limited_batches(
    spark, vocabulary, encode, tmp_path, monkeypatch
):
    def checked_chunks(texts, size):
        if texts.nbytes > 2 * size:
            raise MemoryError(f"A batch of {texts.nbytes} bytes")
        return chunks(texts, size)

    monkeypatch.setattr(token_store, "ENCODED_BYTES", 4000)
    monkeypatch.setattr(token_store, "chunks", checked_chunks)
    texts = {n: prose(n, 2, 20) for n in range(800)}
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    docs = documents(spark, [{"doc_id": n, "text": text} for n, text in texts.items()])
    store = write_token_store(docs, str(tmp_path / "store"), vocabulary, 2)
    assert all(
        store.get(doc_id).tolist() == [*encode(text), 2]
        for doc_id, text in texts.items()
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == original_batch_bytes


def test_queries_import_without_tokenizers_package():
    code = f"import sys; sys.path = {sys.path!r}; sys.modules['tokenizers'] = None; import closingbell.llm.queries"
    subprocess.run([sys.executable, "-c", code], check=True)
