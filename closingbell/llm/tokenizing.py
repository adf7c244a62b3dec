"""Tokenize text columns using a `tokenizers` vocabulary file.

The package is imported lazily when a vocabulary is loaded, so the other operators work without it.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from closingbell.llm.ragged import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    segment_sums,
    string_bytes,
)
from closingbell.llm.texts import chunks

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODED_BYTES = 4 << 20

_CACHE_BYTES = 12 << 20
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_STRING = 50
_SPACE = ord(" ")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > _SPACE and byte not in _WIDE_SPACE_LEADS for byte in range(256)]
)


class Vocabulary:
    """A tokenizer that is loaded on the driver and broadcast to the executors.

    Broadcasting lets each worker process build the tokenizer once and reuse it across tasks. The library never
    frees a tokenizer's cache, so building one per task would leak worker memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = DEFAULT_TOKENIZER_FILE,
        folder: str | None = None,
    ):
        """Load the tokenizer file `name` from `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer = spark.sparkContext.broadcast(tokenizer)
        self.largest_id = max(tokenizer.get_vocab().values())

        config = json.loads(tokenizer.to_str())
        self.cuts_words = _can_split_at_words(config)
        self.token_bytes = _token_byte_lengths(config) if self.cuts_words else None
        # Special tokens are extracted before the pre-tokenizer regex runs, so a preceding space isn't part of a word.
        self.starts_word = _IS_VISIBLE_LEAD_BYTE.copy()
        self.starts_word[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens, padding or truncating.

    Byte-level BPE never merges across the start of a word. For those vocabularies, texts are split at word
    boundaries and each distinct segment is tokenized once and cached, which is several times faster. For other
    vocabularies, texts are tokenized whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        cache_indices, segment_counts = self._look_up(texts)
        ids = self.ids.take(cache_indices)
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), segment_counts
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        cache_indices, segment_counts = self._look_up(texts)
        return segment_sums(
            self.ids.value_lengths().take(cache_indices).to_numpy(), segment_counts
        )

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each segment's cache index and each text's segment count, tokenizing and caching any misses."""
        if self.known.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = string_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets, self.vocabulary.starts_word)
            if self.vocabulary.cuts_words
            else offsets
        )
        num_cached = len(self.known)
        encoded = pa.concat_arrays(
            [self.known, to_string_array(data, boundaries, pa.binary())]
        ).dictionary_encode()
        self.known, misses = encoded.dictionary, encoded.dictionary[num_cached:]
        self.ids = pa.concat_arrays(
            [
                self.ids,
                *(
                    self._tokenize(misses[chunk])
                    for chunk in chunks(misses, _BYTES_PER_CALL)
                ),
            ]
        )
        return encoded.indices[num_cached:], np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def _tokenize(self, segments: pa.Array) -> pa.ListArray:
        if not self.vocabulary.cuts_words:
            return to_list_array(*self._call_tokenizer(segments))
        # Concatenate words to amortize the per-string overhead, then split the resulting ids by byte offset.
        data, offsets = string_bytes(segments)
        starts = offsets[:-1]
        joins_previous = (data[starts] == _SPACE) & (np.diff(offsets) > 1)
        joins_previous &= self.vocabulary.starts_word[
            data.take(starts + 1, mode="clip")
        ]
        joins_previous[::_WORDS_PER_STRING] = False
        ids, _ = self._call_tokenizer(
            to_string_array(
                data, np.append(starts[~joins_previous], len(data)), pa.binary()
            )
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self.vocabulary.token_bytes[ids]), offsets
                )
            ),
        )

    def _call_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.view(pa.string()).to_pylist()
        encodings = self.vocabulary.tokenizer.value.encode_batch_fast(
            strings, add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer always splits, regardless of wider context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    separators = np.flatnonzero((data[:-1] == _SPACE) | (data[:-1] == ord("\n")))
    separators = separators[
        starts_word[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    # A space is part of the following word; a newline before a word is its own segment.
    is_boundary[separators] = True
    is_boundary[separators[data[separators] != _SPACE] + 1] = True
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _can_split_at_words(config: dict) -> bool:
    from tokenizers.pre_tokenizers import ByteLevel

    def is_split_safe(token: dict) -> bool:
        is_single_segment = (
            len(
                _find_word_boundaries(
                    *string_bytes(pa.array([f"a{token['content']}a"])),
                    _IS_VISIBLE_LEAD_BYTE,
                )
            )
            == 2
        )
        return is_single_segment and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
    )
    affix_options = (
        pre_tokenizer.get("add_prefix_space"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    )
    return (
        is_byte_level_bpe
        and not (config["normalizer"] or any(affix_options))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int32)
