"""Sample training examples, with limits on both the row count and the length of each row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from closingbell.llm.hashing import hash_strings
from closingbell.llm.ragged import concat_ranges


def sample_labelled_rows(
    docs: DataFrame, labels: DataFrame, priority: Column, sample_size: int
) -> DataFrame:
    """Return the `label` and `text` of the first `sample_size` rows of `labels` (doc_id, label), ordered by `priority`.

    Only ids are ranked, and only the sampled ids are broadcast. `draw` is a deterministic pseudorandom sort key.
    """
    sampled_labels = (
        labels.orderBy(priority, "doc_id").limit(sample_size).select("doc_id", "label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy(xxhash64("doc_id", "label").alias("draw"), "label").agg(
        F.max("text").alias("text")
    )


def sample_excerpts(
    texts: pa.Array, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `max_length` consecutive items from each text's sequence, at an offset derived from the text's hash.

    Returns the flat indices of the selected items and the length of each excerpt.
    """
    excerpt_lengths = np.minimum(lengths, max_length)
    start_offsets = (hash_strings(texts) >> 1).view(np.int64) % (
        lengths - excerpt_lengths + 1
    )
    return (
        concat_ranges(np.cumsum(lengths) - lengths + start_offsets, excerpt_lengths),
        excerpt_lengths,
    )
