"""Exact token counts from a histogram of document lengths.

Documents are encoded once and counted by length. Suffix sums over that small table then give totals, quantiles,
and the tokens retained under any context limit, with no further pass over the corpus and no approximation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    when,
)

from closingbell.llm.tables import stored
from closingbell.llm.texts import chunks
from closingbell.llm.tokenizing import ENCODED_BYTES, Encoder, Vocabulary
from closingbell.operators.ordered import add_lags_and_totals


def encoded_length(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the token count of the full text, excluding special tokens, or 0 for null."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for chunk in chunks(texts, ENCODED_BYTES):
                yield pa.array(encoder.lengths(texts[chunk]))

    return arrow_udf(count_tokens, "bigint")(make_valid_utf8(text))


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build a histogram with one row per distinct encoded length `n_tokens` of the `text` column.

    - `docs` and `tokens`: the document and token counts for this length.
    - `docs_at_least` and `tokens_at_least`: the cumulative counts for this length and above.
    - `quantile`: the fraction of documents of at most this length.
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length.
    - `next_length`: the next larger length, or null for the maximum.
    - `total_docs` and `total_tokens`: the corpus totals.

    Null and empty texts have length 0, and duplicate rows are counted each time. Empty input gives an empty histogram.
    Other columns are ignored.
    """
    lengths = docs.select(encoded_length("text", vocabulary).alias("n_tokens"))
    counts = lengths.groupBy("n_tokens").agg(
        count(lit(1)).alias("docs"), F.sum("n_tokens").alias("tokens")
    )
    counts = stored(counts, "lengths")
    total_docs, total_tokens = (
        lit(n).cast("long") for n in counts.agg(F.sum("docs"), F.sum("tokens")).first()
    )

    suffix_sums = add_lags_and_totals(
        counts.withColumn("corpus", lit(0)),
        ["corpus"],
        [desc("n_tokens")],
        previous={"next_length": col("n_tokens")},
        totals={"longer_docs": col("docs"), "longer_tokens": col("tokens")},
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return suffix_sums.select(
        "n_tokens",
        "docs",
        "tokens",
        (longer_docs + col("docs")).alias("docs_at_least"),
        (longer_tokens + col("tokens")).alias("tokens_at_least"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + col("n_tokens") * longer_docs).alias(
            "truncated_tokens"
        ),
        "next_length",
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability `share` in [0, 1], return the smallest `n_tokens` covering at least that fraction of documents."""
    decimal_probs = lit([Decimal(str(prob)) for prob in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    exploded = histogram.withColumn("share", explode(decimal_probs))
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    shorter_docs = col("total_docs") - col("docs_at_least")
    quantile_rows = exploded.filter(
        rank.between(shorter_docs + 1, shorter_docs + col("docs"))
    )
    return quantile_rows.select(col("share").cast("double"), "n_tokens")


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the `truncated_docs`, `kept_tokens` and `lost_tokens` counts for each context `limit`."""
    exploded = histogram.withColumn(
        "limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    limit, length = col("limit"), col("n_tokens")
    truncates_all = (limit < length) & (col("docs_at_least") == col("total_docs"))
    nearest_rows = exploded.filter(
        truncates_all
        | (limit >= length) & coalesce(limit < col("next_length"), lit(True))
    )
    # Between adjacent lengths, each additional token of context retains one more token per truncated document.
    truncated_docs = col("docs_at_least") - when(truncates_all, 0).otherwise(
        col("docs")
    )
    kept_tokens = col("truncated_tokens") + (limit - length) * truncated_docs
    lost_tokens = col("total_tokens") - kept_tokens
    return nearest_rows.select(
        "limit",
        truncated_docs.alias("truncated_docs"),
        kept_tokens.alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )
