"""Deduplication and top-N selection per key.

Filtering on `row_number` lets Spark drop lower-ranked rows before the shuffle, so a key with
millions of rows sends only its top N from each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    isnull,
    struct,
)


def newest_first() -> list[Column]:
    """Return the precedence order for raw versions: latest `ingested_at` (nulls count as latest), then highest id."""
    return [desc_nulls_first("ingested_at"), desc("id")]


def oldest_first() -> list[Column]:
    """Return the reverse sort order of `newest_first`."""
    return [asc_nulls_last("ingested_at"), asc("id")]


def recency() -> Column:
    """Return a struct that sorts like `oldest_first`, for use with `min_by` and `max_by`."""
    return struct(isnull("ingested_at").alias("undated"), "ingested_at", "id")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Keep the first `limit` rows per key in the given order, with their 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key in the given order."""
    return top_per_key(df, keys, order, 1).drop("place")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest raw version per key. The entire row is kept, so a newer null replaces an older value."""
    return first_per_key(df, keys, newest_first())
