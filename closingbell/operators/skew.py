"""Hot key detection and skew-aware joins.

Hot keys are detected from a sample. This only affects partitioning: results are the same regardless of
which keys are treated as hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from closingbell.runtime import checkpoint_and_count

# Config key for the row count above which a key is split across tasks.
HOT_KEY_ROWS_CONF = "spark.closingbell.hotKeyRows"
# Config key for the approximate maximum number of rows sorted per task in order-dependent operations.
SORT_ROWS_CONF = "spark.closingbell.sortRows"

_DEFAULT_HOT_KEY_ROWS = 5_000
_DEFAULT_SORT_ROWS = 500_000
_SAMPLE_ROWS_AT_THRESHOLD = 25
# Any key outside the top 1,000 holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALT_BUCKETS = 4096
_MAX_BROADCAST_BYTES = 32 << 20


class KeySizes(NamedTuple):
    """A table's hot keys (see `find_hot_keys`) and estimated row counts for hot and non-hot keys."""

    hot: dict[int, int]
    hot_rows: float
    other_rows: float


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may contain nulls."""
    return xxhash64(*keys)


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def estimate_sort_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count needed to sort in bounded memory, or None if the shuffle default is enough."""
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_CONF, str(_DEFAULT_SORT_ROWS)))
    )
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_cost: int = 1
) -> dict[int, int]:
    """Map each hot key's fingerprint to the number of salt buckets its rows need.

    `row_cost` is the downstream processing cost of each row relative to a typical row.
    """
    return estimate_key_sizes(df, keys, row_cost).hot


def estimate_key_sizes(
    df: DataFrame, keys: Sequence[str], row_cost: int = 1
) -> KeySizes:
    """Find hot keys and estimate row counts from one sample. Tables below the hot key threshold count as empty."""
    threshold = max(get_hot_key_threshold(df.sparkSession) // row_cost, 1)
    fraction = min(_SAMPLE_ROWS_AT_THRESHOLD / threshold, 1.0)
    sample_threshold = threshold * fraction
    sampled = (
        df.select(*keys).sample(fraction, seed=0).select(fingerprint(keys).alias("key"))
    )
    # Fingerprints are never null, so the null key is the rollup's grand total, which sorts first.
    counts = sampled.rollup("key").count().filter(col("count") > sample_threshold)
    top_counts = dict(
        counts.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS + 1).collect()
    )
    total = top_counts.pop(None, 0)
    hot_keys = {
        key: min(math.ceil(count / sample_threshold), _MAX_SALT_BUCKETS)
        for key, count in top_counts.items()
    }
    return KeySizes(
        hot_keys,
        sum(top_counts.values()) / fraction,
        (total - sum(top_counts.values())) / fraction,
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a derived lookup table, such as per-key totals, that is usually but not always small.

    The lookup is checkpointed and measured first, then broadcast if small enough and salted otherwise.
    Without this, Spark would only learn its size after shuffling `df`.
    """
    lookup_df, size_bytes = checkpoint_and_count(
        lookup_df, weight=sum(map(_estimate_field_bytes, lookup_df.schema), lit(0))
    )
    if size_bytes <= _MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(keys), how)
    # Force a sort-merge join, since Spark's size estimate may be far below the measured size.
    return salted_join(df, lookup_df.hint("merge"), keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_cost: int = 1,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table with few rows per join key.

    Each hot key's rows are spread across salt buckets, and the matching lookup rows are replicated to each bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join can't keep unmatched rows of its repeated side, as {how!r} would"
        )
    hot_keys = find_hot_keys(df, keys, row_cost)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    buckets_by_key = expr(
        "map({})".format(
            ", ".join(f"{key}L, {num_buckets}" for key, num_buckets in hot_keys.items())
        )
    )
    num_buckets = when(
        fingerprint(keys).isin(list(hot_keys)), buckets_by_key[fingerprint(keys)]
    ).otherwise(1)
    # Include the partition id in the hash to spread exact duplicates across buckets.
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*df.columns, spark_partition_id()), num_buckets)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _estimate_field_bytes(field: StructField) -> Column:
    """Conservatively estimate a column value's size in bytes. Nested values are measured as strings."""
    value = col(f"`{field.name}`")
    if isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return coalesce(octet_length(value.cast("string")), lit(0)).cast("long") + 16
    return lit(16)
