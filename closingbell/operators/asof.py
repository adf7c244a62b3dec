"""As-of join for Spark DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, last, struct


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key and a strictly earlier `on` value.

    Unmatched rows get nulls. Both sides are shuffled once and merged in order, avoiding a many-to-many join.
    All rows for a key go to one task, so reduce both sides to about one row per key and day first.
    """
    value_cols = [name for name in right.columns if name not in (*keys, on)]
    candidates = right.filter(col(on).isNotNull()).select(
        *keys, on, struct(*value_cols).alias("_offer")
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(on, "_is_offer")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.unionByName(candidates, allowMissingColumns=True)
        .withColumn("_is_offer", isnotnull("_offer"))
        .withColumn("_match", last("_offer", ignorenulls=True).over(window))
        .filter(~col("_is_offer"))
        .select(*left.columns, "_match.*")
    )
