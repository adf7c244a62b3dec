"""Low-cost cardinality estimates and heavy-hitter detection for the raw price log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring_index,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, with a standard error below one percent.
_SKETCH_BITS = 14


def daily_sketches(raw_prices: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of stock codes for each trade date."""
    # Hash the codes first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("stock_code"), _SKETCH_BITS)
    return raw_prices.groupBy("trade_date").agg(
        count(lit(1)).alias("raw_rows"), sketch.alias("stock_sketch")
    )


def estimate_stock_counts(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and approximate distinct stock and bar counts, per month and for `all`.

    Each bar belongs to exactly one date, so the bar count is the sum of the daily distinct stock estimates.
    """
    measures = [
        F.sum("raw_rows").alias("raw_rows"),
        hll_sketch_estimate(hll_union_agg("stock_sketch")).alias("stocks"),
        F.sum(hll_sketch_estimate("stock_sketch")).alias("bars"),
    ]
    by_month = sketches.groupBy(
        substring_index(col("trade_date").cast("string"), "-", 2).alias("period")
    )
    return by_month.agg(*measures).unionByName(
        sketches.agg(lit("all").alias("period"), *measures).fillna(0)
    )


def find_heavy_hitters(raw_prices: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the stocks with at least `min_percent` of all rows. Counts are exact and use map-side aggregation."""
    total_rows = raw_prices.count()
    counts = raw_prices.groupBy("stock_code").agg(count(lit(1)).alias("estimated_rows"))
    heavy_hitters = counts.filter(
        col("estimated_rows") * 100 >= total_rows * min_percent
    )
    return heavy_hitters.withColumn("total_rows", lit(total_rows).cast("bigint"))
