"""Valuation screens and weights over the stock dimension, which may be heavily skewed by sector or market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, isnotnull, least, lit, when

from closingbell.functions.numbers import share
from closingbell.operators.ordered import add_lags_and_totals
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint


def compute_valuation_ranks(dimension: DataFrame) -> DataFrame:
    """Rank each profitable stock by price/earnings within its sector, and compare it to the exact sector median."""
    profitable = dimension.filter(isnotnull("sector") & (col("per") > 0))
    stocks = checkpoint(profitable.select("stock_code", "sector", "per"))
    count = col("count")
    num_cheaper = col("cheaper")
    num_peers = col("peers")
    histogram = add_lags_and_totals(
        stocks.groupBy("sector", "per").count(),
        ["sector"],
        ["per"],
        totals={"cheaper": count},
    )
    sector_sizes = stocks.groupBy("sector").agg(F.count(lit(1)).alias("peers"))
    histogram = lookup_join(histogram, sector_sizes, ["sector"])

    # The median is the mean of the one or two distinct P/E values at the sector's midpoint.
    median_rows = histogram.filter(
        (2 * num_cheaper <= num_peers) & (2 * (num_cheaper + count) >= num_peers)
    )
    medians = median_rows.groupBy("sector").agg(
        avg("per").cast("double").alias("sector_median")
    )
    return lookup_join(
        stocks, lookup_join(histogram, medians, ["sector"]), ["sector", "per"]
    ).select(
        "stock_code",
        "sector",
        "per",
        "peers",
        (num_cheaper + 1).alias("per_rank"),
        share(num_cheaper, num_peers - 1).alias("per_percentile"),
        "sector_median",
        (col("per") / col("sector_median")).alias("relative_per"),
    )


def compute_capped_weights(stocks: DataFrame, max_multiple: int = 5) -> DataFrame:
    """Compute market-cap weights within each market, capped at `max_multiple` times the equal weight.

    Excess weight is redistributed pro rata to the uncapped stocks. No iteration is needed: a stock
    is capped if and only if it would exceed the limit with all larger stocks already capped.
    """
    if max_multiple < 1:
        raise ValueError("Weights below the equal weight can't add up to 1")
    constituents = stocks.filter(isnotnull("market_type") & (col("market_cap") > 0))
    constituents = checkpoint(
        constituents.select("stock_code", "market_type", "market_cap")
    )
    market_cap = col("market_cap").cast("decimal(19,0)")
    num_stocks = col("size")
    total_cap = col("total")
    market_totals = constituents.groupBy("market_type").agg(
        F.count(lit(1)).alias("size"), F.sum(market_cap).alias("total")
    )

    ranked = add_lags_and_totals(
        constituents,
        ["market_type"],
        [desc("market_cap")],
        totals={"larger": lit(1), "larger_cap": market_cap},
    )
    is_capped = market_cap * (
        num_stocks - max_multiple * col("larger")
    ) > max_multiple * (total_cap - col("larger_cap"))
    remaining_weight = (num_stocks - max_multiple * count_if(is_capped)) / num_stocks
    scale_factors = (
        lookup_join(ranked, market_totals, ["market_type"])
        .groupBy("market_type", "size", "total")
        .agg(
            (remaining_weight / F.sum(when(~is_capped, market_cap))).alias(
                "weight_per_cap"
            )
        )
    )
    return lookup_join(constituents, scale_factors, ["market_type"]).select(
        "stock_code",
        "market_type",
        "market_cap",
        (col("market_cap") / total_cap.cast("double")).alias("raw_weight"),
        least(
            max_multiple / num_stocks, col("weight_per_cap") * col("market_cap")
        ).alias("weight"),
    )
